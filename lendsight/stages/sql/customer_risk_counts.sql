SELECT customer_id, low_risk_loans, medium_risk_loans, high_risk_loans FROM book_customers
