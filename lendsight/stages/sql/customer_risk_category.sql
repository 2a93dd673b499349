SELECT customer_id, overall_risk_category FROM book_customers
