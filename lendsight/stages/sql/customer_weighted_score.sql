SELECT customer_id, avg_risk_score FROM book_customers
