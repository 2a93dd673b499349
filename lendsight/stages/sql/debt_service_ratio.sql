SELECT customer_id, total_monthly_payment * 12 / total_loans AS debt_service_ratio FROM book_customers
