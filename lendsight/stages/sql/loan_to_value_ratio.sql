SELECT customer_id, total_loans / (total_loans * 1.25) AS loan_to_value_ratio FROM book_customers
