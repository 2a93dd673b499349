SELECT customer_id, total_loans, total_repayments, total_monthly_payment FROM book_customers
