SELECT loan_id, customer_id, loan_amount, interest_rate, loan_term, issue_date, change_id
FROM merged_book
