SELECT line_id, loan_id, customer_id, loan_amount, interest_rate, loan_term, issue_date
FROM accepted_lines
