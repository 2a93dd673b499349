SELECT loan_id, loan_amount, interest_rate, loan_term, monthly / (loan_amount / 100) AS dti_ratio
FROM book
