SELECT loan_id, loan_amount, interest_rate, loan_term, flat_score AS credit_risk_score FROM book
