SELECT loan_id, loan_amount, interest_rate, loan_term, repayment AS total_repayment FROM book
