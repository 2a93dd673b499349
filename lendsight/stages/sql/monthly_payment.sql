SELECT loan_id, loan_amount, interest_rate, loan_term, monthly AS monthly_payment FROM book
