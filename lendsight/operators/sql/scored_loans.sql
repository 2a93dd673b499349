SELECT
    loan_id, customer_id, loan_amount, interest_rate, loan_term, issue_date,
    repayment AS total_repayment,
    monthly AS monthly_payment,
    monthly / (loan_amount / 100) AS dti_ratio,
    score AS credit_risk_score,
    band AS risk_category
FROM book
