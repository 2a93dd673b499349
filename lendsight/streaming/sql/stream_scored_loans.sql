SELECT
    line_id, loan_id, customer_id, loan_amount,
    repayment AS total_repayment,
    monthly AS monthly_payment,
    score AS credit_risk_score,
    band AS risk_category
FROM delivered_loans
