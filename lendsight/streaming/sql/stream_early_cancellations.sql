SELECT DISTINCT
    loan.change_id AS new_change_id,
    cancel.change_id AS cancel_change_id,
    loan_id,
    loan.loan_amount,
    score AS credit_risk_score,
    (epoch_us(cancel.changed_at) - epoch_us(loan.changed_at)) // 1000000 AS seconds_open
FROM new_loans AS loan
JOIN loan_changes AS cancel USING (loan_id)
WHERE loan_id <> ''
  AND cancel.change_type = 'cancel'
  AND cancel.changed_at BETWEEN loan.changed_at AND loan.changed_at + INTERVAL 72 HOURS
