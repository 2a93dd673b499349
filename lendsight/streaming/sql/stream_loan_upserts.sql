SELECT
    latest.loan_id,
    change_id,
    CASE WHEN change_type = 'cancel' THEN 'cancelled' WHEN score IS NOT NULL THEN 'active'
         ELSE 'invalid' END AS status,
    active.customer AS customer_id,
    active.loan_amount,
    score AS credit_risk_score,
    (SELECT count(DISTINCT change_id) FROM loan_changes WHERE loan_id = latest.loan_id) AS changes
FROM latest_changes AS latest
LEFT JOIN merged_book AS active USING (change_id)
