SELECT
    loan_id,
    'tiered' AS model,
    base::BIGINT AS base_score,
    least(30, loan_term / 3) AS term_factor,
    least(50, loan_amount / 2000) AS amount_factor,
    least(150, interest_rate * 12) AS rate_factor,
    score AS credit_risk_score
FROM book
UNION ALL
SELECT
    loan_id, 'flat', 600,
    least(50, loan_term / 2), least(100, loan_amount / 1000), least(100, interest_rate * 10),
    flat_score
FROM book
