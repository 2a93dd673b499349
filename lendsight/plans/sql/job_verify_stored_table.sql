WITH marked AS (
    SELECT *, delivered_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' AS is_stored FROM delivered_loans
)
SELECT
    customer AS customer_id,
    CASE WHEN bool_and(is_stored) THEN 'current' WHEN bool_or(is_stored) THEN 'stale'
         ELSE 'missing' END AS status,
    nullif(count(*) FILTER (is_stored), 0) AS stored_loans,
    sum(loan_amount) FILTER (is_stored) AS stored_total,
    (sum(weight * score) FILTER (is_stored) // greatest(sum(weight) FILTER (is_stored), 1))::BIGINT AS stored_score,
    count(*) AS delivered_loans,
    sum(loan_amount) AS delivered_total,
    (sum(weight * score) // greatest(sum(weight), 1))::BIGINT AS delivered_score
FROM marked
GROUP BY customer
