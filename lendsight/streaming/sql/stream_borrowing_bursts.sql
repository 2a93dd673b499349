WITH gaps AS (
    SELECT *, coalesce(changed_at > lag(changed_at) OVER timeline + INTERVAL 30 MINUTES, true) AS is_start
    FROM new_loans
    WHERE customer <> ''
    WINDOW timeline AS (PARTITION BY customer ORDER BY changed_at, change_id)
)
SELECT
    customer AS customer_id,
    min(changed_at) AT TIME ZONE 'UTC' AS first_at,
    max(changed_at) AT TIME ZONE 'UTC' AS last_at,
    count(*) AS loans,
    sum(loan_amount) AS total_loans
FROM (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY customer ORDER BY changed_at, change_id) AS burst
    FROM gaps
)
GROUP BY customer, burst
HAVING count(*) > 1
