WITH timeline AS (
    SELECT customer, NULL AS changed_at, NULL AS change_id, sum(weight) AS weight, sum(weight * score) AS points
    FROM book
    GROUP BY customer
    UNION ALL
    SELECT customer, changed_at, change_id, weight, weight * score FROM new_loans
), standings AS (
    SELECT
        *,
        coalesce(sum(points) OVER so_far // nullif(sum(weight) OVER so_far, 0), 0)::BIGINT AS new_score,
        CASE WHEN new_score >= 750 THEN 'Low Risk' WHEN new_score >= 650 THEN 'Medium Risk'
             ELSE 'High Risk' END AS new_category
    FROM timeline
    WINDOW so_far AS (PARTITION BY customer ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT change_id, customer AS customer_id, lag(new_score) OVER so_far AS old_score, new_score, new_category
FROM standings
WINDOW so_far AS (PARTITION BY customer ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY new_category <> lag(new_category) OVER so_far
