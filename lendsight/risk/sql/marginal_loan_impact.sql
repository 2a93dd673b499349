SELECT
    loan_id,
    customer AS customer_id,
    coalesce(
        sum(weight * score) OVER everything // nullif(sum(weight) OVER everything, 0), 0
    )::BIGINT AS customer_score,
    CASE WHEN count(*) OVER the_rest > 0 THEN coalesce(
        sum(weight * score) OVER the_rest // nullif(sum(weight) OVER the_rest, 0), 0
    )::BIGINT END AS score_without,
    coalesce(
        (customer_score >= 750) <> (score_without >= 750)
        OR (customer_score >= 650) <> (score_without >= 650),
        false
    ) AS changes_category
FROM book
WINDOW
    everything AS (PARTITION BY customer),
    the_rest AS (
        PARTITION BY customer
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
