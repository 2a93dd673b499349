WITH spelt AS (
    SELECT
        *,
        lower(ltrim(trim(customer, ' '), '0')) AS normal_id,
        count(*) OVER (PARTITION BY customer) AS uses
    FROM book
)
SELECT
    normal_id,
    count(DISTINCT customer) AS spellings,
    first(customer ORDER BY uses DESC, customer) AS main_id,
    count(*) AS loans,
    sum(loan_amount) AS total_loans,
    coalesce(sum(weight * score) // nullif(sum(weight), 0), 0)::BIGINT AS merged_score
FROM spelt
WHERE normal_id <> ''
GROUP BY normal_id
HAVING spellings > 1
