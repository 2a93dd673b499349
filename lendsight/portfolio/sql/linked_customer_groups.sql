WITH RECURSIVE held AS (
    FROM (SELECT loan_id, customer_id FROM loans UNION SELECT loan_id, customer_id FROM loan_changes)
    WHERE loan_id <> '' AND customer_id <> ''
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM held a JOIN held b USING (loan_id)
    WHERE one <> other
),
reached(origin, customer_id) AS (
    SELECT one, one FROM links GROUP BY one HAVING one < min(other)
    UNION
    SELECT origin, other FROM reached JOIN links ON one = customer_id WHERE other > origin
),
members AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id),
figures AS (
    SELECT
        group_id,
        sum(loan_amount) AS group_total,
        coalesce(sum(weight * score) // nullif(sum(weight), 0), 0)::BIGINT AS group_score
    FROM members JOIN book USING (customer_id)
    GROUP BY group_id
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS members, group_total, group_score
FROM members LEFT JOIN figures USING (group_id)
