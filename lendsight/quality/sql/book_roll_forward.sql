WITH messages AS (
    SELECT DISTINCT
        *,
        CASE WHEN change_type <> 'cancel'
                  AND isfinite(loan_amount) AND loan_amount > 0 AND isfinite(interest_rate) AND loan_term <> 0
             THEN loan_amount ELSE 0 END AS principal
    FROM loan_changes
    WHERE loan_id <> ''
), effects AS (
    SELECT
        *,
        principal - coalesce(
            lag(principal) OVER (PARTITION BY loan_id ORDER BY changed_at, change_id),
            (SELECT sum(loan_amount) FROM book WHERE book.loan_id = messages.loan_id),
            0
        ) AS effect
    FROM messages
)
SELECT
    (changed_at AT TIME ZONE 'UTC')::DATE AS change_day,
    count(*) AS changes,
    coalesce(sum(effect) FILTER (change_type = 'new'), 0) AS new_amount,
    coalesce(sum(effect) FILTER (change_type NOT IN ('new', 'cancel')), 0) AS amended_amount,
    coalesce(sum(effect) FILTER (change_type = 'cancel'), 0) AS cancelled_amount,
    (SELECT coalesce(sum(loan_amount), 0) FROM book) + sum(sum(effect)) OVER (ORDER BY change_day)
        AS closing_principal
FROM effects
GROUP BY change_day
