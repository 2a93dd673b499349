WITH messages AS (
    SELECT
        *,
        coalesce(
            lag(change_type) OVER (PARTITION BY loan_id ORDER BY changed_at, change_id),
            CASE WHEN loan_id IN (SELECT loan_id FROM loans) THEN 'booked' END
        ) AS previous
    FROM (SELECT DISTINCT * FROM loan_changes WHERE loan_id <> '')
)
SELECT
    change_id, loan_id, change_type,
    CASE WHEN change_type = 'new' THEN CASE WHEN previous <> 'cancel' THEN 'already_exists' END
         WHEN previous = 'cancel' THEN 'already_cancelled'
         WHEN previous IS NULL THEN 'unknown_loan' END AS conflict
FROM messages
WHERE conflict IS NOT NULL
