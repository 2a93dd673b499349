SELECT
    lag(serial) OVER (ORDER BY serial) + 1 AS gap_start,
    serial - 1 AS gap_end,
    serial - gap_start AS missing_ids
FROM (
    SELECT DISTINCT try_cast(loan_id AS BIGINT) AS serial
    FROM loans
    WHERE regexp_full_match(loan_id, '\d{1,18}')
)
QUALIFY missing_ids > 0
