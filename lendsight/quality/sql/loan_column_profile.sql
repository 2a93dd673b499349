WITH texts AS (
    SELECT
        unnest(['loan_id', 'customer_id', 'issue_date']) AS column_name,
        unnest([loan_id, customer_id, issue_date]) AS value
    FROM loans
), numbers AS (
    SELECT
        unnest(['loan_amount', 'interest_rate']) AS column_name,
        unnest([loan_amount, interest_rate]) AS value
    FROM loans
), cells AS (
    SELECT column_name, value, trim(value, ' ') <> '' AS is_usable, length(value)::DOUBLE AS size
    FROM texts
    UNION ALL
    SELECT column_name, CASE WHEN value = 0 THEN '0' ELSE value::VARCHAR END, isfinite(value), value
    FROM numbers
    UNION ALL
    SELECT 'loan_term', loan_term::VARCHAR, true, loan_term FROM loans
)
SELECT
    column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (NOT is_usable) AS unusable_count,
    count(DISTINCT value) FILTER (is_usable) AS distinct_count,
    min(size) FILTER (is_usable) AS min_value,
    max(size) FILTER (is_usable) AS max_value
FROM cells
GROUP BY column_name
