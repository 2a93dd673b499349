WITH candidates AS (
    SELECT *, 'book' AS source, 0 AS strength FROM book
    UNION ALL BY NAME
    SELECT *, 'file' AS source, 1 AS strength, line_id AS source_id, delivered_at AS recorded_at
    FROM accepted_lines
    UNION ALL BY NAME
    SELECT DISTINCT ON (change_id)
        *, 'feed' AS source, 2 AS strength, change_id AS source_id, changed_at AS recorded_at
    FROM loan_changes
)
SELECT
    loan_id, customer_id, loan_amount, interest_rate, loan_term, issue_date, source, source_id,
    count(*) OVER (PARTITION BY loan_id) - 1 AS superseded
FROM candidates
WHERE loan_id <> ''
QUALIFY row_number() OVER (
        PARTITION BY loan_id
        ORDER BY strength DESC, recorded_at DESC, source_id DESC, loan_amount DESC, interest_rate DESC,
                 loan_term DESC, customer_id DESC NULLS LAST, issue_date DESC NULLS LAST
    ) = 1
    AND change_type IS DISTINCT FROM 'cancel'
    AND isfinite(loan_amount) AND loan_amount > 0 AND isfinite(interest_rate) AND loan_term <> 0
