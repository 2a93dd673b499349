-- Each split line with its six typed fields and what becomes of it.
SELECT
    *,
    fields[1] AS loan_id,
    fields[2] AS customer_id,
    CASE WHEN regexp_full_match(fields[3], '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
         THEN try_cast(fields[3] AS DOUBLE) END AS loan_amount,
    CASE WHEN regexp_full_match(fields[4], '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
         THEN try_cast(fields[4] AS DOUBLE) END AS interest_rate,
    CASE WHEN regexp_full_match(fields[5], '[[:space:]]*[+-]?\d+[[:space:]]*')
         THEN try_cast(fields[5] AS BIGINT) END AS loan_term,
    fields[6] AS issue_date,
    CASE WHEN loan_id = 'loan_id' THEN 'header'
         WHEN len(fields) < 6 THEN 'malformed'
         WHEN loan_amount IS NULL OR NOT isfinite(loan_amount) THEN 'bad_amount'
         WHEN loan_amount <= 0 THEN 'non_positive_amount'
         WHEN interest_rate IS NULL OR NOT isfinite(interest_rate) THEN 'bad_rate'
         WHEN loan_term IS NULL THEN 'bad_term'
         WHEN loan_term = 0 THEN 'zero_term'
         ELSE 'accepted' END AS verdict
FROM {source}
