WITH states AS (
    SELECT DISTINCT
        *,
        change_type = 'cancel' AS is_cancelled,
        CASE WHEN NOT is_cancelled
             THEN struct_pack(customer_id, loan_amount, interest_rate, loan_term, issue_date)
        END AS state
    FROM loan_changes
    WHERE loan_id <> ''
), versions AS (
    SELECT *
    FROM states
    WINDOW timeline AS (PARTITION BY loan_id ORDER BY changed_at, change_id)
    QUALIFY row_number() OVER timeline = 1 OR state IS DISTINCT FROM lag(state) OVER timeline
)
SELECT
    loan_id,
    row_number() OVER timeline AS version,
    change_id,
    changed_at AT TIME ZONE 'UTC' AS valid_from,
    lead(changed_at AT TIME ZONE 'UTC') OVER timeline AS valid_to,
    is_cancelled,
    CASE WHEN NOT is_cancelled
              AND isfinite(loan_amount) AND loan_amount > 0 AND isfinite(interest_rate) AND loan_term <> 0
         THEN trunc(greatest(300, least(850,
             CASE WHEN interest_rate <= 6 THEN 780 WHEN interest_rate <= 10 THEN 700 ELSE 600 END
             + least(30, loan_term / 3) - least(50, loan_amount / 2000) - least(150, interest_rate * 12)
         )))::BIGINT
    END AS credit_risk_score
FROM versions
WINDOW timeline AS (PARTITION BY loan_id ORDER BY changed_at, change_id)
