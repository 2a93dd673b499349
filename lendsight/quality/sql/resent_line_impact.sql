WITH once AS (
    SELECT
        customer_id,
        count(*) AS true_loans,
        sum(loan_amount) AS true_amount,
        sum(loan_amount * (copies - 1)) AS overstated_amount,
        coalesce(sum(weight * score) // nullif(sum(weight), 0), 0)::BIGINT AS true_score
    FROM (
        SELECT
            loan_id, customer_id, loan_amount, interest_rate, loan_term, issue_date, weight, score,
            count(*) AS copies
        FROM delivered_loans
        GROUP BY ALL
    )
    GROUP BY customer_id
)
SELECT
    customer_id,
    low_risk_loans + medium_risk_loans + high_risk_loans - true_loans AS resent_lines,
    overstated_amount,
    true_amount,
    avg_risk_score AS loaded_score,
    true_score,
    (loaded_score >= 750) <> (true_score >= 750) OR (loaded_score >= 650) <> (true_score >= 650)
        AS changes_category
FROM delivered_customers
JOIN once USING (customer_id)
WHERE resent_lines > 0
