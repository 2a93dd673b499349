WITH features AS (
    SELECT
        defaulted,
        unnest(['loan_amount', 'interest_rate', 'loan_term', 'monthly_payment']) AS feature,
        unnest([loan_amount, interest_rate, loan_term, monthly]) AS value,
        count(*) OVER () AS n
    FROM labelled
),
binned AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1) // n AS bin
    FROM features
),
shares AS (
    SELECT
        feature, bin, min(value) AS min_value, max(value) AS max_value,
        count(*) AS loans, sum(defaulted)::BIGINT AS defaults,
        (defaults + 0.5e0) / sum(defaults + 0.5e0) OVER (PARTITION BY feature) AS b,
        (loans - defaults + 0.5e0) / sum(loans - defaults + 0.5e0) OVER (PARTITION BY feature) AS g
    FROM binned
    GROUP BY feature, bin
)
SELECT
    * EXCLUDE (b, g),
    ln(g / b) AS weight_of_evidence,
    sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
