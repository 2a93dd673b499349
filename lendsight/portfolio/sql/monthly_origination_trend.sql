WITH months AS (
    SELECT
        date_trunc('month', issue_day)::DATE AS issue_month,
        band AS risk_category,
        count(*) AS loans,
        sum(loan_amount) AS total_loans
    FROM book
    WHERE issue_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    total_loans / sum(total_loans) OVER (PARTITION BY issue_month) AS month_share,
    (
        SELECT sum(past.total_loans) FROM months AS past
        WHERE past.risk_category = months.risk_category
          AND date_diff('month', past.issue_month, months.issue_month) BETWEEN 0 AND 11
    ) AS trailing_12m,
    total_loans / (
        SELECT sum(past.total_loans) FROM months AS past
        WHERE past.risk_category = months.risk_category
          AND date_diff('month', past.issue_month, months.issue_month) = 12
    ) AS year_on_year
FROM months
