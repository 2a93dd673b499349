WITH members AS (
    SELECT *, date_trunc('month', min(issue_day) OVER (PARTITION BY customer))::DATE AS cohort_month
    FROM book
    WHERE issue_day IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, issue_day) AS months_since,
    cohort_size,
    count(DISTINCT customer) AS active_customers,
    count(*) AS loans,
    sum(loan_amount) AS total_loans
FROM members
JOIN (
    SELECT cohort_month, count(DISTINCT customer) AS cohort_size FROM members GROUP BY cohort_month
) USING (cohort_month)
GROUP BY ALL
