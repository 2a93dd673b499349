SELECT
    date_trunc('hour', changed_at AT TIME ZONE 'UTC') AS hour_start,
    band AS risk_category,
    count(*) AS loans,
    sum(loan_amount) AS total_loans,
    count(*) FILTER (published_at > changed_at + INTERVAL 1 HOUR) AS late_loans
FROM new_loans
GROUP BY ALL
