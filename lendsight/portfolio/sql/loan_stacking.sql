SELECT
    customer AS customer_id,
    issue_day,
    count(*) OVER recent AS loans_30d,
    sum(loan_amount) OVER recent AS amount_30d,
    sum(monthly) OVER recent AS monthly_30d
FROM book
WHERE issue_day IS NOT NULL AND customer <> ''
WINDOW recent AS (PARTITION BY customer ORDER BY issue_day RANGE INTERVAL 29 DAYS PRECEDING)
QUALIFY loans_30d >= 3 AND row_number() OVER (PARTITION BY customer, issue_day) = 1
