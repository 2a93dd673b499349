WITH ordered AS (
    SELECT
        category,
        total_loans AS x,
        row_number() OVER (PARTITION BY category ORDER BY total_loans) AS i,
        count(*) OVER (PARTITION BY category) AS n,
        sum(total_loans) OVER (PARTITION BY category) AS total
    FROM (SELECT total_loans, unnest([overall_risk_category, 'ALL']) AS category FROM book_customers)
)
SELECT
    category AS overall_risk_category,
    count(*) AS customers,
    sum(x) AS total_loans,
    sum(pow(x / total, 2)) AS hhi,
    sum((2 * i - n - 1) * x / (n * total)) AS gini,
    sum(x / total) FILTER (i > n - ceil(n / 100)) AS top_percent_share
FROM ordered
GROUP BY category
