SELECT
    overall_risk_category,
    count(*) AS customers,
    quantile_cont(total_loans, 0.25) AS p25,
    quantile_cont(total_loans, 0.5) AS p50,
    quantile_cont(total_loans, 0.75) AS p75,
    quantile_cont(total_loans, 0.99) AS p99,
    max(total_loans) AS largest
FROM book_customers
GROUP BY overall_risk_category
