SELECT
    overall_risk_category,
    row_number() OVER (PARTITION BY overall_risk_category ORDER BY micros DESC, customer_id) AS place,
    customer_id,
    micros / 1e6 AS total_loans,
    avg_risk_score,
    micros / nullif(sum(micros) OVER (PARTITION BY overall_risk_category), 0) AS category_share
FROM book_customers
QUALIFY place <= 100
