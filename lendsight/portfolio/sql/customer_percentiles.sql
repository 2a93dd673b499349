SELECT
    customer_id,
    micros / 1e6 AS total_loans,
    rank() OVER (ORDER BY micros DESC) AS exposure_rank,
    sum(micros) OVER (ORDER BY micros DESC) / nullif(sum(micros) OVER (), 0) AS cumulative_share,
    cume_dist() OVER (ORDER BY avg_risk_score) AS score_percentile
FROM book_customers
