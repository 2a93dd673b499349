SELECT overall_risk_category, count(*) AS count, avg(total_loans) AS avg_loan_amount
FROM delivered_customers
GROUP BY ALL
ORDER BY count DESC, overall_risk_category
