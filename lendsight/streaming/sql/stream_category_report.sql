SELECT overall_risk_category, count(*) AS count, avg(total_loans) AS avg_loan_amount
FROM merged_customers
GROUP BY overall_risk_category
