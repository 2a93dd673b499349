-- One row per customer of a scored relation.
SELECT
    customer AS customer_id,
    sum(loan_amount) AS total_loans,
    sum(repayment) AS total_repayments,
    sum(monthly) AS total_monthly_payment,
    coalesce(sum(weight * score) // nullif(sum(weight), 0), 0)::BIGINT AS avg_risk_score,
    CASE WHEN avg_risk_score >= 750 THEN 'Low Risk' WHEN avg_risk_score >= 650 THEN 'Medium Risk'
         ELSE 'High Risk' END AS overall_risk_category,
    count(*) FILTER (band = 'Low Risk') AS low_risk_loans,
    count(*) FILTER (band = 'Medium Risk') AS medium_risk_loans,
    count(*) FILTER (band = 'High Risk') AS high_risk_loans,
    sum(weight) AS micros
FROM {source}
GROUP BY customer
