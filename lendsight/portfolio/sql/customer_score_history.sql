SELECT
    customer AS customer_id,
    issue_day,
    count(*) OVER so_far AS loans_to_date,
    sum(loan_amount) OVER so_far AS total_to_date,
    coalesce(
        sum(weight * score) OVER so_far // nullif(sum(weight) OVER so_far, 0), 0
    )::BIGINT AS avg_risk_score,
    CASE WHEN avg_risk_score >= 750 THEN 'Low Risk' WHEN avg_risk_score >= 650 THEN 'Medium Risk'
         ELSE 'High Risk' END AS overall_risk_category
FROM book
WHERE issue_day IS NOT NULL
WINDOW so_far AS (PARTITION BY customer ORDER BY issue_day)
QUALIFY row_number() OVER (PARTITION BY customer, issue_day) = 1
