SELECT
    CASE WHEN issue_day IS NULL THEN 'unknown' ELSE issue_date[:7] END AS issue_month,
    count(*) AS loans,
    sum(loan_amount) AS total_loans,
    sum(repayment) AS total_repayments,
    count(*) FILTER (score < 650) AS high_risk_loans
FROM book
GROUP BY ALL
