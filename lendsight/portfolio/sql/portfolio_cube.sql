SELECT
    coalesce(period, 'ALL') AS issue_year,
    coalesce(band, 'ALL') AS risk_category,
    coalesce(term, 'ALL') AS loan_term,
    count(*) AS loans,
    count(DISTINCT customer) AS customers,
    sum(loan_amount) AS total_loans,
    sum(loan_amount * interest_rate) / sum(loan_amount) AS weighted_rate
FROM (
    SELECT
        *,
        CASE WHEN issue_day IS NULL THEN 'unknown' ELSE issue_date[:4] END AS period,
        loan_term::VARCHAR AS term
    FROM book
)
GROUP BY CUBE (period, band, term)
HAVING count(*) > 0
