-- The valid loans of a relation with their repayment figures, both scores and their real date.
SELECT
    *,
    coalesce(customer_id, '') AS customer,
    CASE WHEN regexp_full_match(issue_date, '\d{4}-\d\d-\d\d') AND issue_date >= '0001'
         THEN try_cast(issue_date AS DATE) END AS issue_day,
    loan_amount * (1 + (interest_rate / 100) * (loan_term / 12)) AS repayment,
    repayment / loan_term AS monthly,
    floor(loan_amount * 1e6 + 0.5)::HUGEINT AS weight,
    CASE WHEN interest_rate <= 6 THEN 780 WHEN interest_rate <= 10 THEN 700 ELSE 600 END AS base,
    trunc(greatest(300, least(850,
        base + least(30, loan_term / 3) - least(50, loan_amount / 2000) - least(150, interest_rate * 12)
    )))::BIGINT AS score,
    trunc(greatest(300, least(850,
        600 + least(50, loan_term / 2) - least(100, loan_amount / 1000) - least(100, interest_rate * 10)
    )))::BIGINT AS flat_score,
    CASE WHEN score >= 750 THEN 'Low Risk' WHEN score >= 650 THEN 'Medium Risk'
         ELSE 'High Risk' END AS band,
    CASE WHEN flat_score >= 750 THEN 'Low Risk' WHEN flat_score >= 650 THEN 'Medium Risk'
         ELSE 'High Risk' END AS flat_band
FROM {source}
WHERE isfinite(loan_amount) AND loan_amount > 0 AND isfinite(interest_rate) AND loan_term <> 0
