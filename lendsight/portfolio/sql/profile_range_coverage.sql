WITH fits AS (
    SELECT profile, customer, loan_amount, count(profile) OVER (PARTITION BY n) AS profiles
    FROM (SELECT *, row_number() OVER () AS n FROM book)
    LEFT JOIN risk_profiles
        ON loan_amount BETWEEN min_loan AND max_loan
       AND interest_rate BETWEEN min_interest AND max_interest
)
SELECT
    coalesce(known.profile, '') AS profile,
    known.profile IS NOT NULL AS matched,
    count(customer) AS loans,
    count(*) FILTER (profiles = 1) AS sole_loans,
    count(DISTINCT customer) AS customers,
    coalesce(sum(loan_amount), 0) AS total_loans
FROM (SELECT profile FROM risk_profiles UNION ALL SELECT NULL) AS known
LEFT JOIN fits ON fits.profile IS NOT DISTINCT FROM known.profile
GROUP BY known.profile
