WITH instants AS (
    SELECT TIMESTAMPTZ '2025-03-02 00:00:00+00' + to_hours(168 * range) AS as_of FROM range(5)
),
in_force AS (
    SELECT * FROM instants JOIN loan_changes ON changed_at <= as_of
    WHERE loan_id <> ''
    QUALIFY row_number() OVER (PARTITION BY as_of, loan_id ORDER BY changed_at DESC, change_id DESC) = 1
),
standing AS (
    SELECT as_of, customer, loan_amount, weight, score
    FROM (FROM instants, book) ANTI JOIN in_force USING (as_of, loan_id)
    UNION ALL
    SELECT as_of, customer, changed.loan_amount, weight, score
    FROM in_force JOIN (SELECT DISTINCT ON (change_id) * FROM changed_loans) changed USING (change_id)
    WHERE in_force.change_type <> 'cancel'
),
customers AS (
    SELECT as_of, sum(loan_amount) AS total, sum(weight * score) // nullif(sum(weight), 0) AS mean
    FROM standing
    GROUP BY as_of, customer
)
SELECT
    as_of,
    CASE WHEN mean >= 750 THEN 'Low Risk' WHEN mean >= 650 THEN 'Medium Risk'
         ELSE 'High Risk' END AS overall_risk_category,
    count(*) AS count,
    avg(total) AS avg_loan_amount
FROM customers
GROUP BY ALL
