WITH bookings AS (
    SELECT DISTINCT loan_id, customer_id, loan_amount, interest_rate, loan_term, issue_day
    FROM book
    WHERE loan_id <> '' AND customer <> '' AND issue_day IS NOT NULL
), starts AS (
    SELECT *, coalesce(issue_day - lag(issue_day) OVER equal_terms > 3, true) AS is_start
    FROM bookings
    WINDOW equal_terms AS (PARTITION BY customer_id, loan_amount, interest_rate, loan_term ORDER BY issue_day)
), chained AS (
    SELECT *, max(issue_day) FILTER (is_start) OVER equal_terms AS first_day
    FROM starts
    WINDOW equal_terms AS (PARTITION BY customer_id, loan_amount, interest_rate, loan_term ORDER BY issue_day)
)
SELECT
    customer_id, loan_amount, interest_rate, loan_term, first_day,
    max(issue_day) AS last_day,
    min(loan_id) AS lowest_id,
    max(loan_id) AS highest_id,
    count(*) AS bookings,
    sum(loan_amount) - loan_amount AS excess_amount
FROM chained
GROUP BY customer_id, loan_amount, interest_rate, loan_term, first_day
HAVING count(DISTINCT loan_id) > 1
