SELECT
    loan_id,
    k AS instalment_no,
    (issue_day + to_months(k::INTEGER))::DATE AS due_date,
    loan_amount / loan_term AS principal_due,
    loan_amount * interest_rate / 1200 AS interest_due,
    loan_amount * (loan_term - k) / loan_term AS principal_left
FROM (
    SELECT *, unnest(generate_series(1, least(loan_term, 12 * 9999))) AS k
    FROM book
    WHERE issue_day IS NOT NULL
)
WHERE year(due_date) <= 9999
