SELECT
    (date_trunc('month', issue_day) + to_months(k::INTEGER))::DATE AS due_month,
    band AS risk_category,
    count(*) AS instalments,
    sum(loan_amount / loan_term) AS principal_due,
    sum(loan_amount * interest_rate / 1200) AS interest_due
FROM (
    SELECT *, unnest(generate_series(1, least(loan_term, 12 * 9999))) AS k
    FROM book
    WHERE issue_day IS NOT NULL
)
WHERE year(due_month) <= 9999
GROUP BY ALL
