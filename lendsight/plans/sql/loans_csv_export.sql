SELECT
    coalesce(loan_id, '') AS loan_id,
    customer AS customer_id,
    loan_amount, interest_rate, loan_term,
    coalesce(issue_date, '') AS issue_date
FROM book
WHERE loan_id IS DISTINCT FROM 'loan_id'
  AND NOT regexp_matches(concat(loan_id, customer, issue_date), '[\r\n]')
