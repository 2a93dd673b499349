SELECT a.loan_id AS loan_id_a, b.loan_id AS loan_id_b, min(abs(a.issue_day - b.issue_day)) AS days_apart
FROM book AS a
JOIN book AS b USING (customer, loan_amount, interest_rate, loan_term)
WHERE customer <> '' AND a.loan_id <> '' AND a.loan_id < b.loan_id
  AND abs(a.issue_day - b.issue_day) <= 3
GROUP BY ALL
