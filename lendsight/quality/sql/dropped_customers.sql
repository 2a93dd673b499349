SELECT
    coalesce(customer_id, '') AS customer_id,
    count(*) AS dropped_rows,
    count(*) FILTER (isfinite(loan_amount) AND loan_amount <= 0) AS non_positive_rows
FROM loans
WHERE coalesce(customer_id, '') NOT IN (SELECT customer FROM book)
GROUP BY 1
