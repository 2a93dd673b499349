SELECT
    customer AS customer_id,
    count(*) AS open_loans,
    sum(loan_amount) AS open_amount,
    sum(loan_amount * coalesce(rate, (SELECT avg(defaulted) FROM labelled), 0)) AS expected_default_amount
FROM book
ANTI JOIN labelled USING (loan_id)
LEFT JOIN (
    SELECT score // 25 AS bucket, avg(defaulted) AS rate FROM labelled GROUP BY bucket
) ON bucket = score // 25
GROUP BY customer
