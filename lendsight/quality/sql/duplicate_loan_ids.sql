SELECT
    loan_id,
    count(*) AS copies,
    count(DISTINCT struct_pack(customer_id, loan_amount, interest_rate, loan_term, issue_date)) AS versions,
    count(DISTINCT customer) AS customers,
    list_sum(list(loan_amount ORDER BY loan_amount DESC)[2:]) AS excess_amount
FROM book
WHERE loan_id <> ''
GROUP BY loan_id
HAVING count(*) > 1
