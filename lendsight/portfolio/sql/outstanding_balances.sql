WITH running AS (
    SELECT
        *,
        loan_term - len([
            k FOR k IN generate_series(1, least(loan_term, 12 * 2025))
            IF issue_day + to_months(k::INTEGER) <= DATE '2025-02-28'
        ]) AS unpaid
    FROM book
    WHERE loan_term > 0 AND issue_day <= DATE '2025-02-28'
)
SELECT
    customer AS customer_id,
    count(*) AS running_loans,
    sum(loan_amount * unpaid / loan_term) AS principal_left,
    sum(monthly * unpaid) AS repayments_left,
    sum(monthly) AS monthly_payment
FROM running
WHERE unpaid > 0
GROUP BY customer
