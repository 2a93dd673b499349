SELECT
    holder.customer_id,
    avg_risk_score,
    min(score) AS worst_score,
    count(*) AS high_risk_loans,
    sum(loan_amount) AS high_risk_amount,
    sum(loan_amount / total_loans) AS high_risk_share
FROM book
JOIN book_customers AS holder ON holder.customer_id = customer
WHERE avg_risk_score >= 650 AND score < 650
GROUP BY ALL
