SELECT customer AS customer_id, count(*) AS estimated_loans, (sum(count(*)) OVER ())::BIGINT AS all_loans
FROM book
GROUP BY customer
QUALIFY estimated_loans > 0.005 * all_loans
