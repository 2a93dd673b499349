WITH affected AS (
    SELECT customer AS customer_id FROM book SEMI JOIN latest_changes USING (loan_id)
    UNION
    SELECT customer FROM merged_book WHERE change_id IS NOT NULL
)
SELECT
    customer_id,
    CASE WHEN earlier.micros IS NULL THEN 'insert' WHEN later.micros IS NULL THEN 'delete'
         ELSE 'update' END AS action,
    earlier.total_loans AS old_total_loans,
    later.total_loans AS new_total_loans,
    earlier.avg_risk_score AS old_score,
    later.avg_risk_score AS new_score
FROM affected
LEFT JOIN book_customers AS earlier USING (customer_id)
LEFT JOIN merged_customers AS later USING (customer_id)
