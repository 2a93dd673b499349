SELECT * EXCLUDE (micros)
FROM delivered_customers
JOIN (
    SELECT customer_id, max(delivered_at) AT TIME ZONE 'UTC' AS last_delivered_at
    FROM accepted_lines
    GROUP BY customer_id
) USING (customer_id)
