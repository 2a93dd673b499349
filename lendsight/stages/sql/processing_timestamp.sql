SELECT customer_id, TIMESTAMP '2025-03-01 00:00:00' AS processing_timestamp FROM book_customers
