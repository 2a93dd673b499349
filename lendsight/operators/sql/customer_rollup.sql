SELECT
    * EXCLUDE (micros),
    total_monthly_payment * 12 / total_loans AS debt_service_ratio,
    total_loans / (total_loans * 1.25) AS loan_to_value_ratio,
    TIMESTAMP '2025-03-01 00:00:00' AS processing_timestamp
FROM book_customers
