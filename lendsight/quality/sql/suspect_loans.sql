SELECT *
FROM (
    SELECT
        loan_id, customer_id, loan_amount, interest_rate, loan_term, issue_date,
        unnest([
            CASE WHEN coalesce(trim(loan_id, ' '), '') = '' THEN 'blank_loan_id' END,
            CASE WHEN trim(customer, ' ') = '' THEN 'blank_customer_id' END,
            CASE WHEN issue_day IS NULL THEN 'bad_date' END,
            CASE WHEN issue_day NOT BETWEEN '2022-01-01' AND '2025-03-01' THEN 'date_out_of_range' END,
            CASE WHEN interest_rate < 0 THEN 'negative_rate' END,
            CASE WHEN interest_rate > 100 THEN 'rate_over_100' END,
            CASE WHEN loan_term < 0 THEN 'negative_term' END
        ]) AS warning
    FROM book
)
WHERE warning IS NOT NULL
