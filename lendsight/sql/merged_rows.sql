-- All rows, valid or not, after each loan's last change has been applied.
SELECT *, NULL::BIGINT AS change_id FROM loans ANTI JOIN {source} USING (loan_id)
UNION ALL
SELECT loan_id, customer_id, loan_amount, interest_rate, loan_term, issue_date, change_id
FROM {source}
WHERE change_type <> 'cancel'
