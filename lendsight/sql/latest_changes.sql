-- The last change of each loan.
SELECT *
FROM {source}
WHERE loan_id <> ''
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, change_id DESC) = 1
