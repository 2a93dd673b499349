SELECT
    reject.line_id,
    coalesce(reject.loan_id, '') AS loan_id,
    mend.line_id AS mended_line_id,
    (epoch_us(mend.delivered_at) - epoch_us(reject.delivered_at)) // 1000000 AS seconds_to_mend
FROM checked_lines AS reject
LEFT JOIN accepted_lines AS mend
    ON mend.loan_id = reject.loan_id
   AND mend.loan_id <> ''
   AND (mend.delivered_at, mend.line_id) > (reject.delivered_at, reject.line_id)
WHERE reject.verdict NOT IN ('header', 'accepted')
QUALIFY row_number() OVER (PARTITION BY reject.line_id ORDER BY mend.delivered_at, mend.line_id) = 1
