SELECT line_id, raw_line
FROM checked_lines
WHERE verdict <> 'header' AND len(fields) >= 6 AND isfinite(loan_amount) AND loan_amount > 0
