SELECT line_id, fields, len(fields) AS n_fields, coalesce(fields[1] = 'loan_id', false) AS is_header
FROM split_lines
