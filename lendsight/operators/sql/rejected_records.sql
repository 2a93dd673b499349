SELECT line_id, file_name, raw_line, verdict AS reject_reason
FROM checked_lines
WHERE verdict NOT IN ('header', 'accepted')
