SELECT line_id, raw_line FROM accepted_lines
