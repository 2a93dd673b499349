SELECT line_id, raw_line FROM checked_lines WHERE verdict <> 'header'
