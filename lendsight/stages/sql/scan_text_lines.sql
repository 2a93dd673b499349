SELECT raw_line FROM loan_lines
