SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (verdict = 'header') AS headers,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'malformed') AS malformed,
    count(*) FILTER (verdict = 'bad_amount') AS bad_amount,
    count(*) FILTER (verdict = 'non_positive_amount') AS non_positive_amount,
    count(*) FILTER (verdict = 'bad_rate') AS bad_rate,
    count(*) FILTER (verdict = 'bad_term') AS bad_term,
    count(*) FILTER (verdict = 'zero_term') AS zero_term,
    coalesce(sum(loan_amount) FILTER (verdict = 'accepted'), 0) AS accepted_amount
FROM checked_lines
GROUP BY file_name
