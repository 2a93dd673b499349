SELECT
    branch,
    date_trunc('day', delivered_at AT TIME ZONE 'UTC') - to_days(days_back::INTEGER) AS window_start,
    count(*) AS data_lines,
    count(*) FILTER (verdict <> 'accepted') AS rejected,
    rejected / data_lines AS reject_rate,
    rejected * 10 > data_lines AS alert
FROM (SELECT *, unnest(range(7)) AS days_back FROM checked_lines WHERE verdict <> 'header')
GROUP BY branch, window_start
