WITH files AS (
    SELECT
        file_name,
        min(delivered_at) AS sent,
        min(line_id) AS first_line,
        list(raw_line ORDER BY raw_line) FILTER (verdict <> 'header') AS content
    FROM checked_lines
    GROUP BY file_name
)
SELECT
    file_name,
    first_value(file_name) OVER (PARTITION BY content ORDER BY sent, first_line) AS original_file,
    len(content) AS data_lines
FROM files
WHERE len(content) > 0
QUALIFY file_name <> original_file
