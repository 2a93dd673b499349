-- Each line with its unquoted fields.
SELECT
    *,
    CASE WHEN raw_line = '' THEN [] ELSE [
        CASE WHEN starts_with(field, '"')
             THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                  || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
             ELSE field END
        FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] END AS fields
FROM {source}
