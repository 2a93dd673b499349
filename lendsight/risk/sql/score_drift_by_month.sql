WITH binned AS (
    SELECT
        date_trunc('month', issue_day)::DATE AS issue_month,
        score,
        least((score - 300) // 50, 10) AS own_bin,
        unnest(range(11)) AS bin
    FROM book
    WHERE issue_day IS NOT NULL
), months AS (
    SELECT
        issue_month, bin,
        count(*) AS loans,
        avg(score) AS mean_score,
        (count(*) FILTER (bin = own_bin) + 0.5) / (count(*) + 5.5) AS p
    FROM binned
    GROUP BY issue_month, bin
), baseline AS (
    SELECT
        bin,
        (count(*) FILTER (bin = own_bin AND year(issue_month) = 2022) + 0.5)
            / (count(*) FILTER (year(issue_month) = 2022) + 5.5) AS q
    FROM binned
    GROUP BY bin
)
SELECT issue_month, loans, mean_score, sum((p - q) * ln(p / q)) AS psi
FROM months
JOIN baseline USING (bin)
GROUP BY ALL
