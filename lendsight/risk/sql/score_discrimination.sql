WITH scores AS (
    SELECT *, unnest(['tiered', 'flat']) AS model, unnest([score, flat_score]) AS points
    FROM (
        SELECT
            *,
            unnest([CASE WHEN issue_day IS NULL THEN 'unknown' ELSE issue_date[:4] END, 'ALL']) AS issue_year
        FROM labelled
    )
), ranked AS (
    SELECT
        *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        sum(defaulted) OVER rising / nullif(sum(defaulted) OVER everything, 0)
            - sum(1 - defaulted) OVER rising / nullif(sum(1 - defaulted) OVER everything, 0) AS gap
    FROM scores
    WINDOW
        everything AS (PARTITION BY model, issue_year),
        rising AS (PARTITION BY model, issue_year ORDER BY points)
)
SELECT
    model,
    issue_year,
    count(*) AS loans,
    sum(defaulted)::BIGINT AS defaults,
    (avg(mid_rank) FILTER (defaulted = 0) - (loans - defaults + 1) / 2) / nullif(defaults, 0) AS auc,
    max(abs(gap)) AS ks
FROM ranked
GROUP BY model, issue_year
