WITH standings AS (
    SELECT
        customer,
        issue_year,
        coalesce(sum(weight * score) // nullif(sum(weight), 0), 0) AS mean_score,
        CASE WHEN mean_score >= 750 THEN 'Low Risk' WHEN mean_score >= 650 THEN 'Medium Risk'
             ELSE 'High Risk' END AS to_category
    FROM book
    JOIN (SELECT DISTINCT year(issue_day) AS issue_year FROM book) ON year(issue_day) <= issue_year
    GROUP BY customer, issue_year
)
SELECT
    issue_year, from_category, to_category,
    count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY issue_year, from_category) AS share
FROM (
    SELECT *, lag(to_category, 1, 'New') OVER (PARTITION BY customer ORDER BY issue_year) AS from_category
    FROM standings
)
GROUP BY issue_year, from_category, to_category
