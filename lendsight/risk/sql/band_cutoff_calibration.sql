WITH reach AS (
    SELECT avg_risk_score, count(*) OVER (ORDER BY avg_risk_score DESC) AS reached, count(*) OVER () AS n
    FROM book_customers
), cutoffs (place, risk_category, min_score) AS (
    SELECT 1, 'Low Risk', max(avg_risk_score) FROM reach WHERE reached * 10 >= n * 3
    UNION ALL
    SELECT 2, 'Medium Risk', max(avg_risk_score) FROM reach WHERE reached * 10 >= n * 7
    UNION ALL
    SELECT 3, 'High Risk', 300
), rebanded AS (
    SELECT
        overall_risk_category,
        (SELECT coalesce(min(place), 3) FROM cutoffs WHERE min_score <= avg_risk_score) AS new_place
    FROM book_customers
)
SELECT
    risk_category,
    min_score,
    (SELECT count(*) FROM rebanded WHERE new_place = place) AS new_customers,
    (SELECT count(*) FROM rebanded WHERE overall_risk_category = risk_category) AS current_customers
FROM cutoffs
