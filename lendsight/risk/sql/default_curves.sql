WITH ages AS (
    SELECT
        band AS risk_category,
        months_observed::BIGINT AS age_months,
        (sum(count(*)) OVER (PARTITION BY band ORDER BY months_observed DESC))::BIGINT AS at_risk,
        sum(defaulted)::BIGINT AS defaults
    FROM labelled
    WHERE months_observed >= 1
    GROUP BY band, months_observed
)
SELECT
    *,
    1 - product(1 - defaults / at_risk) OVER (PARTITION BY risk_category ORDER BY age_months)
        AS cumulative_default
FROM ages
