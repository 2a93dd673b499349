WITH customers AS (
    SELECT
        customer,
        coalesce(sum(weight * flat_score) // nullif(sum(weight), 0), 0)::BIGINT AS flat,
        coalesce(sum(weight * score) // nullif(sum(weight), 0), 0)::BIGINT AS tiered,
        count(*) AS loans,
        count(*) FILTER (band <> flat_band) AS loans_rebanded
    FROM book
    GROUP BY customer
)
SELECT
    customer AS customer_id,
    flat AS flat_score,
    tiered AS tiered_score,
    CASE WHEN flat >= 750 THEN 'Low Risk' WHEN flat >= 650 THEN 'Medium Risk'
         ELSE 'High Risk' END AS flat_category,
    CASE WHEN tiered >= 750 THEN 'Low Risk' WHEN tiered >= 650 THEN 'Medium Risk'
         ELSE 'High Risk' END AS tiered_category,
    loans,
    loans_rebanded
FROM customers
