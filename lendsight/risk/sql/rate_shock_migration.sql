WITH repriced AS (
    SELECT
        *,
        interest_rate + shock AS rate,
        trunc(greatest(300, least(850,
            CASE WHEN rate <= 6 THEN 780 WHEN rate <= 10 THEN 700 ELSE 600 END
            + least(30, loan_term / 3) - least(50, loan_amount / 2000) - least(150, rate * 12)
        )))::BIGINT AS points
    FROM (SELECT *, unnest([-1, 1, 2, 3])::BIGINT AS shock FROM book)
), shocked AS (
    SELECT
        shock,
        customer AS customer_id,
        coalesce(sum(weight * points) // nullif(sum(weight), 0), 0) AS mean_score,
        sum(loan_amount * (1 + (rate / 100) * (loan_term / 12)) / loan_term) AS payment
    FROM repriced
    GROUP BY shock, customer
)
SELECT
    shock,
    overall_risk_category AS from_category,
    CASE WHEN mean_score >= 750 THEN 'Low Risk' WHEN mean_score >= 650 THEN 'Medium Risk'
         ELSE 'High Risk' END AS to_category,
    count(*) AS customers,
    sum(total_monthly_payment) AS monthly_before,
    sum(payment) AS monthly_after
FROM shocked
JOIN book_customers USING (customer_id)
GROUP BY ALL
