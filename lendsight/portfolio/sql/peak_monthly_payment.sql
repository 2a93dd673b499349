WITH loads AS (
    SELECT
        customer,
        (date_trunc('month', issue_day) + to_months(k::INTEGER))::DATE AS due_month,
        sum(floor(monthly * 1e6 + 0.5)::HUGEINT) AS micros,
        count(*) AS owing
    FROM (
        SELECT *, unnest(generate_series(1, loan_term)) AS k
        FROM book
        WHERE issue_day IS NOT NULL
    )
    GROUP BY ALL
)
SELECT customer AS customer_id, due_month AS peak_month, micros / 1e6 AS peak_payment, owing AS loans_at_peak
FROM loads
QUALIFY row_number() OVER (PARTITION BY customer ORDER BY micros DESC, due_month) = 1
