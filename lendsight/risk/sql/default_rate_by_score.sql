SELECT
    score // 25 * 25 AS score_from,
    count(*) AS loans,
    sum(defaulted)::BIGINT AS defaults,
    avg(defaulted) AS default_rate,
    sum(loan_amount * defaulted) / sum(loan_amount) AS amount_default_rate,
    sum(defaults) OVER (ORDER BY score_from) / nullif(sum(defaults) OVER (), 0) AS defaults_caught
FROM labelled
GROUP BY score_from
