-- The min-max form of the isotonic fit, over the default rates of all ranges of scores.
WITH scores AS (
    SELECT
        score,
        count(*) AS loans,
        sum(defaulted)::BIGINT AS defaults,
        sum(count(*)) OVER (ORDER BY score) AS loans_up_to,
        sum(sum(defaulted)) OVER (ORDER BY score) AS defaults_up_to
    FROM labelled
    GROUP BY score
), ranges AS (
    SELECT
        high.*,
        max(
            (high.defaults_up_to - low.defaults_up_to + low.defaults)
            / (high.loans_up_to - low.loans_up_to + low.loans)
        ) OVER (PARTITION BY low.score ORDER BY high.score DESC) AS highest_rate
    FROM scores AS low
    JOIN scores AS high ON low.score <= high.score
)
SELECT score AS credit_risk_score, loans, defaults, min(highest_rate) AS default_probability
FROM ranges
GROUP BY ALL
