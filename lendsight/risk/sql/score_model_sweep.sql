WITH models AS (
    SELECT *
    FROM score_models
    WHERE isfinite(COLUMNS(* EXCLUDE (model_id, model_name))) AND term_divisor <> 0 AND amount_divisor <> 0
), rescored AS (
    SELECT
        model_id, customer, loan_amount, weight,
        trunc(greatest(300, least(850,
            CASE WHEN interest_rate <= low_rate_limit THEN base_low
                 WHEN interest_rate <= mid_rate_limit THEN base_mid
                 ELSE base_high END
            + least(term_cap, loan_term / term_divisor)
            - least(amount_cap, loan_amount / amount_divisor)
            - least(rate_cap, interest_rate * rate_weight)
        )))::BIGINT AS points
    FROM book, models
), holders AS (
    SELECT
        model_id,
        sum(loan_amount) AS amount,
        coalesce(sum(weight * points) // nullif(sum(weight), 0), 0) AS points
    FROM rescored
    GROUP BY model_id, customer
), bands (risk_category, lowest, highest) AS (
    VALUES ('Low Risk', 750, 850), ('Medium Risk', 650, 749), ('High Risk', 0, 649)
)
SELECT
    model_id,
    risk_category,
    (
        SELECT count(*) FROM rescored
        WHERE model_id = models.model_id AND points BETWEEN lowest AND highest
    ) AS loans,
    (
        SELECT count(*) FROM holders
        WHERE model_id = models.model_id AND points BETWEEN lowest AND highest
    ) AS customers,
    (
        SELECT coalesce(sum(amount), 0) FROM holders
        WHERE model_id = models.model_id AND points BETWEEN lowest AND highest
    ) AS customer_amount
FROM models, bands
