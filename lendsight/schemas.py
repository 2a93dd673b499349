"""Explicit schemas for the input tables. Schema inference is never used."""

LOAN_COLUMNS = (
    "loan_id",
    "customer_id",
    "loan_amount",
    "interest_rate",
    "loan_term",
    "issue_date",
)

LOANS_SCHEMA = (
    "loan_id string, customer_id string, loan_amount double, interest_rate double, "
    "loan_term bigint, issue_date string"
)

INPUT_TABLES = {
    "loans": LOANS_SCHEMA,
    "loan_lines": (
        "line_id bigint, file_name string, branch string, delivered_at timestamp, raw_line string"
    ),
    "loan_changes": (
        "change_id bigint, change_type string, changed_at timestamp, published_at timestamp, "
        + LOANS_SCHEMA
    ),
    "loan_outcomes": "loan_id string, defaulted int, months_observed int",
    "score_models": (
        "model_id bigint, model_name string, low_rate_limit double, mid_rate_limit double, "
        "base_low double, base_mid double, base_high double, term_divisor double, term_cap double, "
        "amount_divisor double, amount_cap double, rate_weight double, rate_cap double"
    ),
    "risk_profiles": (
        "profile string, min_loan double, max_loan double, min_interest double, "
        "max_interest double, probability double"
    ),
}
