"""Validate fitted models using brute-force fits, optimality conditions and holdout accuracy."""

from dataclasses import fields, replace

import numpy as np
import pandas as pd
import pytest

from lendsight.functions.scoring import BANDS, FLAT, ScoreModel
from lendsight.learning.anomalies import loan_anomaly_scores
from lendsight.learning.defaults import default_probability_model, score_weights_fit
from lendsight.learning.pricing import expected_rate_model
from lendsight.learning.profile_mix import profile_weight_fit
from lendsight.learning.segments import customer_segments, segment_customers
from lendsight.learning.tuning import score_parameter_search, search_parameters
from lendsight.operators.rollup import aggregate_customers
from lendsight.operators.scoring import read_book, build_scored_book
from lendsight.operators.synthetic import LoanGenerator
from lendsight.risk.backtest import read_labelled
from lendsight.schemas import LOAN_COLUMNS
from lendsight.sources.tables import read_table
from tests.support import assert_same_rows, make_scored_book, make_loan, write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tidy_loans(spark):
    generated = LoanGenerator(3000, loans_per_customer=10, bad_amount_share=0).generate(
        spark
    )
    return generated.select(*LOAN_COLUMNS).collect()


def auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(scores) - num_positives
    )


def is_before_2024(dates):
    is_valid_date = pd.to_datetime(dates, format="%Y-%m-%d", errors="coerce").notna()
    return is_valid_date & (dates.str.len() == 10) & (dates < "2024")


def test_score_weights_maximise_the_likelihood(spark, data_dir):
    loans = read_labelled(spark, data_dir).toPandas()
    rate = loans.interest_rate
    features = pd.DataFrame(
        {
            "intercept": 1,
            "mid_tier": (rate > 6) & (rate <= 10),
            "high_tier": rate > 10,
            "term_factor": np.minimum(30, loans.loan_term / 3),
            "amount_factor": np.minimum(50, loans.loan_amount / 2000),
            "rate_factor": np.minimum(150, rate * 12),
        }
    )
    design_matrix, weights = features.to_numpy(float), np.zeros(6)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
        )
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (loans.defaulted - probabilities)
        )

    expected = [
        (name, odds_ratio, len(loans))
        for name, odds_ratio in zip(features, np.exp(weights).tolist())
    ]
    assert_same_rows(score_weights_fit(spark, data_dir), expected, tolerance=1e-8)


def test_default_model_outperforms_credit_score_on_holdout(spark, medium_dir):
    loans = read_labelled(spark, medium_dir, "left").toPandas()
    predictions = default_probability_model(spark, medium_dir).toPandas()
    assert (
        len(predictions)
        == (loans.defaulted.isna() | ~is_before_2024(loans.issue_date)).sum()
    )
    assert predictions.default_probability.between(0, 1).all()

    holdout = predictions.merge(
        loans[["loan_id", "defaulted"]].dropna().drop_duplicates()
    )
    assert holdout.defaulted.sum() >= 300
    baseline_auc = auc(-holdout.credit_risk_score, holdout.defaulted)
    assert auc(holdout.default_probability, holdout.defaulted) > baseline_auc + 0.05


def test_holdout_outcomes_do_not_leak_into_default_model(
    spark, tmp_path_factory, tidy_loans
):
    def predict_defaults(holdout_label, months):
        outcomes = [
            (
                row.loan_id,
                int(n % 7 == 0) if row.issue_date < "2024" else holdout_label,
                months,
            )
            for n, row in enumerate(tidy_loans)
        ]
        tmp_dir = tmp_path_factory.mktemp("outcomes")
        data_dir = write_tables(tmp_dir, loans=tidy_loans, loan_outcomes=outcomes)
        return default_probability_model(spark, data_dir)

    assert_same_rows(predict_defaults(0, 5), predict_defaults(1, 40))


@pytest.mark.parametrize("labels", [[0], [1, 1], [0, 1]])
def test_models_handle_minimal_training_data(spark, tmp_path, labels):
    training_loans = [
        make_loan(str(n), rate=5.0 + n, issued="2023-01-01") for n in range(len(labels))
    ]
    outcomes = [(str(n), label, 1) for n, label in enumerate(labels)]
    data_dir = write_tables(
        tmp_path, loans=[*training_loans, make_loan("new")], loan_outcomes=outcomes
    )
    [prediction] = default_probability_model(spark, data_dir).collect()
    assert 0 <= prediction.default_probability <= 1
    assert score_weights_fit(spark, data_dir).count() == 6
    assert 4 < expected_rate_model(spark, data_dir).first().expected_rate < 7


def test_rate_model_outperforms_training_median_baseline(spark, medium_dir):
    loans = read_table(spark, medium_dir, "loans").toPandas().dropna(subset="loan_term")
    loans = loans[np.isfinite(loans.loan_amount)].query(
        "loan_amount > 0 and loan_term != 0"
    )
    is_training = np.isfinite(loans.interest_rate) & is_before_2024(loans.issue_date)

    predictions = expected_rate_model(spark, medium_dir).toPandas()
    assert len(predictions) == (~is_training).sum()
    assert (
        np.isfinite(predictions.expected_rate).all()
        and not np.isinf(predictions.interest_rate).any()
    )
    baseline_error = (
        (predictions.interest_rate - loans.interest_rate[is_training].median())
        .abs()
        .median()
    )
    assert (
        predictions.interest_rate - predictions.expected_rate
    ).abs().median() < 0.8 * baseline_error


@pytest.mark.usefixtures("as_if_large")
def test_holdout_rates_do_not_leak_into_rate_model(spark, tmp_path_factory, tidy_loans):
    def predict_rates(holdout_rate):
        loans = [
            row if row.issue_date < "2024" else (*row[:3], holdout_rate, *row[4:])
            for row in tidy_loans
        ]
        loans += [
            make_loan("1", None, issued="2023-01-01"),
            make_loan("2", None, rate=holdout_rate),
        ] * 30
        data_dir = write_tables(tmp_path_factory.mktemp("rates"), loans=loans)
        return expected_rate_model(spark, data_dir).drop("interest_rate")

    assert_same_rows(predict_rates(50.0), predict_rates(None))


def test_profile_weights_meet_the_optimality_conditions(spark, data_dir):
    loans = read_book(spark, data_dir).toPandas()
    densities = {}
    for row in read_table(spark, data_dir, "risk_profiles").collect():
        widths = np.array(
            [row.max_loan - row.min_loan, row.max_interest - row.min_interest]
        )
        if np.isfinite(widths).all() and (widths > 0).all():
            in_range = loans.loan_amount.between(row.min_loan, row.max_loan)
            in_range &= loans.interest_rate.between(row.min_interest, row.max_interest)
            densities[row.profile] = in_range / widths.prod()
    densities = pd.DataFrame(densities).loc[lambda df: df.any(axis=1)]

    fitted = profile_weight_fit(spark, data_dir).toPandas().set_index("profile")
    weights = fitted.fitted_weight
    assert set(fitted.loans_used) == {len(densities)}
    assert (weights >= 0).all() and weights.sum() == pytest.approx(1)
    gradient = densities.div(densities @ weights, axis=0).mean()
    assert (gradient < 1 + 1e-9).all() and np.allclose(
        gradient[weights > 0], 1, rtol=1e-9
    )


def test_segment_inertia_is_comparable_to_best_kmeans_restart(spark, data_dir):
    customers = customer_segments(spark, data_dir).toPandas()
    features = np.c_[
        customers.avg_risk_score, np.log(customers[["total_loans", "loans"]])
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(assignments):
        centroids = pd.DataFrame(features).groupby(assignments).mean().to_numpy()
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        assignments = np.random.default_rng(seed).integers(3, size=len(features))
        for _ in range(50):
            assignments = compute_squared_distances(assignments).argmin(axis=1)
        return compute_squared_distances(assignments).min(axis=1).sum()

    segments = customers.segment.to_numpy()
    distances = compute_squared_distances(segments)
    assert set(segments) == {0, 1, 2}
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert distances[np.arange(len(segments)), segments].sum() <= 1.01 * min(
        map(compute_kmeans_inertia, range(10))
    )


def test_segments_do_not_depend_on_partitioning(spark, small_dir):
    customers = aggregate_customers(read_book(spark, small_dir))
    assert_same_rows(
        segment_customers(customers.repartition(5)), segment_customers(customers)
    )


def test_identical_customers_form_one_segment(spark):
    customers = aggregate_customers(
        make_scored_book(spark, [make_loan(customer=name) for name in "abcd"])
    )
    assert [row.segment for row in segment_customers(customers).collect()] == [0] * 4


def test_data_entry_errors_rank_as_top_anomalies(spark, tmp_path, tidy_loans):
    # Synthetic errors: cents entered as whole units, a missing decimal point and a flipped sign.
    entry_errors = [
        make_loan("loan_amount", "1001", amount=1_500_000.0),
        make_loan("interest_rate", None, rate=725.0),
        make_loan("loan_term", "1002", term=-36),
    ]
    repeat_customer_loans = [make_loan("habit", "regular", 2_000.0, 3.0)] * 30
    repeat_customer_loans.append(make_loan("break", "regular", 30_000.0, 9.0))
    new_customer_loan = make_loan("stranger", "stranger", 30_000.0, 9.0)
    loans = [*tidy_loans, *entry_errors, *repeat_customer_loans, new_customer_loan]
    ranked = loan_anomaly_scores(spark, write_tables(tmp_path, loans=loans)).toPandas()

    assert len(ranked) == len(loans)
    assert ranked.anomaly_rank.eq(
        ranked.anomaly_score.rank(method="min", ascending=False)
    ).all()
    top_anomalies = ranked.nsmallest(3, "anomaly_rank")
    assert top_anomalies.loan_id.eq(top_anomalies.oddest_field).all()
    by_id = ranked.set_index("loan_id")
    outlier_row = by_id.loc["break"]
    new_customer_row = by_id.loc["stranger"]
    assert (
        outlier_row.book_deviation
        == new_customer_row.book_deviation
        == new_customer_row.customer_deviation
    )
    assert outlier_row.customer_deviation > 5 * new_customer_row.customer_deviation


def test_tuned_parameters_produce_target_band_distribution(spark, medium_dir):
    history = score_parameter_search(spark, medium_dir).orderBy("step").collect()
    best = history[-1]
    assert [row.is_best for row in history] == [False] * (len(history) - 1) + [True]

    model = ScoreModel(*(best[parameter.name] for parameter in fields(ScoreModel)))
    customers = aggregate_customers(
        build_scored_book(read_table(spark, medium_dir, "loans"), model)
    )
    categories = (
        customers.select("overall_risk_category").toPandas().overall_risk_category
    )
    shares = categories.value_counts(normalize=True)[list(BANDS)].tolist()
    assert shares == pytest.approx([best.low_share, best.medium_share, best.high_share])
    assert shares == pytest.approx([0.3, 0.4, 0.3], abs=0.01)


def test_search_improves_monotonically_from_all_high_risk_model(spark, small_dir):
    history = search_parameters(
        read_book(spark, small_dir), [("flat", FLAT)], tolerance=0, max_steps=3
    )
    errors = [row.misplaced_share for row in history.orderBy("step").collect()]
    assert errors == sorted(set(errors), reverse=True)
    assert errors[0] > 0.6 and errors[-1] < 0.01


def test_search_adjusts_individual_parameters_when_rescaling_is_ineffective(spark):
    rates = [3.0] * 3 + [8.0] * 4 + [15.0] * 3
    book = make_scored_book(
        spark, [make_loan(customer=str(n), rate=rate) for n, rate in enumerate(rates)]
    )
    rate_agnostic_model = replace(
        FLAT, base_low=730.0, base_mid=730.0, base_high=730.0, rate_weight=0.0
    )
    history = (
        search_parameters(book, [("blind to rates", rate_agnostic_model)])
        .orderBy("step")
        .collect()
    )
    assert {row.move for row in history[1:]} == {"raise base_low", "lower base_high"}
    assert history[-1].misplaced_share == 0
