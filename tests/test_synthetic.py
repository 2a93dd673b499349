import math

import pytest

from lendsight.operators.synthetic import LoanGenerator, BorrowerProfile
from lendsight.plans.customer_load import load_to_table
from lendsight.plans.loan_files import generate_csv, job_synth_to_csv
from lendsight.sources.tables import read_table
from lendsight.stages import generator
from tests.support import to_sorted_rows

GENERATOR = LoanGenerator(0)


@pytest.fixture(scope="module")
def loans(spark, medium_dir):
    loans_pdf = job_synth_to_csv(spark, medium_dir).toPandas()
    return loans_pdf.set_index("loan_id", verify_integrity=True)


def assert_mean(values, expected):
    assert abs(values.mean() - expected) < 5 * values.std() / math.sqrt(len(values))


def test_ids_and_dates_cover_expected_ranges(spark, medium_dir, loans):
    num_loans = read_table(spark, medium_dir, "loans").count()
    assert set(loans.index) == {str(loan_id) for loan_id in range(1, num_loans + 1)}
    assert loans.notna().all(axis=None)

    customer_ids = loans.customer_id.astype(int)
    max_customer_id = 1000 + math.ceil(2 * num_loans / 5)
    assert customer_ids.between(1001, max_customer_id).all()
    assert_mean(customer_ids, (1001 + max_customer_id) / 2)
    issue_dates = loans.issue_date
    assert (issue_dates.min(), issue_dates.max(), issue_dates.nunique()) == (
        "2022-01-01",
        "2025-03-01",
        1156,
    )


def test_terms_and_invalid_amounts_match_expected_proportions(loans):
    assert set(loans.loan_term) == set(GENERATOR.terms)
    for term in GENERATOR.terms:
        assert_mean(loans.loan_term == term, 1 / 9)
    assert_mean(loans.loan_amount < 0, 0.02)


def test_amounts_and_rates_are_uniform_within_borrower_profile(
    spark, medium_dir, loans
):
    profiles_pdf = generator.synth_customer_profiles(spark, medium_dir).toPandas()
    joined_pdf = loans.merge(profiles_pdf, on="customer_id")
    assert len(joined_pdf) == len(loans)
    for name, share, *bounds in GENERATOR.profiles:
        assert_mean(profiles_pdf.profile == name, share)
        profile_loans_pdf = joined_pdf[joined_pdf.profile == name]
        amounts = profile_loans_pdf.loan_amount.abs()
        rates = profile_loans_pdf.interest_rate
        for values, (low, high) in ((amounts, bounds[:2]), (rates, bounds[2:])):
            assert values.between(low, high).all() and values.round(2).equals(values)
            assert_mean(values, (low + high) / 2)
        assert [rates.min(), rates.max()] == bounds[2:]
        assert abs(amounts.corr(rates)) < 5 / math.sqrt(len(profile_loans_pdf))


@pytest.mark.parametrize(
    "stage",
    [
        generator.synth_loan_keys,
        generator.synth_profile_lookup,
        generator.synth_amounts_rates,
        generator.synth_bad_amounts,
        generator.synth_terms,
        generator.synth_issue_dates,
    ],
)
def test_stage_output_matches_generated_file(spark, medium_dir, loans, stage):
    stage_pdf = (
        stage(spark, medium_dir).toPandas().set_index("loan_id").loc[loans.index]
    )
    if stage is generator.synth_amounts_rates:
        loans = loans.assign(loan_amount=loans.loan_amount.abs())
    common_columns = stage_pdf.columns.intersection(loans.columns)
    assert len(common_columns) and stage_pdf[common_columns].equals(
        loans[common_columns]
    )


def test_output_depends_on_seed_not_parallelism(spark, configure):
    def generate_rows(seed, parallelism):
        configure("spark.sql.leafNodeDefaultParallelism", parallelism)
        return to_sorted_rows(LoanGenerator(300, seed).generate(spark))

    assert generate_rows(1, "1") == generate_rows(1, "7") != generate_rows(2, "7")


def test_generated_files_load_without_preprocessing(spark, tmp_path):
    for num_loans in (2000, 500):
        generate_csv(spark, num_loans, 3, str(tmp_path))
    load_to_table(spark, str(tmp_path), "generated")
    accepted_count = (
        spark.table("generated").toPandas().filter(like="_risk_loans").to_numpy().sum()
    )
    reject_reasons = [
        row.reject_reason for row in spark.table("generated_rejects").collect()
    ]
    assert accepted_count + len(reject_reasons) == 500
    assert set(reject_reasons) == {"non_positive_amount"}


@pytest.mark.parametrize("shares", [[], [0.9], [0.5, 0.5]])
def test_rejects_invalid_profiles(shares):
    with pytest.raises(ValueError):
        LoanGenerator(
            1,
            profiles=tuple(
                BorrowerProfile("same", share, 1, 2, 3, 4) for share in shares
            ),
        )
