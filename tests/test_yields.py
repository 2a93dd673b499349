"""Test the yield solvers against a reference bisection with 80-digit precision."""

from decimal import Decimal, localcontext
from itertools import product

import pytest

from lendsight.operators.scoring import read_book
from lendsight.portfolio import yields
from lendsight.portfolio.yields import customer_yield, effective_annual_rate
from tests.support import make_loan, write_tables

RATES = [0.0, 1e-12, 1e-6, 0.003, 0.05, 2.25, 7.5, 19.5, 400.0, 1900.0, 1e6, 1e200]
TERMS = [1, 2, 3, 6, 12, 36, 120, 360, 999, 10**5, 10**9, 2**62]


def exact_yield(loans):
    """Return the annual rate (%) at which the payments' present value equals the principal."""
    with localcontext(prec=80):
        loans = [
            (Decimal(amount), Decimal(rate) / 1200, term)
            for amount, rate, term in loans
        ]
        low, high = Decimal(0), 2 * max(quoted_rate for _, quoted_rate, _ in loans)
        while high - low > high / 10**13:
            rate = (low + high) / 2
            npv = sum(
                amount
                * (
                    (quoted_rate + Decimal(1) / term)
                    * (1 - (1 / (1 + rate)) ** term)
                    / rate
                    - 1
                )
                for amount, quoted_rate, term in loans
            )
            low, high = (rate, high) if npv > 0 else (low, rate)
        return float(1200 * high)


def close_to(value):
    return pytest.approx(value, rel=1e-9, abs=0)


def test_single_loan_yields_match_reference_across_magnitudes(spark, tmp_path):
    cases = {f"{rate} {term}": (rate, term) for rate, term in product(RATES, TERMS)}
    loans = [make_loan(name, name, 900.0, *case) for name, case in cases.items()]
    data_dir = write_tables(
        tmp_path, loans=[*loans, make_loan(rate=-0.1), make_loan(term=-1)]
    )
    expected = {
        name: close_to(exact_yield([(1, *case)])) for name, case in cases.items()
    }

    apr_rows = effective_annual_rate(spark, data_dir).collect()
    assert {row.loan_id: row.apr for row in apr_rows} == expected
    assert all(row.apr >= row.interest_rate for row in apr_rows)
    assert all(row.apr == row.interest_rate for row in apr_rows if row.loan_term == 1)
    yields_df = customer_yield(spark, data_dir).select("customer_id", "annual_yield")
    assert dict(yields_df.collect()) == expected


def test_heterogeneous_pool_yields_match_reference(spark, tmp_path):
    pools = {
        "mostly free": [(1e9, 0.0, 360), (0.01, 1900.0, 1)],
        "short and endless": [(500.0, 1e5, 1), (1e6, 1e-7, 10**12)],
        "long terms a month apart": [
            (1000.0 + n, 0.01 + n / 1000, 10**5 + n) for n in range(30)
        ],
    }
    loans = [
        make_loan("1", name, *loan) for name, pool in pools.items() for loan in pool
    ]
    yields_df = customer_yield(spark, write_tables(tmp_path, loans=loans))
    assert dict(yields_df.select("customer_id", "annual_yield").collect()) == {
        name: pytest.approx(exact_yield(pool), rel=1e-11, abs=0)
        for name, pool in pools.items()
    }


def test_distributed_solver_handles_customers_with_many_terms(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(yields, "POOLS_PER_ROW", 5)
    pools = {
        "many": [(1000.0 + n, 2.0 + n, 3 + 7 * n) for n in range(30)],
        "many and free": [(10.0, 0.0, 10 + n) for n in range(9)],
        "few": [(500.0, 9.0, 12), (700.0, 4.0, 360)],
    }
    loans = [
        make_loan("1", name, *loan) for name, pool in pools.items() for loan in pool
    ]
    yields_df = customer_yield(spark, write_tables(tmp_path, loans=loans))
    assert {
        row.customer_id: (row.loans, row.annual_yield) for row in yields_df.collect()
    } == {
        name: (len(pool), close_to(exact_yield(pool))) for name, pool in pools.items()
    }


def test_customer_yields_match_reference_on_edge_case_data(spark, awkward_dir):
    loans_pdf = (
        read_book(spark, awkward_dir)
        .toPandas()
        .query("loan_term > 0 and interest_rate >= 0")
    )
    pools = loans_pdf.groupby("customer_id")[
        ["loan_amount", "interest_rate", "loan_term"]
    ]
    assert {
        row[0]: row[1:] for row in customer_yield(spark, awkward_dir).collect()
    } == {
        customer_id: (
            len(pool),
            close_to(pool.loan_amount.sum()),
            close_to(exact_yield(pool.itertuples(index=False))),
        )
        for customer_id, pool in pools
    }
