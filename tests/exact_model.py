"""Pure-Python reference for the lending rules, using exact fractions and no library code."""

import csv
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

BANDS = ("Low Risk", "Medium Risk", "High Risk")


def tiered(amount, rate, term):
    base = 780 if rate <= 6 else 700 if rate <= 10 else 600
    return _clamp_score(
        base + min(30, term / 3) - min(50, amount / 2000) - min(150, rate * 12)
    )


def flat(amount, rate, term):
    return _clamp_score(
        600 + min(50, term / 2) - min(100, amount / 1000) - min(100, rate * 10)
    )


def _clamp_score(score):
    return int(max(300, min(850, score)))


def band(score):
    return BANDS[(score < 750) + (score < 650)]


def repayment(amount, rate, term):
    return amount * (1 + (rate / 100) * (term / 12))


def to_millionths(amount):
    return math.floor(Fraction(amount) * 10**6 + Fraction(1, 2))


def group_by_customer(loans):
    """Return the (amount, rate, term) of each valid loan, grouped by customer."""
    loans_by_customer = defaultdict(list)
    for _, customer_id, amount, rate, term, _ in loans:
        if (
            None not in (amount, rate)
            and 0 < amount < math.inf
            and math.isfinite(rate)
            and term
        ):
            loans_by_customer[customer_id or ""].append((amount, rate, term))
    return loans_by_customer


def total_weight(customer_loans):
    return sum(to_millionths(amount) for amount, _, _ in customer_loans)


def customer_score(customer_loans, score_fn=tiered):
    return sum(
        to_millionths(loan[0]) * score_fn(*loan) for loan in customer_loans
    ) // max(total_weight(customer_loans), 1)


def customer_rows(loans, score_fn=tiered):
    """Yield the first nine columns of each customer record."""
    for customer_id, customer_loans in group_by_customer(loans).items():
        band_counts, weighted_score = Counter(
            band(score_fn(*loan)) for loan in customer_loans
        ), customer_score(customer_loans, score_fn)
        yield (
            customer_id,
            sum(loan[0] for loan in customer_loans),
            sum(repayment(*loan) for loan in customer_loans),
            sum(repayment(*loan) / loan[2] for loan in customer_loans),
            weighted_score,
            band(weighted_score),
            *(band_counts[name] for name in BANDS),
        )


def parse_lines(lines):
    """Parse loans from non-header CSV lines that have at least six fields and valid numbers."""
    number_pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    for line in lines:
        fields = next(csv.reader([line]))
        if len(fields) >= 6 and fields[0] != "loan_id":
            field_patterns = zip(
                (number_pattern, number_pattern, r"\s*[+-]?\d+\s*"),
                fields[2:5],
                strict=True,
            )
            is_numeric = all(
                re.fullmatch(pattern, field, re.ASCII)
                for pattern, field in field_patterns
            )
            if is_numeric and -(2**63) <= int(fields[4]) < 2**63:
                yield *fields[:2], float(fields[2]), float(fields[3]), int(
                    fields[4]
                ), fields[5]
