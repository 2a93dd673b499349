"""Small edge-case tables with nulls, duplicates, ties, hot keys and boundary values.

All of the data is synthetic, including the deliberately malformed CSV lines.
"""

import random
from dataclasses import astuple, replace
from datetime import date, timedelta
from math import inf, nan

from lendsight.functions.scoring import FLAT, TIERED
from tests.support import HEADER_LINE, START, make_loan

_EDGE_CASE_IDS = [
    *(None, "", " ", "007", " 7", "loan_id", "TMP-1"),
    *("1" * 18, "1" * 19, "70000", "5\n", "#1"),
]
_EDGE_CASE_CUSTOMERS = [
    *(
        None,
        "",
        "  ",
        "0",
        "07",
        " 7",
        "7 ",
        "\t7",
        "KB-1",
        "kb-1",
        "0KB-1",
        "ÅS",
        "ås",
    ),
    *("顧客", "😀", "～", "a,b", 'x "B"', '"', "back\\slash", "two\rlines", "n" * 1000),
]
_EDGE_CASE_AMOUNTS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -500.0,
    1e-9,
    0.005,
    11185.04,
    12001.0,
    4e12,
]
_EDGE_CASE_RATES = [
    None,
    nan,
    inf,
    0.0,
    -0.0,
    -3.5,
    -400.0,
    6.0,
    6.01,
    10.0,
    10.01,
    100.0,
    1621.0,
]
_EDGE_CASE_TERMS = [None, 0, 1, 2, -12, -999, 999]
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "pending",
        "28/02/2025",
        "2025-02-30",
        "2023-02-29",
        "2024-02-29",
        "2024-1-5",
    ),
    *(
        " 2024-06-11",
        "2024-06-11\n",
        "2024-06-11 00:00:00",
        "2024-06",
        "0000-01-01",
        "0999-05-05",
    ),
    *(
        "1970-01-01",
        "2099-12-31",
        "9999-11-30",
        "9999-12-31",
        "2025-02-28",
        "2025-01-31",
    ),
    *("2021-12-31", "2022-01-01", "2025-03-01", "2025-03-02", "２０２４-01-01"),
]
_EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "abc",
        "nan",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0x10",
        "1_000",
        '"1,000"',
    ),
    *(
        "4.5%",
        "36.0",
        "5.",
        ".5",
        ".",
        "+7",
        "- 7",
        "-0",
        "1e3",
        "1E+2",
        "1e",
        "7e999",
        "1e-999",
    ),
    *(
        " 12 ",
        "\t12\x0b",
        "\x0c12",
        "\xa012",
        "12\x00",
        "３６",
        '"24"',
        '"2"4',
        "0" * 30 + "12",
    ),
    *("9" * 22, "9223372036854775807", "9223372036854775808", "-9223372036854775808"),
]
_EDGE_CASE_LINES = [
    *(
        HEADER_LINE,
        HEADER_LINE.upper(),
        "loan_id",
        '"loan_id",x',
        '"loan"_id,x',
        " loan_id,x",
    ),
    *("", " ", ",", ",,,,,", '"', '""', '"""'),
    *("#1,2,3000,4,12,x", "1;2;3000;4;12;x", "1,2,3000,4,12"),
    *(
        '1,"2,3000,4,12,x',
        '1,2,3000,4,12,"open',
        '1,a"b,3000,4,12,c"d',
        '1,"a""b"c""d,3000,4,12,',
    ),
    *(
        '1,a\\,3000,4,12,"\\"',
        '1, "a,b",3000,4,12,x',
        "1,2,3000,4,12,x," + '"y""z",' * 2000,
    ),
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "loans": _generate_loans(rng),
        "loan_lines": _generate_lines(rng),
        "loan_changes": _generate_changes(rng),
        "loan_outcomes": _generate_outcomes(rng),
        "score_models": _generate_models(),
        "risk_profiles": [
            ("small", 500.0, 12_000.0, 2.0, 6.0, 0.3),
            ("wide", 4_000.0, 50_000.0, 3.0, 12.0, 0.4),
            ("", 11_000.0, 90_000.0, 9.0, 15.0, 0.2),
            ("single rate", 0.0, 1e5, 6.0, 6.0, 0.05),
            ("unbounded", 80_000.0, inf, 0.0, 9.0, 0.05),
            ("upside down", 9_000.0, 1_000.0, 9.0, 3.0, 0.0),
            ("unused", 1e7, 2e7, 1.0, 2.0, 0.0),
        ],
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.12):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_loan(rng):
    issue_date = date(2022, 1, 1) + timedelta(
        rng.choice([0, 360, 880, 1120]) + rng.randrange(36)
    )
    amount = rng.choice(
        [1_000.0, 4_000.0, 12_000.0, rng.randrange(50_000, 9_000_000) / 100]
    )
    return (
        _maybe_edge_case(
            rng,
            _maybe_edge_case(rng, str(rng.randrange(400)), ["13"], 0.3),
            _EDGE_CASE_IDS,
        ),
        _maybe_edge_case(
            rng,
            _maybe_edge_case(rng, str(rng.randrange(150)), ["7"], 0.3),
            _EDGE_CASE_CUSTOMERS,
            0.2,
        ),
        _maybe_edge_case(rng, amount, _EDGE_CASE_AMOUNTS),
        _maybe_edge_case(
            rng, rng.choice([2.0, 3.0, 4.25, 5.5, 6.5, 11.0]), _EDGE_CASE_RATES
        ),
        _maybe_edge_case(rng, rng.choice([6, 12, 36, 96]), _EDGE_CASE_TERMS),
        _maybe_edge_case(rng, issue_date.isoformat(), _EDGE_CASE_DATES, 0.2),
    )


def _generate_loans(rng):
    rows = [_generate_loan(rng) for _ in range(900)]
    rows += rng.sample(rows, 40)
    rows += [make_loan("copied", "copier")] * 60
    rows += [
        make_loan(f"twin{n % 25}", "twins", issued=f"2024-05-{n % 9 + 1:02}")
        for n in range(70)
    ]
    rows += [make_loan(str(500 + n), f"equal{n}", 12_000.0, 3.0) for n in range(130)]
    rows += [
        make_loan("801", "dust", 1e-9),
        make_loan("802", "dust", 2e-9),
        make_loan("803", "gone", -1.0),
    ]
    rng.shuffle(rows)
    return rows


def _generate_line(rng):
    fields = ["" if value is None else str(value) for value in _generate_loan(rng)]
    fields = [field.replace("\n", "").replace("\r", "") for field in fields]
    if rng.random() < 0.3:
        fields = ['"' + field.replace('"', '""') + '"' for field in fields]
    return ",".join(fields)


def _generate_lines(rng):
    lines = [_generate_line(rng) for _ in range(500)] + _EDGE_CASE_LINES * 2
    # Use one customer per line: summing huge repayments of opposite sign is unstable in doubles.
    for n, text in enumerate(_EDGE_CASE_NUMBERS):
        lines += [
            f"1,a{n},{text},5,36,d",
            f"2,b{n},900,{text},36,d",
            f"3,c{n},900,5,{text},d",
        ]
    rng.shuffle(lines)
    files = [[HEADER_LINE, *lines[start::12]] for start in range(12)]
    files += [
        files[0],
        files[1][::-1],
        files[2][:-1],
        files[3][1:],
        files[4] + files[4][-1:],
    ]
    files += [[HEADER_LINE], [HEADER_LINE], ["x", "x", "y"], ["x", "y", "y"]] + [
        [""]
    ] * 25
    rows = []
    for file_index, file_lines in enumerate(files):
        sent_at = START + timedelta(
            days=rng.randrange(12), microseconds=rng.choice([-1, 0, 10**9])
        )
        for line in file_lines:
            rows.append(
                (
                    len(rows),
                    f"file {file_index}.csv",
                    f"b{file_index % 3}",
                    sent_at,
                    line,
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_changes(rng):
    rows = []
    for change_id in rng.sample(range(-50, 5000), 800):
        change_type = rng.choice(
            ["new"] * 5 + ["amend"] * 2 + ["cancel"] * 2 + ["CANCEL"]
        )
        offset = timedelta(microseconds=rng.choice([0, 0, 1, -1, 7 * 10**8]))
        changed_at = START + timedelta(minutes=30 * rng.randrange(300)) + offset
        delay = timedelta(
            hours=rng.choice([-1, 0, 1, 90]), microseconds=rng.choice([0, 1])
        )
        unchanged_loans = [
            make_loan("13"),
            make_loan("13", None, nan, -0.0),
            make_loan("13", None, nan, 0.0),
        ]
        fields = _maybe_edge_case(rng, _generate_loan(rng), unchanged_loans, 0.2)
        if change_type == "cancel" and rng.random() < 0.7:
            fields = (fields[0], None, None, None, None, None)
        rows.append((change_id, change_type, changed_at, changed_at + delay, *fields))
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _generate_outcomes(rng):
    loan_ids = [str(n) for n in range(600) if n % 3] + ["", "007", "copied", "unknown"]
    return [
        (
            loan_id,
            _maybe_edge_case(rng, int(rng.random() < 0.3), [None, 2]),
            _maybe_edge_case(rng, rng.randrange(1, 12), [None, 0, -1]),
        )
        for loan_id in loan_ids
    ]


def _generate_models():
    models = [
        TIERED,
        FLAT,
        replace(TIERED, low_rate_limit=12.0, base_low=900.5, term_divisor=-2.0),
        replace(TIERED, base_low=0.0, base_mid=0.0, base_high=0.0),
        replace(TIERED, term_divisor=0.0),
        replace(TIERED, amount_divisor=-0.0),
        replace(TIERED, rate_cap=None),
        replace(TIERED, base_mid=nan),
        replace(TIERED, term_cap=inf),
    ]
    return [
        (model_id, f"draft {model_id}", *astuple(model))
        for model_id, model in enumerate(models, -1)
    ]
