import csv
from itertools import product

from pyspark.sql import functions as F

from lendsight.functions.csv_text import split_fields
from lendsight.operators.ingest import accepted_loans, validate_lines, rejected_lines
from lendsight.sources.tables import create_local_df
from tests.support import HEADER_LINE, assert_same_rows

# Synthetic test data; most of these lines are intentionally invalid.
VALIDATION_CASES = [
    (HEADER_LINE, "header"),
    ("loan_id,x", "header"),
    ('"loan_id"', "header"),
    ("1,2001,10000,5.0,36,2024-01-15", "accepted"),
    ("1,2001,10000,5.0,36,2024-01-15", "accepted"),
    ("2,2003,1000,5.0,36,", "accepted"),
    ("3,2003,1000,5.0,36,not-a-date,extra", "accepted"),
    ('4,"20,04",1000,5.0,36,2024-01-15', "accepted"),
    ("5,,1000,5.0,36,2024-01-15", "accepted"),
    (",2005, 1000 , 5.0 , 36 ,2024-01-15", "accepted"),
    ("7,2007,1000,5.0,-12,2024-01-15", "accepted"),
    ("8,2001,-500,5.0,36,2024-01-15", "non_positive_amount"),
    ("9,2001,0,abc,0,2024-01-15", "non_positive_amount"),
    ("9,2001,1e-999,5.0,36,2024-01-15", "non_positive_amount"),
    ("10,2002,1000,abc,x,2024-01-15", "bad_rate"),
    ("11,2002,1000,nan,36,2024-01-15", "bad_rate"),
    ("11,2002,1000,7e999,36,2024-01-15", "bad_rate"),
    ("12,2002,1000,5.0,36.0,2024-01-15", "bad_term"),
    ("12,2002,1000,5.0,３６,2024-01-15", "bad_term"),
    ("12,2002,1000,5.0,9223372036854775808,2024-01-15", "bad_term"),
    ("13,2002,1000,5.0,-0,2024-01-15", "zero_term"),
    ("14,2002,1000,5.0,36", "malformed"),
    ("15,2006", "malformed"),
    ('16,"2006,1000,5.0,36,2024-01-15', "malformed"),
    ("", "malformed"),
    (HEADER_LINE.upper(), "bad_amount"),
    ("17,2006,abc,5.0,36,2024-01-15", "bad_amount"),
    ("18,2006,1d,5.0,36,2024-01-15", "bad_amount"),
    ("18,2006,1_000,5.0,36,2024-01-15", "bad_amount"),
    ("19,2006,nan,5.0,36,2024-01-15", "bad_amount"),
    ("20,2006,inf,5.0,36,2024-01-15", "bad_amount"),
    ("20,2006,-7e999,5.0,36,2024-01-15", "bad_amount"),
]


def make_lines_df(spark, lines):
    return create_local_df(
        spark, [(line,) for line in lines], "raw_line string"
    ).repartition(2)


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a," ', repeat=length)
    ]
    split_df = make_lines_df(spark, lines).withColumn(
        "fields", split_fields(F.col("raw_line"))
    )
    assert_same_rows(split_df, [(line, next(csv.reader([line]))) for line in lines])


def test_split_fields_does_not_truncate_long_fields(spark):
    lines = [
        '"' + '""' * 300_000 + '",x',
        '"a",' * 100_000,
        "1,2," + "9" * 500_000 + "x,4,5,6",
    ]
    lengths = F.transform(split_fields(F.col("raw_line")), F.length)
    validated_df = validate_lines(make_lines_df(spark, lines))
    summary_df = validated_df.select(F.size(lengths), F.array_max(lengths), "verdict")
    assert_same_rows(
        summary_df,
        [
            (2, 300_000, "malformed"),
            (100_001, 1, "bad_amount"),
            (6, 500_001, "bad_amount"),
        ],
    )


def test_first_matching_validation_rule_sets_verdict(spark):
    validated_df = validate_lines(
        make_lines_df(spark, [line for line, _ in VALIDATION_CASES])
    )
    assert_same_rows(validated_df.select("raw_line", "verdict"), VALIDATION_CASES)
    expected_rejects = [
        row for row in VALIDATION_CASES if row[1] not in ("header", "accepted")
    ]
    assert_same_rows(rejected_lines(validated_df), expected_rejects)


def test_preserves_strings_and_parses_padded_numbers(spark):
    validated_df = validate_lines(
        make_lines_df(spark, [' 07,"Å ""B"" ",\t+1.5E3 ,.5, -012 ,', ",,5.,-0,1,x,y"])
    )
    assert_same_rows(
        accepted_loans(validated_df),
        [(" 07", 'Å "B" ', 1500.0, 0.5, -12, ""), ("", "", 5.0, 0.0, 1, "x")],
    )
