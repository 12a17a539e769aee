from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplyscope.functions.cleaning import clean_label, lead_days, parse_measure, parse_timestamp
from supplyscope.functions.metrics import guarded_ratio, round_half_away, round_half_even


def test_clean_label_strips_unicode_space_and_defaults(spark):
    df = spark.createDataFrame(
        [("\tAcme ",), ("  ",), (None,), ("ACME",), ("　Bolt Co ",)], "v string"
    )
    got = [r[0] for r in df.select(clean_label("v")).collect()]
    assert got == ["Acme", "Unknown", "Unknown", "ACME", "Bolt Co"]
    cls = [r[0] for r in df.select(clean_label("v", "Unclassified")).collect()]
    assert cls[1] == "Unclassified"


def test_parse_measure_rejects_junk_and_reads_exponents(spark):
    values = ["x", "NaN", "1,200", "12d", "1e3", " 12 ", "-3.25", "", None, "12.5.1", "N/A", "inf"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_measure("v")).collect()]
    expected = ["0", "0", "0", "0", "1000", "12", "-3.25", "0", "0", "0", "0", "0"]
    assert got == [Decimal(e).quantize(Decimal("0.0001")) for e in expected]


def test_dates_and_floored_lead_days(spark):
    rows = [
        ("2024-01-01 23:00:00", "2024-01-02 01:00:00"),
        ("2024-01-02 12:00:00", "2024-01-02 11:00:00"),
        ("2024-01-01", "2024-01-05"),
        ("2024-01-10", "2024-01-08"),
        ("bad", "2024-01-03"),
        ("2024-02-30", "2024-03-01"),
        ("2024-01-01T00:00:00", "2024-01-03"),
    ]
    df = spark.createDataFrame(rows, "po string, recv string")
    got = [r[0] for r in df.select(lead_days(parse_timestamp("po"), parse_timestamp("recv"))).collect()]
    assert got == [0, None, 4, None, None, None, None]


def test_guarded_ratio_zero_for_non_positive_denominator(spark):
    df = spark.createDataFrame([(10.0, 4.0), (10.0, 0.0), (10.0, -5.0), (0.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(guarded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [2.5, 0.0, 0.0, 0.0]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (-2.675,)], "v double")
    away = [r[0] for r in df.select(round_half_away(F.col("v"))).collect()]
    even = [r[0] for r in df.select(round_half_even(F.col("v"))).collect()]
    assert away == [0.13, 1.01, -2.68]
    assert even == [0.12, 1.0, -2.68]


def test_measures_of_any_usual_size(spark):
    values = ["1e15", "100000000000000", "0.00005", "-7", ".5", "1,5", "NaN", "12d", "1e25"]  # made up for the test
    got = spark.createDataFrame([(v,) for v in values], "v string").select(parse_measure("v")).collect()
    assert [float(r[0]) for r in got] == [1e15, 1e14, 0.00005, -7, 0.5, 0, 0, 0, 0]
