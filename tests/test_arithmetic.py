"""Test exact means, their sort order and their formatting against Python fractions."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from breachbook.functions.arithmetic import (
    growth_percent,
    ratio_sort_key,
    safe_mean,
    trend_direction,
)
from breachbook.functions.formatting import format_measure, format_ratio, key_label
from breachbook.functions.instants import add_duration, utc_date
from tests.samples import make_df

TOTALS = st.integers(-(10**17), 10**17).map(
    lambda hundredths: Decimal(hundredths) / 100
)
COUNTS = st.integers(1, 400) | st.integers(1, 10**12)
RATIOS = st.lists(st.tuples(TOTALS, COUNTS), min_size=50, max_size=100)
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def format_two_decimals(value: Fraction) -> str:
    hundredths = int(abs(value) * 100 + Fraction(1, 2))
    return f"{'-' if value < 0 and hundredths else ''}{hundredths // 100}.{hundredths % 100:02d}"


@few_examples
@given(RATIOS)
def test_format_ratio_rounds_from_exact_value(spark, ratios):
    rounding_ties = [
        (Decimal(text), 2) for text in ("2.01", "-2.01", "0.01", "1.99", "50.25")
    ]
    df = make_df(
        spark,
        ratios + rounding_ties + [(Decimal("-0.01"), 3)],
        "total decimal(28,2), n bigint",
    )
    for total, count, text in df.select("*", format_ratio("total", "n")).collect():
        assert text == format_two_decimals(Fraction(total) / count)


@few_examples
@given(RATIOS)
def test_ratios_sort_by_exact_value(spark, ratios):
    beyond_double_precision = [
        (Decimal(10**12 - step), 10**12 - step - 1) for step in (2, 0, 1)
    ]
    equal_ratios = [(Decimal("0.30"), 3), (Decimal("0.10"), 1), (Decimal("0.70"), 7)]
    rows = [
        (*ratio, index)
        for index, ratio in enumerate(ratios + beyond_double_precision + equal_ratios)
    ]
    df = make_df(spark, rows, "total decimal(28,2), n bigint, id int")
    sorted_rows = df.orderBy(ratio_sort_key("total", "n"), "id").collect()
    assert sorted_rows == sorted(
        rows, key=lambda row: (Fraction(row[0]) / row[1], row[2])
    )


def test_format_measure_rounds_half_up_without_thousands_separators(spark):
    df = make_df(
        spark, [(1.005,), (0.125,), (-0.004,), (1234567.5,), (None,)], "x double"
    )
    formatted = [row[0] for row in df.select(format_measure("x", 2, ",")).collect()]
    assert formatted == ["1,01", "0,13", "0,00", "1234567,50", None]


def test_key_label_preserves_separator_for_nulls(spark):
    df = make_df(spark, [(None, "b"), ("a", None)], "a string, b string")
    assert [row[0] for row in df.select(key_label(["a", "b"], " - ")).collect()] == [
        " - b",
        "a - ",
    ]


def test_growth_requires_positive_baseline_and_zero_growth_trends_up(spark):
    growth = growth_percent("first", "last")
    df = make_df(
        spark, [(2, 1), (1, 1), (4, 5), (0, 3), (-1, 3)], "first int, last int"
    )
    assert df.select(growth, trend_direction(growth)).collect() == [
        (-50, "▼"),
        (0, "▲"),
        (25, "▲"),
        (None, None),
        (None, None),
    ]


def test_safe_mean_returns_zero_for_zero_count(spark):
    df = make_df(spark, [(0, 0), (7, 2)], "total bigint, n bigint")
    assert df.select(safe_mean("total", "n")).collect() == [(0.0,), (3.5,)]


def test_timestamp_functions_ignore_session_time_zone_and_dst(spark):
    dst_transition = datetime(2025, 9, 27, 23, 59, 59, tzinfo=timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 0, tzinfo=timezone.utc)
    df = make_df(
        spark, [(dst_transition - timedelta(days=1),), (before_epoch,)], "at timestamp"
    )
    elapsed = F.unix_seconds(add_duration("at", timedelta(hours=72))) - F.unix_seconds(
        "at"
    )
    assert df.select(utc_date("at"), elapsed).collect() == [
        (date(2025, 9, 26), 72 * 3600),
        (date(1969, 12, 31), 72 * 3600),
    ]
