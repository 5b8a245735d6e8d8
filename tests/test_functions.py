"""Column expressions on small rows built here, odd spellings included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronage.functions import calendar, numeric, text


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_missing_markers(spark):
    values = [None, "", "   ", "null", " NULL ", "Null", "nullx", "0", " a "]
    got = [r[0] for r in _one_col(spark, values).select(text.is_missing("v")).collect()]
    assert got == [True, True, True, True, True, True, False, False, False]
    kept = [r[0] for r in _one_col(spark, values).select(text.trimmed_or_null("v")).collect()]
    assert kept == [None, None, None, None, None, None, "nullx", "0", "a"]


def test_id_lists(spark):
    values = [None, "", "null", "4", "2, 6", " 1 ,1, 3 ", "4, x, 5", "7,", "-1, 2", "3.5"]
    got = [r[0] for r in _one_col(spark, values).select(text.id_list("v")).collect()]
    assert got == [[], [], [], [4], [2, 6], [1, 1, 3], [4, 5], [7], [2], []]


@pytest.mark.parametrize(
    "raw, want",
    [
        ("20km", "20"), ("23.4 km", "23.4"), ("13.4KM", "13.4"), (" 10 ", "10"), ("25", "25"),
        ("km", None), ("12.5  km", None), ("-3km", None), ("1.km", None), ("null", None), (None, None),
    ],
)
def test_distance_text(spark, raw, want):
    assert _one_col(spark, [raw]).select(text.distance_text("v")).first()[0] == want


@pytest.mark.parametrize(
    "raw, want",
    [
        ("32 minutes", "32"), ("25mins", "25"), ("15 minute", "15"), ("40", "40"), ("10 MINS", "10"),
        ("10.5 mins", None), ("mins", None), ("20 hours", None), ("", None), (None, None),
    ],
)
def test_duration_text(spark, raw, want):
    assert _one_col(spark, [raw]).select(text.duration_text("v")).first()[0] == want


def test_pickup_timestamps_ignore_the_session_zone(spark):
    values = ["2021-03-28 02:30:00", " 2020-01-01 18:15:34 ", "2020-02-30 10:00:00", "2020-01-01", "null"]
    got = [r[0] for r in _one_col(spark, values).select(text.pickup_timestamp("v")).collect()]
    assert got == [dt.datetime(2021, 3, 28, 2, 30), dt.datetime(2020, 1, 1, 18, 15, 34), None, None, None]


@pytest.mark.parametrize(
    "part, whole, places, want",
    [
        (1, 8, 2, Decimal("0.13")), (1, 3, 1, Decimal("0.3")), (5, 2, 0, Decimal("3")), (-5, 2, 0, Decimal("-3")),
        (2, 3, 3, Decimal("0.667")), (0, 7, 1, Decimal("0.0")), (3, 0, 1, None),
    ],
)
def test_rounded_ratio_rounds_half_away_from_zero(spark, part, whole, places, want):
    df = spark.createDataFrame([(part, whole)], "a bigint, b bigint")
    assert df.select(numeric.rounded_ratio("a", "b", places)).first()[0] == want


def test_percent_and_integer_mean(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (7, 0)], "a bigint, b bigint")
    rows = df.select(
        numeric.percent("a", "b", 1), numeric.percent("a", "b", 0), numeric.truncated_percent("a", "b"),
        numeric.integer_mean("a", "b"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (Decimal("33.3"), 33, 33, 0),
        (Decimal("66.7"), 67, 66, 0),
        (Decimal("12.5"), 13, 12, 0),
        (None, None, None, None),
    ]


def test_integer_mean_truncates_toward_zero(spark):
    rows = [(Decimal(-7), 2), (Decimal(7), 2), (Decimal(9_000_000_000_000_000_001), 3)]
    df = spark.createDataFrame(rows, "a decimal(38,0), b bigint")
    got = [r[0] for r in df.select(numeric.int_div("a", "b")).collect()]
    assert got[:2] == [-3, 3]
    assert got[2] == 3_000_000_000_000_000_000


def test_week_of_year_starting_friday(spark):
    # 2021-01-01 is a Friday: weeks run Friday..Thursday from day one.
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 7), dt.date(2021, 1, 8), dt.date(2021, 1, 14), dt.date(2021, 1, 15)]
    got = [r[0] for r in _one_col(spark, days, "date").select(calendar.week_of_year("v", "friday")).collect()]
    assert got == [1, 1, 2, 2, 3]
    # 2020-01-01 is a Wednesday: Wed and Thu are week 1, Friday 3 January starts week 2.
    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3), dt.date(2020, 1, 10)]
    got = [r[0] for r in _one_col(spark, days, "date").select(calendar.week_of_year("v", 5)).collect()]
    assert got == [1, 1, 2, 3]


def test_minute_boundaries(spark):
    rows = [
        (dt.datetime(2020, 1, 1, 10, 0, 59), dt.datetime(2020, 1, 1, 10, 1, 0)),
        (dt.datetime(2020, 1, 1, 23, 59, 0), dt.datetime(2020, 1, 2, 0, 0, 30)),
        (dt.datetime(2020, 1, 1, 10, 0, 0), dt.datetime(2020, 1, 1, 10, 0, 59)),
        (dt.datetime(2020, 1, 1, 10, 5, 0), dt.datetime(2020, 1, 1, 10, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(calendar.minute_boundaries("s", "e")).collect()] == [1, 1, 0, -5]


def test_weekday_helpers(spark):
    assert calendar.weekday_number("Friday") == 5
    with pytest.raises(ValueError):
        calendar.weekday_number(8)
    df = _one_col(spark, [dt.date(2021, 1, 1)], "date")
    assert df.select(calendar.weekday_name("v"), calendar.weekday_name("v", 2)).first() == ("Friday", "Sunday")
    assert df.select(calendar.month_start(F.lit("2021-02-17").cast("date"))).first()[0] == dt.date(2021, 2, 1)
