"""Tests for column expressions on string and timestamp edge cases."""

import csv
import io
from datetime import datetime, timedelta

from hypothesis import settings
from pyspark.sql import functions as F
from fleetsift.functions.labels import series_id
from fleetsift.functions.numbers import parse_number
from fleetsift.functions.times import parse_clock_time, parse_epoch, period_start
from tests.helpers import INF


def evaluate(spark, expression, values, dtype="string"):
    return [
        row[0]
        for row in spark.createDataFrame([(v,) for v in values], f"x {dtype}")
        .select(expression)
        .collect()
    ]


def assert_maps(spark, expression, expected, dtype="string"):
    assert dict(zip(expected, evaluate(spark, expression, expected, dtype))) == expected


def test_parse_number(spark):
    valid = {"1": 1, "-.5": -0.5, "2.": 2, "1E3": 1000, "+Inf": INF, "-Inf": -INF}
    assert_maps(
        spark,
        parse_number(F.col("x")),
        valid | dict.fromkeys(["NaN", "", "1d", "0x1p3", "1,5", "9kb", None]),
    )


def test_parse_epoch_rounds_to_nearest_microsecond(spark):
    expected = {
        "1772937000.0000006": datetime(2026, 3, 8, 2, 30, 0, 1),
        "1.7729370005E9": datetime(2026, 3, 8, 2, 30, 0, 500_000),
        "-1": datetime(1969, 12, 31, 23, 59, 59),
    }
    assert_maps(
        spark,
        parse_epoch(F.col("x")),
        expected | dict.fromkeys(["soon", "NaN", "+Inf", "", None]),
    )


def test_parse_clock_time_returns_null_for_incomplete_or_invalid_input(spark):
    invalid = dict.fromkeys(
        ["2026-03-08", "2026-03-08 02:3", "2026-03-08T02:30:00", "2026-02-30 00:00:00"]
    )
    assert_maps(
        spark,
        parse_clock_time(F.col("x")),
        {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)} | invalid,
    )


def test_period_start_floors_timestamps_before_and_after_epoch(spark):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23, 59, 45),
        datetime(2026, 3, 8, 2, 30, 29, 999_999): datetime(2026, 3, 8, 2, 30, 15),
    }
    assert_maps(
        spark, period_start("x", timedelta(seconds=15)), expected, "timestamp_ntz"
    )


def test_series_ids_are_sorted_compact_json(spark):
    labels = [None, {}, {"b": "", "a": 'é🙂"', "B": "\\"}]
    expected = ["{}", "{}", '{"B":"\\\\","a":"é🙂\\"","b":""}']
    assert evaluate(spark, series_id("x"), labels, "map<string, string>") == expected
