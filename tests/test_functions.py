"""Tests for column expressions on boundary and edge-case values."""

from datetime import date

from pyspark.sql import functions as F

from tests.builders import at
from wattshed.functions import capacity
from wattshed.functions.dates import date_prefix, lookback_date, month_date, utc_date
from wattshed.functions.numbers import (
    parse_count_or_zero,
    parse_double_or_null,
    array_median,
)
from wattshed.operators.frames import create_literal_df, lowercase_column_names
from wattshed.schemas import CAPACITY_COLUMNS


def evaluate_expressions(spark, values, value_type, *expressions) -> list[tuple]:
    df = create_literal_df(spark, [(value,) for value in values], f"value {value_type}")
    return [tuple(row) for row in df.select(*expressions).collect()]


def test_renewable_percentage_matches_decimal_rounding_including_ties(spark):
    renewable = F.col("id") / 1000
    capacity_cols = (100 - renewable, F.lit(0.0), renewable, F.lit(0.0), F.lit(0.0))
    df = spark.range(-20_000, 120_000).select(*capacity_cols).toDF(*CAPACITY_COLUMNS)
    expected = capacity.rounded_percentage(
        capacity.renewable_mw(), capacity.total_mw()
    ).cast("string")
    actual = capacity.renewable_percentage_or_zero().cast("string")
    assert df.filter(~actual.eqNullSafe(expected)).isEmpty()


def test_numbers_are_parsed_leniently(spark):
    expected = {
        "3.7": (3.7, 3),
        "-3.7": (-3.7, -3),
        " 1 ": (1.0, 1),
        "\t+2.\n": (2.0, 2),
        ".5": (0.5, 0),
        "1e3": (1000.0, 1000),
        "1E-999999999": (0.0, 0),
        "9007199254740993": (2.0**53, 2**53 + 1),
        "9223372036854775807.9": (2.0**63, 2**63 - 1),
        "-9223372036854775808": (-(2.0**63), -(2**63)),
        "9223372036854775808": (2.0**63, 0),
        "1e30": (1e30, 0),
    }
    invalid = [
        "abc",
        "",
        "-",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "1,5",
        "1_000",
    ]
    expected |= dict.fromkeys([*invalid, "true", "١٢", None], (None, 0))
    actual = evaluate_expressions(
        spark,
        expected,
        "string",
        parse_double_or_null("value"),
        parse_count_or_zero("value"),
    )
    assert dict(zip(expected, actual)) == expected


def test_month_date_requires_valid_date_prefix(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2024-03-01T00:00:00": date(2024, 3, 1),
        "2024-03-159": date(2024, 3, 15),
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-3-1",
        "2024-03",
        "2024-03-1T",
        "",
    ]
    expected |= dict.fromkeys(
        [*invalid, " 2024-03-01", "x\n2024-03-01", "01/03/2024", None]
    )
    actual = evaluate_expressions(spark, expected, "string", month_date("value"))
    assert dict(zip(expected, (day for (day,) in actual))) == expected


def test_date_prefix_is_ten_characters(spark):
    actual = evaluate_expressions(
        spark, ["2024-03-01T00:00:00", "2024"], "string", date_prefix("value")
    )
    assert actual == [("2024-03-01",), ("2024",)]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        at("2024-04-05 23:59:59.999999"),
        at("2024-04-06 00:00"),
        at("1969-12-31 23:00"),
    ]
    assert evaluate_expressions(spark, timestamps, "timestamp", utc_date("value")) == [
        (date(2024, 4, 5),),
        (date(2024, 4, 6),),
        (date(1969, 12, 31),),
    ]


def test_lookback_is_ninety_days(spark):
    actual = evaluate_expressions(
        spark, [date(2024, 4, 5)], "date", lookback_date("value")
    )
    assert actual == [(date(2024, 1, 6),)]


def test_median_ignores_nulls(spark):
    arrays = [[3.0, None, 1.0, 2.0], [4.0, 1.0], [None], []]
    actual = evaluate_expressions(
        spark, arrays, "array<double>", array_median(F.col("value"))
    )
    assert actual == [(2.0,), (2.5,), (None,), (None,)]


def test_lowercase_column_names_adds_no_separators(spark):
    df = create_literal_df(spark, [], "MunicipalityNo string, CapacityGe100MW double")
    assert lowercase_column_names(df).columns == ["municipalityno", "capacityge100mw"]
