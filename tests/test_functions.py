"""Test the parsing functions against Python's standard library. Corrupt values are synthetic."""

import csv
import random
import re
import sys
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, struct

from hitloom.functions import text, timestamps
from tests.builders import START


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(pa.table({"value": values}), f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def parse(spark, parser, values):
    return evaluate(spark, lambda _: expr(parser("value")), values)


def test_strip_removes_only_unicode_whitespace(spark):
    spaces = [
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    ]
    unchanged = [
        "~",
        "~a",
        "é",
        "aé",
        "\x00a\x1f",
        chr(0x200B) + "a" + chr(0xFEFF),
        "a b",
    ]
    values = [
        pattern.format(space)
        for space in spaces
        for pattern in ("{0}a", "a{0}", "{0}{0}")
    ]
    assert (
        parse(spark, text.strip, values + unchanged)
        == ["a", "a", ""] * len(spaces) + unchanged
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_whole_number_parses_without_precision_loss(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    rng = random.Random(1)
    values = [
        "".join(rng.choices("0000123999..eE+-", k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    values += [
        *(
            "9223372036854775807",
            "+9223372036854775807",
            "9223372036854775808",
            "-9223372036854775808.0",
        ),
        *(
            "9007199254740993.0",
            "3.0000000000000000000000001",
            "0.99999999999999999999",
            "0.9999999999999999999",
        ),
        *(
            "1e400",
            "1e-400",
            "0e999999999",
            "1e-999999999",
            "0" * 60 + "7",
            "7." + "0" * 60,
            "1" + "0" * 60 + "e-60",
        ),
        *("2d", "1f", "0x1f", "NaN", "inf", "1,200", "1_0", "\x003", "3\n", "٣", ""),
    ]

    def expected(value):
        if not re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
        ):
            return None
        number = Decimal(value)
        return (
            int(number)
            if -(2**63) <= number < 2**63 and number == number.to_integral_value()
            else None
        )

    assert dict(zip(values, parse(spark, text.whole_number, values))) == {
        v: expected(v) for v in values
    }


def test_decimal_number_accepts_only_decimal_literals(spark):
    values = [
        "-2.5",
        ".5",
        "5.",
        "1e3",
        "NaN",
        "Infinity",
        "2d",
        "0x1p3",
        "1,200",
        "",
        None,
    ]
    assert (
        parse(spark, text.decimal_number, values)
        == [-2.5, 0.5, 5.0, 1000.0] + [None] * 7
    )


def test_compact_date_returns_null_for_invalid_dates(spark):
    values = [
        "20240229",
        "20230229",
        "20241301",
        "2024-01-01",
        "240101",
        "202401011",
        "2024010x",
    ]
    assert parse(spark, text.compact_date, values) == [date(2024, 2, 29)] + [None] * 6


def test_csv_fields_follows_standard_quoting_rules(spark):
    valid = [
        'a,"b,c",',
        '"",""""',
        '\\,"\\"',
        " a , b ",
        ",,",
        '"' + 'x""' * 50_000 + '",' + "y," * 20_000,
    ]
    malformed = ['a,"b', 'a"b,c', '"a"b,c', ' "a"', '"""']
    assert evaluate(spark, text.csv_fields, valid + malformed) == list(
        csv.reader(valid)
    ) + [None] * len(malformed)


def test_fingerprints_distinguish_null_positions(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('x', NULL), (NULL, 'x'), ('x', ''), ('', 'x'), ('x', NULL) AS t(a, b)"
    )
    assert (
        df.select(*text.fingerprint_columns(["a", "b"]).values()).distinct().count()
        == 4
    )


def test_iso_timestamp_normalizes_to_utc(spark):
    expected = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    iso_strings = [
        "2024-03-10T02:30:00.25",
        "2024-03-10 02:30:00.250000+00:00",
        "2024-03-10T04:30:00.25+02:00",
    ]
    values = [
        *iso_strings,
        "2024-03-10T02:30:00.25Z",
        "2024-02-30T00:00:00",
        "now",
        "2024",
        "12:00:00",
    ]
    assert (
        evaluate(spark, timestamps.iso_timestamp, values) == [expected] * 4 + [None] * 4
    )


def test_calendar_fields_ignore_session_time_zone(spark):
    values = [START + timedelta(hours=hours) for hours in range(26)] + [
        datetime(2024, 12, 30),
        datetime(1678, 1, 1),
    ]
    dayparts = (
        ["night"] * 6
        + ["morning"] * 6
        + ["afternoon"] * 5
        + ["evening"] * 4
        + ["late night"] * 3
    )

    def build_time_fields(ts_col):
        elapsed_seconds = timestamps.seconds_between(
            lit(str(START)).cast("timestamp_ntz"), ts_col
        )
        return struct(
            *timestamps.calendar_columns(ts_col).values(),
            timestamps.hour_start(ts_col),
            elapsed_seconds,
        )

    assert evaluate(spark, build_time_fields, values, "timestamp_ntz") == [
        (
            ts.hour,
            ts.weekday(),
            ts.isocalendar().week,
            ts.month,
            ts.weekday() >= 5,
            dayparts[ts.hour],
        )
        + (ts.replace(minute=0), (ts - START).total_seconds())
        for ts in values
    ]
