import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from martlake.functions.dates import (clock_hour, date_at_clock, epoch_text_to_timestamp,
                                      parse_sheet_date, utc_date, weekday_abbrev)
from martlake.functions.names import normalized_names, snake_case
from martlake.functions.numeric import money, to_decimal


def test_snake_case_splits_on_white_space_and_keeps_other_characters():
    assert snake_case("Invoice ID") == "invoice_id"
    assert snake_case("  Gross   margin\tpercentage ") == "gross_margin_percentage"
    assert snake_case("CustomerType") == "customertype"
    assert normalized_names(["Invoice ID", "Tax 5%", "CustomerType"]) == ["invoice_id", "tax", "customertype"]


def test_colliding_names_fail_naming_both():
    with pytest.raises(ValueError, match="'A b'.*'a B'"):
        normalized_names(["A b", "a B"])


def test_sheet_dates_clock_and_epoch(spark):
    rows = [("1/5/2024", "9:05", " 1704067200"), ("01/05/2024", "10:05:33", ""),
            ("2024-01-05", "23:59", "N/A"), (None, None, None), ("2/30/2024", "7:5", "1704067200.5"),
            ("1/1/2024", "0:00", "99999999999999999")]
    df = spark.createDataFrame(rows, "d string, t string, e string")
    out = df.select(parse_sheet_date("d").alias("d"), clock_hour("t").alias("h"),
                    date_at_clock(parse_sheet_date("d"), F.col("t")).alias("ts"),
                    epoch_text_to_timestamp("e").alias("e")).collect()
    assert [r.d for r in out] == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, dt.date(2024, 1, 1)]
    assert [r.h for r in out] == [9, None, 23, None, None, 0]
    assert out[0].ts == dt.datetime(2024, 1, 5, 9, 5)
    assert out[1].ts is None
    assert [r.e for r in out] == [dt.datetime(2024, 1, 1), None, None, None, None, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1704153599,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(utc_date("ts").alias("d"), weekday_abbrev(utc_date("ts")).alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got.d == dt.date(2024, 1, 1) and got.w == "Mon"


def test_decimals_round_half_up_from_shortest_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,)], "x double")
    assert [r[0] for r in df.select(money("x")).collect()] == [Decimal("1.01"), Decimal("2.68"), Decimal("-1.01")]


def test_decimal_overflow_fails(spark):
    df = spark.createDataFrame([(123456789.0,)], "x double")
    with pytest.raises(ArithmeticException):
        df.select(to_decimal("x", 10, 2)).collect()
