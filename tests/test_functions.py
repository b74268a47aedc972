"""Column functions: calendar-time parsing, formatting, rounding."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions import contact_label, money_text, parse_calendar_time, round_half_even, run_stamp


def test_calendar_time_accepts_only_real_times(spark):
    cases = {
        "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2024-01-31T09:00:00": dt.datetime(2024, 1, 31, 9, 0, 0),
        "2023-02-29 10:00:00": None,
        "2024-02-30 10:00:00": None,
        "2023-13-01 00:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 10:60:00": None,
        "2024-01-01 10:00:60": None,
        " 2024-01-01 10:00:00": None,
        "2024-01-01 10:00:00.5": None,
        "31/01/2024 09:00": None,
        "yesterday": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = dict(df.select("t", parse_calendar_time(F.col("t")).alias("p")).collect())
    assert got == cases


def test_text_helpers(spark):
    row = spark.createDataFrame([(1234.5, None, "a@x", -0.125)], "m double, n string, e string, r double").select(
        money_text(F.col("m")).alias("money"),
        contact_label(F.col("n"), F.col("e")).alias("contact"),
        round_half_even(F.col("r")).alias("rounded"),
        run_stamp(F.lit("2025-01-02 03:04:05").cast("timestamp_ntz")).alias("stamp"),
    ).collect()[0]
    assert row.money == "1,234.50"
    assert row.contact == " (a@x)"
    assert row.rounded == -0.12
    assert row.stamp == "20250102_030405"
