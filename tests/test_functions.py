"""Scalar expressions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundcast.functions import (
    clean_number,
    clean_text,
    coverage_note,
    format_amount,
    month_edge_flag,
    parse_export_timestamp,
    parse_plain_decimal,
    section_label,
    weekday_number,
)


def one_column(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_month_edge_flag(spark):
    days = ["2025-01-03", "2025-01-29", "2025-02-26", "2024-02-27", "2025-01-04", "2025-01-28", "2025-02-25", "2024-02-26"]
    df = one_column(spark, [dt.date.fromisoformat(d) for d in days], "date")
    got = [r[0] for r in df.select(month_edge_flag(F.col("v"))).collect()]
    assert got == [1, 1, 1, 1, 0, 0, 0, 0]


def test_weekday_and_note(spark):
    days = [dt.date(2026, 2, 16) + dt.timedelta(days=i) for i in range(7)]
    df = one_column(spark, days, "date")
    rows = df.select(weekday_number(F.col("v")), weekday_number(F.col("v"), 1), coverage_note(F.col("v"))).collect()
    assert [r[0] for r in rows] == [0, 1, 2, 3, 4, 5, 6]
    assert [r[1] for r in rows] == [1, 2, 3, 4, 5, 6, 7]
    assert [r[2] for r in rows] == ["", "", "", "", "incluye sab + dom", "cubierto por viernes", "cubierto por viernes"]


def test_parse_export_timestamp(spark):
    values = ["2025-03-08 14:05:00", "2025-03-08 14:05:00.033", "2025-06-24T02:03:17Z", "31/12/2025 10:00",
              "NA", "", None, "2025-02-30 10:00:00", "2025-03-08  14:05:00", "2025-03-08 14:05:00\n"]
    got = [r[0] for r in one_column(spark, values, "string").select(parse_export_timestamp(F.col("v"))).collect()]
    assert got[0] == dt.datetime(2025, 3, 8, 14, 5, 0)
    assert got[1] == dt.datetime(2025, 3, 8, 14, 5, 0)
    assert got[2:] == [None] * 8


def test_parse_plain_decimal(spark):
    values = ["-123.45", "7", "+.5", "-1,250.00", "NA", "", None, "1e3", "1d", "inf", "NaN", " 5"]
    got = [r[0] for r in one_column(spark, values, "string").select(parse_plain_decimal(F.col("v"))).collect()]
    assert got == [-123.45, 7.0, 0.5] + [None] * 9


def test_clean_number(spark):
    values = ["1,234.50", " 1000 ", "", None, "$5", "(5)", "-", "1.234,56", "#REF!", "1e3", "1d", "Infinity",
              "NaN", "0x1F", "  42\t", "-7"]
    got = [r[0] for r in one_column(spark, values, "string").select(clean_number(F.col("v"))).collect()]
    assert got == [1234.5, 1000.0, None, None, None, None, None, 1.23456, None, 1000.0, None, None, None, None, 42.0, -7.0]


def test_clean_text(spark):
    values = [" 2026-02-02 ", "2/3/2026\r", "", "   ", None, " x "]
    got = [r[0] for r in one_column(spark, values, "string").select(clean_text(F.col("v"))).collect()]
    assert got == ["2026-02-02", "2/3/2026", None, None, None, "x"]


def test_section_label(spark):
    names = ["Bamboo/Cobre - Colombia + Mexico", "A*B?C[D]E\\F", "Short"]
    got = [r[0] for r in one_column(spark, names, "string").select(section_label(F.col("v"))).collect()]
    assert got == ["Bamboo-Cobre - Colombia + Mexic", "ABCDE-F", "Short"]


def test_format_amount(spark):
    values = [1234567.5, 2.5, 3.5, 0.0, None, 123456789012345678.0]
    got = [r[0] for r in one_column(spark, values, "double").select(format_amount(F.col("v"))).collect()]
    assert got[0] == "      1,234,568"
    assert got[1] == "              2"
    assert got[2] == "              4"
    assert got[3] == "              0"
    assert got[4] is None
    assert len(got[5]) > 15 and got[5].startswith("123,456,789,012,345,6")
