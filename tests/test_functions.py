"""Column expressions: text dates and times, trimming, serial ids, rates and searches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lodgeframe.functions import (
    ascii_case_like,
    format_serial_id,
    money_ratio,
    parse_text_date,
    parse_text_timestamp,
    percent,
    serial_of,
    utrim,
)


def test_parse_text_date(spark):
    rows = [
        ("2024-01-05", dt.date(2024, 1, 5)),
        ("2024/01/05", dt.date(2024, 1, 5)),
        (" 2024-01-05　", dt.date(2024, 1, 5)),
        ("\t2024/12/31 ", dt.date(2024, 12, 31)),
        ("2025-02-30", None),
        ("2024/01-05", None),
        ("20250105", None),
        ("2024-1-5", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "s string, want date")
    got = df.select("want", parse_text_date("s").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_parse_text_timestamp(spark):
    rows = [
        ("2023-01-25 22:55:43.000000", dt.datetime(2023, 1, 25, 22, 55, 43)),
        ("2023-01-25 22:55:43", dt.datetime(2023, 1, 25, 22, 55, 43)),
        ("2024/04/20 19:31:59.5", dt.datetime(2024, 4, 20, 19, 31, 59, 500000)),
        ("2023-01-16T18:19:04.000123", dt.datetime(2023, 1, 16, 18, 19, 4, 123)),
        ("2022-12-07", dt.datetime(2022, 12, 7)),
        (" 2022/12/07 ", dt.datetime(2022, 12, 7)),
        ("2022-11-29T11:03:34.250000.000000", dt.datetime(2022, 11, 29, 11, 3, 34, 250000)),
        ("2022-11-29 11:03:34.5.25 ", dt.datetime(2022, 11, 29, 11, 3, 34, 500000)),
        ("2022-11-29T11:03:34.1.2.3", None),
        ("2022-11-29.5", None),
        ("2024-02-30 10:00:00", None),
        ("待补录", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "s string, want timestamp_ntz")
    got = df.select("want", parse_text_timestamp("s").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_utrim_strips_unicode_space(spark):
    df = spark.createDataFrame([("　 a b\t",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(utrim("s")).collect()] == ["a b", "x", None]


def test_serial_ids(spark):
    df = spark.createDataFrame([("241220007",), ("2412201000",), ("241220abc",), ("241220",)], "id string")
    serials = [r[0] for r in df.select(serial_of("id", 6)).collect()]
    assert serials == [Decimal(7), Decimal(1000), Decimal(0), Decimal(0)]
    out = spark.createDataFrame([(1,), (999,), (1000,), (12345,)], "n long").select(
        format_serial_id(F.lit("241220"), F.col("n"))
    )
    assert [r[0] for r in out.collect()] == ["241220001", "241220999", "2412201000", "24122012345"]


def test_percent_is_half_even_and_guarded(spark):
    df = spark.createDataFrame([(1, 32), (3, 32), (1, 3), (0, 0), (5, None)], "a long, b long")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()]
    assert got == [3.12, 9.38, 33.33, 0.0, 0.0]


def test_money_ratio_is_half_up(spark):
    df = spark.createDataFrame([(Decimal("100.01"), 2), (Decimal("0.05"), 2), (Decimal("1.00"), 0)], "t decimal(20,2), n long")
    got = [r[0] for r in df.select(money_ratio(F.col("t"), F.col("n"))).collect()]
    assert got == [Decimal("50.01"), Decimal("0.03"), Decimal("0.00")]


def test_ascii_case_like_keeps_wildcards_and_literal_backslash(spark):
    df = spark.createDataFrame([("Zhang_San",), ("zhangXsan",), ("ÉCOLE",), ("école",), ("a\\b",), (None,)], "s string")

    def match(kw):
        return [r[0] for r in df.where(ascii_case_like(F.col("s"), kw)).collect()]

    assert match("ZHANG_SAN") == ["Zhang_San", "zhangXsan"]
    assert match("école") == ["école"]
    assert match("a\\b") == ["a\\b"]
    assert match("%") == ["Zhang_San", "zhangXsan", "ÉCOLE", "école", "a\\b"]
