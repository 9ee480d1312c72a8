"""Text deliveries come back exactly as they were written."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from lodgeframe.plans.loads import import_bookings
from lodgeframe.sources import text
from lodgeframe.sources.schemas import SCHEMAS

T = dt.datetime(2024, 12, 20, 1, 2, 3, 40)
# Made up to be hard to write and read as text.
ODD = [
    None, "", " ", '"', '""', "\\", '\\"', 'ends with \\', ",", "a,b", '"quoted", then\nnew line', "\r\n", "\r", "\n", "\t tab ", "　宽 ", "null", "NULL", "#no comment",
    "é中😀", "{\"a\": 1}", "\\n", "'", "a\x00b", " ", "﻿mark", "x" * 50_000,
]


def odd_bookings(spark):
    rows = [
        (f"00{i}", i, "007", v, v or "", "2024/01/02", i, Decimal("0.10"), None, v, None, v, T, None if i % 2 else T.replace(microsecond=0)) for i, v in enumerate(ODD)
    ]
    return spark.createDataFrame(rows, SCHEMAS["bookings"])


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_odd_values_survive(spark, scratch_dir, kind):
    df = odd_bookings(spark)
    write, read = getattr(text, f"write_{kind}"), getattr(text, f"read_{kind}")
    write(df, f"{scratch_dir}/{kind}")
    got = read(spark, f"{scratch_dir}/{kind}", SCHEMAS["bookings"])
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in df.schema]
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, df.collect()))


def test_import_combines_both_deliveries(spark, scratch_dir):
    df = odd_bookings(spark)
    text.write_csv(df.where("days < 5"), f"{scratch_dir}/bookings.csv")
    text.write_json(df.where("days >= 5"), f"{scratch_dir}/bookings.json")
    assert Counter(map(tuple, import_bookings(spark, scratch_dir).collect())) == Counter(map(tuple, df.collect()))


def test_values_that_do_not_fit_stop_the_import(spark, scratch_dir):
    text.write_csv(odd_bookings(spark).selectExpr("* EXCEPT (days)", "'many' AS days").select(*SCHEMAS["bookings"].names), f"{scratch_dir}/csv")
    with pytest.raises(Exception, match="(?i)malformed"):
        text.read_csv(spark, f"{scratch_dir}/csv", SCHEMAS["bookings"]).collect()
