"""Identifier assignment: serial ids per prefix and dense renumbering.

Ids are handed out in a stated order inside each prefix (a creation day or a
hire year). A whole batch often shares one prefix, so numbering never runs as
one window over the prefix: :func:`lodgeframe.operators.sequencing.positions`
numbers bounded buckets and offsets them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeframe.functions import as_date, format_serial_id, serial_of
from lodgeframe.operators.sequencing import id_bucket, positions, row_numbers, sorted_positions


def highest_serials(existing_ids: DataFrame, id_col: str, prefix_len: int, prefixes: list[str] | None = None) -> DataFrame:
    """Largest numeric serial per prefix over existing ids: ``(prefix, highest)``; partial aggregation keeps it cheap.

    Known ``prefixes`` become ``startswith`` filters that Parquet applies
    while scanning, so only ids of those prefixes are read.
    """
    ids = existing_ids
    if prefixes:
        cond = F.lit(False)
        for p in prefixes:
            cond = cond | F.col(id_col).startswith(p)
        ids = ids.where(cond)
    ids = ids.select(F.col(id_col).alias("_id")).where(F.length("_id") >= prefix_len)
    return ids.groupBy(F.substring("_id", 1, prefix_len).alias("prefix")).agg(
        F.max(serial_of(F.col("_id"), prefix_len)).alias("highest")
    )


def assign_serial_ids(
    requests: DataFrame,
    existing_ids: DataFrame,
    id_col: str,
    prefix: Column,
    prefix_len: int,
    order: list[Column],
    bucket: Column | None,
    out: str,
    known_prefixes: list[str] | None = None,
) -> DataFrame:
    """Give each request ``prefix`` + the next serial after that prefix's highest existing serial.

    Requests of one prefix take consecutive serials in ``order``. With a
    ``bucket`` (id ranges, non-decreasing along ``order``) numbering runs per
    bounded bucket; without one it follows a range-partitioned sort.
    ``known_prefixes``, when every request's prefix is known in advance,
    limits the scan of existing ids to them.
    """
    r = requests.withColumn("prefix", prefix)
    if bucket is None:
        ranked = sorted_positions(r, order, name="_pos", partition_by=["prefix"])
    else:
        ranked = positions(r, order, bucket, name="_pos", partition_by=["prefix"])
    # The highest serial per prefix is one row per prefix seen in the batch.
    wanted = r.select("prefix").distinct()
    highest = highest_serials(existing_ids, id_col, prefix_len, known_prefixes).join(wanted, "prefix", "left_semi")
    joined = ranked.join(highest, "prefix", "left")
    serial = F.coalesce(F.col("highest"), F.lit(0).cast("decimal(38,0)")) + F.col("_pos")
    return joined.withColumn(out, format_serial_id(F.col("prefix"), serial)).drop("_pos", "highest", "prefix")


def booking_ids(requests: DataFrame, bookings: DataFrame, day=None) -> DataFrame:
    """Order ids for booking requests: ``yyMMdd`` of ``day`` + serial, in request_id order.

    ``day`` is a date shared by the whole batch, or omitted to use each
    request's submission day.
    """
    if day is None:
        prefix, known = F.date_format(F.col("submitted_at"), "yyMMdd"), None
    else:
        text = as_date(day).strftime("%y%m%d")
        prefix, known = F.lit(text), [text]
    return assign_serial_ids(
        requests,
        bookings,
        "order_id",
        prefix,
        6,
        [F.col("request_id").asc()],
        id_bucket(F.col("request_id")),
        "order_id",
        known,
    )


def employee_ids(hires: DataFrame, employees: DataFrame, year: Column, order_col: str) -> DataFrame:
    """New employee ids: hire year + serial continuing that year's highest, in ``order_col`` text order."""
    return assign_serial_ids(
        hires, employees, "employee_id", year, 4, [F.col(order_col).asc()], None, "new_employee_id"
    )


def dense_ids(df: DataFrame, id_col: str, out: str = "new_id") -> DataFrame:
    """Dense 1..N renumbering in ``id_col`` order, however sparse the ids are."""
    return row_numbers(df, [F.col(id_col).asc()], out)


def compact_customer_ids(customers: DataFrame) -> DataFrame:
    """Old-to-new id map ``(old_id, new_id, next_id)`` renumbering guests 1..N in id order."""
    ids = customers.select(F.col("id").alias("old_id"))
    mapped = dense_ids(ids, "old_id")
    n = ids.agg(F.count(F.lit(1)).alias("_n"))
    return mapped.crossJoin(n).select("old_id", "new_id", (F.col("_n") + 1).alias("next_id"))


def remap_customer_ids(bookings: DataFrame, id_map: DataFrame) -> DataFrame:
    """Bookings with ``customer_id`` moved through an ``(old_id, new_id)`` map; unmapped ids become NULL.

    The map is at most one row per guest; bookings of the hot walk-in guest
    are split across tasks by adaptive skew handling of this left join.
    """
    m = id_map.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    joined = bookings.join(m, F.col("customer_id") == F.col("_old"), "left")
    cols = [F.col("_new").alias("customer_id") if c == "customer_id" else F.col(c) for c in bookings.columns]
    return joined.select(*cols)


def hire_year(hire_date: Column, as_of) -> Column:
    """Year of a text hire date, or of ``as_of`` when the date is missing or does not parse."""
    from lodgeframe.functions import as_date, parse_text_date

    return F.coalesce(F.year(parse_text_date(hire_date)), F.lit(as_date(as_of).year)).cast("string")


def new_hire_ids(hires: DataFrame, employees: DataFrame, as_of) -> DataFrame:
    """``(request_key, new_employee_id)`` for hires ``(request_key, hire_date)``, in request_key order per year."""
    h = hires.select("request_key", hire_year(F.col("hire_date"), as_of).alias("_year"))
    return employee_ids(h, employees, F.col("_year"), "request_key").select("request_key", "new_employee_id")
