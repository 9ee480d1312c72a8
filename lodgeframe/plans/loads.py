"""Typed snapshot jobs: read a raw feed with its declared schema, type its text columns and write a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.functions import parse_text_date, parse_text_timestamp
from lodgeframe.plans.common import run_folder, sql_date, sql_timestamp, write_parquet
from lodgeframe.sources.schemas import BOOKING_COLUMNS, SCHEMAS
from lodgeframe.sources.tables import Catalog
from lodgeframe.sources.text import read_csv, read_json


def load_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed bookings snapshot; rows whose stay dates do not parse go to a quarantine with a reason.

    One scan feeds both outputs: rows are written once, partitioned into
    ``part=typed`` and ``part=quarantine``; quarantined rows keep their raw
    date text next to the reason.
    """
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "load_bookings", out_dir)
    b = c.bookings
    ci, co = parse_text_date("check_in_date"), parse_text_date("check_out_date")
    reason = (
        F.when(ci.isNull() & co.isNull(), F.lit("unparseable check_in_date and check_out_date"))
        .when(ci.isNull(), F.lit("unparseable check_in_date"))
        .when(co.isNull(), F.lit("unparseable check_out_date"))
    )
    typed_cols = [ci.alias(c_) if c_ == "check_in_date" else co.alias(c_) if c_ == "check_out_date" else F.col(c_) for c_ in BOOKING_COLUMNS]
    rows = b.select(
        *typed_cols,
        F.when(reason.isNotNull(), F.col("check_in_date")).alias("raw_check_in_date"),
        F.when(reason.isNotNull(), F.col("check_out_date")).alias("raw_check_out_date"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("typed")).otherwise(F.lit("quarantine")).alias("part"),
    )
    rows.write.mode("errorifexists").partitionBy("part").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).where("part = 'typed'").select(*BOOKING_COLUMNS)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined bookings of a :func:`load_bookings` run, with their raw dates and reason."""
    q = spark.read.parquet(folder).where("part = 'quarantine'")  # either part may have no rows
    cols = [F.col("raw_" + c).alias(c) if c in ("check_in_date", "check_out_date") else F.col(c) for c in BOOKING_COLUMNS]
    return q.select(*cols, "reason")


LOAD_BOOKINGS_SQL = f"""
SELECT order_id, customer_id, room_number, employee_id, {sql_date("check_in_date")} AS check_in_date,
       {sql_date("check_out_date")} AS check_out_date, days, total_amount, paid_amount, payment_status, order_status,
       special_requests, created_at, updated_at
FROM bookings WHERE {sql_date("check_in_date")} IS NOT NULL AND {sql_date("check_out_date")} IS NOT NULL
"""


def load_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed guests snapshot with the text creation time parsed to a wall-clock timestamp."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "load_customers", out_dir)
    typed = c.customers.select("id", "name", "phone", "id_card", parse_text_timestamp("created_at").alias("created_at"))
    return write_parquet(typed, folder)


LOAD_CUSTOMERS_SQL = f"""
SELECT id, name, phone, id_card, {sql_timestamp("created_at")} AS created_at FROM customers
"""


def load_employees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed employees snapshot with hire and termination dates parsed; unparseable dates become NULL."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "load_employees", out_dir)
    e = c.employees
    typed = e.select(
        *[parse_text_date(x).alias(x) if x in ("hire_date", "termination_date") else F.col(x) for x in e.columns]
    )
    return write_parquet(typed, folder)


LOAD_EMPLOYEES_SQL = f"""
SELECT employee_id, employee_name, gender, phone, email, department_id, position_name,
       {sql_date("hire_date")} AS hire_date, {sql_date("termination_date")} AS termination_date, status, salary, username,
       password_hash, created_at, updated_at
FROM employees
"""


def load_rooms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rooms snapshot; ``area`` 23 and ``capacity`` 2 are added only when the source lacks the column."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "load_rooms", out_dir)
    return write_parquet(c.rooms, folder)


LOAD_ROOMS_SQL = "SELECT * FROM rooms"


def import_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings delivered as text: ``bookings.csv`` and ``bookings.json`` in ``data_dir``, combined in the declared schema."""
    folder, schema = data_dir.rstrip("/"), SCHEMAS["bookings"]
    return read_csv(spark, f"{folder}/bookings.csv", schema).unionByName(read_json(spark, f"{folder}/bookings.json", schema))
