"""Jobs that apply whole change feeds to the rooms, employees and customers tables.

Each writes the outcome of every change, the number of changes applied and the
new tables to a fresh run folder, and returns the new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.operators import feeds as ops
from lodgeframe.operators import offline
from lodgeframe.plans.common import AS_OF, run_folder, write_outcomes, write_parquet
from lodgeframe.sources import monthly
from lodgeframe.sources.tables import Catalog, table_path


def apply_room_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply room additions, replacements and deletions in change_id order and return the new rooms."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "apply_room_changes", out_dir)
    outcomes = write_outcomes(ops.room_change_outcomes(c.room_changes, c.rooms), folder)
    return write_parquet(ops.rooms_after_changes(c.rooms, c.room_changes, outcomes), f"{folder}/rooms")


def apply_staff_changes(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Apply hires, staff updates and deletions in change_id order and return the new employees, without password hashes."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "apply_staff_changes", out_dir)
    outcomes = write_outcomes(ops.staff_change_outcomes(c.staff_changes, c.employees, as_of), folder)
    employees = write_parquet(ops.employees_after_changes(c.employees, c.staff_changes, outcomes, as_of), f"{folder}/employees")
    return employees.drop("password_hash", "created_at", "updated_at")


def apply_guest_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply guest updates and deletions, number the remaining guests densely, repoint bookings and count them per guest."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "apply_guest_changes", out_dir)
    outcomes = write_outcomes(ops.guest_change_outcomes(c.guest_changes, c.customers), folder)
    numbered = write_parquet(ops.customers_after_changes(c.customers, c.guest_changes, outcomes), f"{folder}/numbered")
    write_parquet(numbered.drop("old_id"), f"{folder}/customers")
    bookings = write_parquet(ops.bookings_of_renumbered(c.bookings, numbered), f"{folder}/bookings")
    return ops.with_booking_counts(numbered, bookings).select("old_id", "id", "name", "phone", "id_card", "bookings")


def merge_offline_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str | None = None) -> DataFrame:
    """Merge booking records from desks that worked offline, rewriting only the creation months that change.

    ``table`` is a folder kept by :mod:`lodgeframe.sources.monthly`. Without one,
    a new table is begun from the bookings feed. The run folder gets the invalid
    records with their reasons and what each deciding record did.
    """
    folder = run_folder(spark, "merge_offline_bookings", out_dir)
    if table is None:
        table = f"{folder}/bookings"
        monthly.create_table(spark, table, table_path(data_dir, "bookings"))
    checked = offline.checked_records(Catalog(spark, data_dir).offline_bookings)
    write_parquet(checked.where("reason IS NOT NULL"), f"{folder}/set_aside", records="count(*)")
    effects = {e: f"count_if(effect = '{e}')" for e in ("added", "replaced", "removed", "ignored")}
    decided = offline.decided_records(checked.where("reason IS NULL").drop("reason"), monthly.read_bookings(spark, table))
    decided = write_parquet(decided, f"{folder}/decided", **effects)
    touched = decided.where("effect <> 'ignored'").select(F.explode(F.array("old_month", "new_month")).alias("month"))
    months = [r["month"] for r in touched.where("month IS NOT NULL").distinct().collect()]  # one row per calendar month
    monthly.replace_months(spark, table, months, offline.months_after(monthly.read_bookings(spark, table, months), decided))
    return monthly.read_bookings(spark, table)


MERGE_OFFLINE_BOOKINGS_SQL = """
WITH v AS (SELECT * FROM offline_bookings WHERE op = 'delete' OR (op = 'put' AND customer_id IS NOT NULL AND room_number IS NOT NULL
             AND check_in_date IS NOT NULL AND check_out_date IS NOT NULL AND days IS NOT NULL AND total_amount IS NOT NULL
             AND coalesce(payment_status IN ('未支付', '部分支付', '已支付', '已退款'), true)
             AND coalesce(order_status IN ('预定中', '已入住', '已完成', '已取消', '异常'), true))),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, record_id DESC) = 1),
e AS (SELECT l.* FROM l LEFT JOIN bookings b USING (order_id) WHERE b.order_id IS NULL OR b.updated_at IS NULL OR b.updated_at < l.updated_at)
SELECT * FROM bookings WHERE order_id NOT IN (SELECT order_id FROM e)
UNION ALL
SELECT * EXCLUDE (record_id, op) FROM e WHERE op = 'put'
"""
