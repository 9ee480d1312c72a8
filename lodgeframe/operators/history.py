"""Histories: the versions of every booking, and how guests and staff did over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.functions import money_sum, parse_text_date
from lodgeframe.operators.changes import BOOKING_PATCH_COLUMNS, patch_outcomes
from lodgeframe.operators.reports import created_between
from lodgeframe.operators.sequencing import carry_forward, minute_bucket, positions
from lodgeframe.vocab import COMPLETED


def booking_versions(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every booking: ``order_id, version, valid_from, valid_to`` and the values that a change can set.

    Changes count by the time at which they were made, whenever they arrived.
    A deletion ends a booking's last version. A version that another replaced
    at the same moment is left out. Values and times are carried along in
    buckets of a minute, so a booking that is changed all the time is split.
    """
    when = F.struct("changed_at", "change_id")
    deleted = changes.where("op = 'delete'").groupBy(F.col("order_id").alias("_o")).agg(F.min(when).alias("_end"))
    updates = changes.where("op = 'update'")
    accepted = patch_outcomes(updates, bookings).where("accepted").select("change_id")
    live = updates.join(accepted, "change_id", "left_semi").join(deleted, F.col("order_id") == F.col("_o"), "left").where(F.col("_end").isNull() | (when < F.col("_end")))
    live = live.select("order_id", "change_id", "changed_at", F.col("_end.changed_at").alias("_ended"), *BOOKING_PATCH_COLUMNS).checkpoint()

    minute = minute_bucket(F.col("changed_at"))
    values = carry_forward(live, ["order_id"], ["changed_at", "change_id"], minute, {c: f"_{c}" for c in BOOKING_PATCH_COLUMNS})
    # Read backwards, the last time before a change is the time of the next one.
    values = values.withColumns({"_back": -F.unix_micros(F.col("changed_at").cast("timestamp")), "_back_id": -F.col("change_id")})
    values = carry_forward(values, ["order_id"], ["_back", "_back_id"], -minute, {"changed_at": "_next"}, include_current=False)
    values = values.withColumn("_next", F.coalesce("_next", "_ended")).where(F.col("_next").isNull() | (F.col("_next") > F.col("changed_at")))
    numbered = positions(values, [F.col("changed_at").asc()], minute, "_n", ["order_id"])

    stored = bookings.select(F.col("order_id").alias("_o"), *[F.col(c).alias(f"_stored_{c}") for c in BOOKING_PATCH_COLUMNS])
    later = numbered.join(stored, F.col("order_id") == F.col("_o")).select(
        "order_id",
        (F.col("_n") + 1).cast("int").alias("version"),
        F.col("changed_at").alias("valid_from"),
        F.col("_next").alias("valid_to"),
        *[F.coalesce(f"_{c}", f"_stored_{c}").alias(c) for c in BOOKING_PATCH_COLUMNS],
    )
    changed = live.groupBy(F.col("order_id").alias("_c")).agg(F.min("changed_at").alias("_changed"))
    first = bookings.join(changed, F.col("order_id") == F.col("_c"), "left").join(deleted, F.col("order_id") == F.col("_o"), "left")
    first = first.select(
        "order_id",
        F.lit(1).alias("version"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.coalesce("_changed", "_end.changed_at").alias("valid_to"),
        *BOOKING_PATCH_COLUMNS,
    )
    return first.unionByName(later)


def _visits(bookings: DataFrame) -> DataFrame:
    return bookings.where(F.col("order_status") == COMPLETED).select(
        "customer_id", parse_text_date("check_in_date").alias("s_in"), parse_text_date("check_out_date").alias("s_out")
    )


def guest_stay_history(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed visits, nights and the latest check-out of every known guest; a visit counts as a night at least."""
    nights = F.greatest(F.coalesce(F.datediff("s_out", "s_in"), F.lit(1)), F.lit(1))
    per_guest = _visits(bookings).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum(nights).cast("bigint").alias("nights"), F.max("s_out").alias("last_stay")
    )
    names = customers.select(F.col("id").alias("customer_id"), "name")
    return per_guest.join(names, "customer_id").select("customer_id", "name", "visits", "nights", "last_stay")


def guest_retention(bookings: DataFrame) -> DataFrame:
    """Share of the guests who first stayed in a month that came back in each later month.

    Visits are reduced to one row per guest and month first, so no guest has
    more rows than the history has months.
    """
    active = _visits(bookings).where("s_in IS NOT NULL").select("customer_id", F.trunc("s_in", "month").alias("month")).distinct()
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counts = active.groupBy("cohort", later).agg(F.count(F.lit(1)).alias("guests"))
    sizes = counts.where("months_later = 0").select("cohort", F.col("guests").alias("cohort_guests"))
    return counts.join(sizes, "cohort").select("cohort", "months_later", "guests", "cohort_guests", (F.col("guests") / F.col("cohort_guests")).alias("share"))


def revenue_by_employee(bookings: DataFrame, employees: DataFrame, start, end, shared_id: str) -> DataFrame:
    """Booked value and bookings per employee; those of the account that a desk shares are marked.

    Bookings are added up before names are looked up, so the shared account's
    many bookings are combined where they are read.
    """
    handled = bookings.where(created_between(start, end) & F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )
    names = employees.select("employee_id", "employee_name")
    return handled.join(names, "employee_id", "left").select(
        "employee_id", "employee_name", (F.col("employee_id") == shared_id).alias("shared_account"), "revenue", "order_count"
    )
