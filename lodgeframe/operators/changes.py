"""Table changes with business rules, applied to a whole batch of requests.

Every operator takes the current tables and a request DataFrame and returns
one outcome row per request (``accepted`` and, for rejections, the first
failing check as ``reason``) plus functions that derive the new snapshots from
those outcomes. Outcomes are computed once; the jobs write them first and
derive the new tables from the written outcomes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeframe.functions import as_date, as_timestamp, clean_text, ntz_lit, parse_text_date, sha256_hex
from lodgeframe.operators.identifiers import booking_ids, new_hire_ids
from lodgeframe.operators.lookups import blocking_stays, overlapping_pairs
from lodgeframe.operators.ordering import accept_in_order
from lodgeframe.operators.sequencing import carry_forward, id_bucket, running_total
from lodgeframe.sources.schemas import BOOKING_COLUMNS, EMPLOYEE_COLUMNS, ROOM_COLUMNS
from lodgeframe.vocab import (
    EMPLOYED,
    GENDERS,
    NEW_ROOM_DEFAULTS,
    ORDER_STATES,
    PAID,
    PARTIAL,
    PAYMENT_STATES,
    RESERVED,
    ROOM_BOOKED,
    ROOM_FREE,
    TERMINATED,
    UNPAID,
)


def first_failure(*checks: tuple[Column, str]) -> Column:
    """Reason of the first failing check (``failed`` condition, reason); NULL when all pass."""
    reason = F.lit(None).cast("string")
    for failed, name in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def _flag(df: DataFrame, key: str, keys: DataFrame, key_col: str, name: str) -> DataFrame:
    """Add boolean ``name``: ``df[key]`` occurs in ``keys[key_col]``.

    The key table (a whole feed) is first reduced to the keys the batch asks
    about with a semi-join against the batch's distinct keys, so only those
    keys, not the feed, are shuffled or broadcast for the final lookup.
    """
    asked = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    present = keys.select(F.col(key_col).alias("_k")).join(asked, "_k", "left_semi").distinct().withColumn(name, F.lit(True))
    return df.join(present, F.col(key) == F.col("_k"), "left").drop("_k").withColumn(name, F.coalesce(name, F.lit(False)))


def _invalid_enum(c: Column, allowed: Sequence[str]) -> Column:
    return c.isNotNull() & ~c.isin(list(allowed))


# --- bookings -------------------------------------------------------------------

def admit_bookings(requests: DataFrame, bookings: DataFrame, rooms: DataFrame, as_of) -> DataFrame:
    """Outcome per booking request: request_id, accepted, reason, order_id, days, total_amount.

    Checks in order: required fields, parseable dates, room exists, room free,
    no overlap with a blocking stay, valid statuses. Among requests passing
    all checks the lowest request_id per room wins (the winner makes the room
    no longer free); it is found with a per-room minimum, so a room wanted by
    a third of the batch is reduced map-side. Order ids use the ``as_of`` day.
    """
    r = requests.withColumn("_in", parse_text_date("check_in_date")).withColumn("_out", parse_text_date("check_out_date"))
    state = rooms.select(F.col("room_number").alias("_r"), F.col("status").alias("_status"), F.col("price").alias("_price"))
    r = r.join(state, F.col("room_number") == F.col("_r"), "left")
    probes = r.select("request_id", "room_number", F.col("_in").alias("p_in"), F.col("_out").alias("p_out"))
    # Conflicting requests come from the batch itself: one row per request id.
    clashing = overlapping_pairs(probes, blocking_stays(bookings)).select("request_id").distinct()
    r = r.join(clashing.withColumn("_clash", F.lit(True)), "request_id", "left").withColumn(
        "_clash", F.coalesce("_clash", F.lit(False))
    )
    reason = first_failure(
        (
            F.col("customer_id").isNull()
            | F.col("room_number").isNull()
            | F.col("check_in_date").isNull()
            | F.col("check_out_date").isNull(),
            "missing_field",
        ),
        (F.col("_in").isNull() | F.col("_out").isNull(), "invalid_date"),
        (F.col("_r").isNull(), "no_room"),
        (~F.coalesce(F.col("_status") == ROOM_FREE, F.lit(False)), "not_free"),
        (F.col("_clash"), "conflict"),
        (
            _invalid_enum(F.col("order_status"), ORDER_STATES) | _invalid_enum(F.col("payment_status"), PAYMENT_STATES),
            "invalid_status",
        ),
    )
    # Judged once: winners, ids and the outcome rows are all read from the checkpoint.
    r = r.select("request_id", "room_number", "_in", "_out", "total_amount", "_price", reason.alias("reason")).checkpoint()
    winners = r.where(F.col("reason").isNull()).groupBy("room_number").agg(F.min("request_id").alias("_winner"))
    r = r.join(winners, "room_number", "left")
    lost = F.col("reason").isNull() & (F.col("request_id") != F.col("_winner"))
    r = r.withColumn("reason", F.when(lost, F.lit("not_free")).otherwise(F.col("reason")))
    r = r.withColumn("accepted", F.col("reason").isNull())
    nights = F.greatest(F.datediff(F.col("_out"), F.col("_in")), F.lit(1))
    supplied = F.col("total_amount")
    priced = F.coalesce(supplied <= 0, F.lit(True)) & F.coalesce(F.col("_price") > 0, F.lit(False))
    total = F.when(priced, F.col("_price") * nights).otherwise(F.coalesce(supplied, F.lit(0)))
    r = r.withColumn("days", F.when(F.col("accepted"), nights.cast("int"))).withColumn(
        "total", F.when(F.col("accepted"), total.cast("decimal(10,2)"))
    )
    accepted = r.where("accepted").select("request_id")
    ids = booking_ids(accepted, bookings, as_of)
    r = r.join(ids, "request_id", "left")
    return r.select(
        "request_id",
        "accepted",
        "reason",
        "order_id",
        "days",
        F.col("total").alias("total_amount"),
    )


def admitted_bookings(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """New booking rows for accepted requests, with defaults for omitted statuses and payment."""
    acc = outcomes.where("accepted").select("request_id", "order_id", "days", F.col("total_amount").alias("_total"))
    r = requests.join(acc, "request_id", "inner")
    return r.select(
        "order_id",
        "customer_id",
        "room_number",
        "employee_id",
        "check_in_date",
        "check_out_date",
        "days",
        F.col("_total").alias("total_amount"),
        F.coalesce(F.col("paid_amount"), F.lit(0)).cast("decimal(10,2)").alias("paid_amount"),
        F.coalesce(F.col("payment_status"), F.lit(UNPAID)).alias("payment_status"),
        F.coalesce(F.col("order_status"), F.lit(RESERVED)).alias("order_status"),
        "special_requests",
        F.col("submitted_at").alias("created_at"),
        F.col("submitted_at").alias("updated_at"),
    )


def rooms_marked_booked(rooms: DataFrame, outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    taken = outcomes.where("accepted").join(requests.select("request_id", "room_number"), "request_id").select(
        F.col("room_number").alias("_booked")
    )
    marked = rooms.join(taken.distinct(), F.col("room_number") == F.col("_booked"), "left")
    status = F.when(F.col("_booked").isNotNull(), F.lit(ROOM_BOOKED)).otherwise(F.col("status"))
    return marked.select(*[status.alias("status") if c == "status" else F.col(c) for c in rooms.columns])


def apply_payments(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Outcome per payment with the paid total and payment status right after it.

    Accepted amounts are summed per booking in payment_id order with
    :func:`running_total`, which buckets payment ids so that a booking with a
    huge number of payments is not summed in one task.
    """
    b = bookings.select(
        F.col("order_id").alias("_o"),
        F.coalesce(F.col("paid_amount"), F.lit(0)).cast("decimal(20,2)").alias("_start"),
        F.col("total_amount").alias("_total"),
    )
    p = payments.join(b, F.col("order_id") == F.col("_o"), "left")
    reason = first_failure(
        (F.col("payment_amount").isNull() | (F.col("payment_amount") <= 0), "invalid_amount"),
        (F.col("_o").isNull(), "unknown_order"),
    )
    p = p.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    # Rejected payments stay among the rows and add nothing; those without an order share the empty id.
    p = p.withColumn("_group", F.coalesce("order_id", F.lit("")))
    amount = F.when(F.col("accepted"), F.col("payment_amount"))
    p = running_total(p, ["_group"], [F.col("payment_id").asc()], id_bucket(F.col("payment_id")), amount, "_sum")
    paid_after = F.when(F.col("accepted"), (F.col("_start") + F.col("_sum")).cast("decimal(20,2)"))
    status = F.when(paid_after <= 0, F.lit(UNPAID)).when(paid_after >= F.col("_total"), F.lit(PAID)).otherwise(F.lit(PARTIAL))
    return p.select(
        "payment_id",
        "order_id",
        "accepted",
        "reason",
        paid_after.alias("paid_after"),
        F.when(F.col("accepted"), status).alias("status_after"),
    )


def bookings_after_payments(bookings: DataFrame, outcomes: DataFrame) -> DataFrame:
    final = (
        outcomes.where("accepted")
        .groupBy("order_id")
        .agg(F.max_by(F.struct("paid_after", "status_after"), F.col("payment_id")).alias("_last"))
        .select(F.col("order_id").alias("_o"), "_last.paid_after", "_last.status_after")
    )
    j = bookings.join(final, F.col("order_id") == F.col("_o"), "left")
    cols = []
    for c in bookings.columns:
        if c == "paid_amount":
            cols.append(F.coalesce(F.col("paid_after").cast("decimal(10,2)"), F.col(c)).alias(c))
        elif c == "payment_status":
            cols.append(F.coalesce(F.col("status_after"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


# Booking columns a patch may set.
BOOKING_PATCH_COLUMNS = [
    "room_number",
    "employee_id",
    "check_in_date",
    "check_out_date",
    "days",
    "total_amount",
    "paid_amount",
    "payment_status",
    "order_status",
    "special_requests",
]


def _patch_reason(known: Column) -> Column:
    empty = F.lit(True)
    for c in BOOKING_PATCH_COLUMNS:
        empty = empty & F.col(c).isNull()
    return first_failure(
        (~known, "unknown_order"),
        (empty, "empty_patch"),
        (
            _invalid_enum(F.col("order_status"), ORDER_STATES) | _invalid_enum(F.col("payment_status"), PAYMENT_STATES),
            "invalid_status",
        ),
    )


def patch_outcomes(patches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Outcome per update patch: change_id, order_id, accepted, reason."""
    p = _flag(patches, "order_id", bookings, "order_id", "_known")
    p = p.withColumn("reason", _patch_reason(F.col("_known")))
    return p.select("change_id", "order_id", F.col("reason").isNull().alias("accepted"), "reason")


def merged_patches(patches: DataFrame) -> DataFrame:
    """Per order: the last non-NULL value of each patch column and the last change time, by change_id.

    ``max_by`` with a NULL ordering for NULL values is a partial aggregation,
    so a booking changed many times is combined map-side.
    """
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("change_id"))).alias(f"_new_{c}") for c in BOOKING_PATCH_COLUMNS]
    aggs.append(F.max_by(F.col("changed_at"), F.col("change_id")).alias("_new_updated_at"))
    return patches.groupBy(F.col("order_id").alias("_o")).agg(*aggs)


def patched_bookings(bookings: DataFrame, merged: DataFrame, only_touched: bool = False) -> DataFrame:
    how = "inner" if only_touched else "left"
    j = bookings.join(merged, F.col("order_id") == F.col("_o"), how)
    cols = []
    for c in bookings.columns:
        if c in BOOKING_PATCH_COLUMNS or c == "updated_at":
            cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def change_outcomes(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Outcome per change of a change feed applied in change_id order.

    Only exact ``update`` and ``delete`` ops count. The first delete of a
    booking that exists removes it; any later change of that booking meets an
    unknown key. Updates before it are checked as patches.
    """
    c = _flag(changes, "order_id", bookings, "order_id", "_known")
    deletes = c.where((F.col("op") == "delete") & F.col("_known")).groupBy(F.col("order_id").alias("_d")).agg(
        F.min("change_id").alias("_deleted_at")
    )
    c = c.join(deletes, F.col("order_id") == F.col("_d"), "left")
    alive = F.col("_known") & (F.col("_deleted_at").isNull() | (F.col("change_id") <= F.col("_deleted_at")))
    is_update = F.col("op") == "update"
    is_delete = F.col("op") == "delete"
    reason = F.when(~(is_update | is_delete), F.lit("unknown_op")).otherwise(
        F.when(is_delete, F.when(~(alive & (F.col("change_id") == F.col("_deleted_at"))), F.lit("unknown_order"))).otherwise(
            _patch_reason(alive & (F.col("_deleted_at").isNull() | (F.col("change_id") < F.col("_deleted_at"))))
        )
    )
    return c.select("change_id", "order_id", "op", reason.isNull().alias("accepted"), reason.alias("reason"))


def bookings_after_changes(bookings: DataFrame, changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    acc = outcomes.where("accepted").select("change_id", F.col("op").alias("_op"))
    accepted = changes.join(acc, "change_id", "inner")
    merged = merged_patches(accepted.where(F.col("_op") == "update"))
    deleted = accepted.where(F.col("_op") == "delete").select("order_id")
    kept = bookings.join(deleted, "order_id", "left_anti")
    return patched_bookings(kept, merged)


def delete_outcomes(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Delete requests in change_id order; the first delete of an existing booking wins."""
    r = _flag(requests, "order_id", bookings, "order_id", "_known")
    first = r.where("_known").groupBy(F.col("order_id").alias("_o")).agg(F.min("change_id").alias("_first"))
    r = r.join(first, F.col("order_id") == F.col("_o"), "left")
    ok = F.coalesce(F.col("_known") & (F.col("change_id") == F.col("_first")), F.lit(False))
    return r.select("change_id", "order_id", ok.alias("accepted"))


# --- rooms ----------------------------------------------------------------------

def _room_defaults(prefix: str = "") -> list[Column]:
    d = NEW_ROOM_DEFAULTS
    return [
        F.coalesce(F.col(f"{prefix}has_window"), F.lit(d["has_window"])).cast("int").alias("has_window"),
        F.coalesce(F.col(f"{prefix}capacity"), F.lit(d["capacity"])).cast("int").alias("capacity"),
        F.coalesce(F.col(f"{prefix}area"), F.lit(d["area"])).cast("int").alias("area"),
        F.coalesce(F.col(f"{prefix}price"), F.lit(d["price"]).cast("decimal(10,2)")).cast("decimal(10,2)").alias("price"),
        F.coalesce(F.col(f"{prefix}description"), F.lit(d["description"])).alias("description"),
    ]


def add_rooms(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Outcome per new-room request ``(seq, room_number, room_type, has_window, capacity, area, price, description)``.

    A number already in rooms or taken by an earlier accepted request is
    rejected. Accepted rooms are free and get defaults for omitted attributes;
    rejected rows carry NULL attributes.
    """
    r = _flag(requests, "room_number", rooms, "room_number", "_exists")
    decided = accept_in_order(r.where(~F.col("_exists")), "seq", ["room_number"], ["duplicate_number"])
    r = r.join(decided, "seq", "left").withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))
    values = [F.col("room_type").alias("room_type"), *_room_defaults(), F.lit(ROOM_FREE).alias("status")]
    accepted_only = [F.when(F.col("accepted"), v) for v in values]
    names = ["room_type", "has_window", "capacity", "area", "price", "description", "status"]
    return r.select("seq", "room_number", "accepted", *[c.alias(n) for c, n in zip(accepted_only, names)])


def rooms_with_added(rooms: DataFrame, outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    acc = outcomes.where("accepted").select("seq", "room_number", "room_type", "has_window", "capacity", "area", "price", "description", "status")
    extra = requests.select("seq", "has_breakfast") if "has_breakfast" in requests.columns else None
    if extra is not None:
        acc = acc.join(extra, "seq", "left")
    else:
        acc = acc.withColumn("has_breakfast", F.lit(None).cast("int"))
    return rooms.unionByName(acc.select(*ROOM_COLUMNS))


def replace_rooms(replacements: DataFrame, rooms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replacement records ``(seq, room_number, room_type, has_window, capacity, area, price, description)``.

    Returns ``(outcomes, replaced)``: outcomes per request (unknown rooms
    rejected) and the new values of each known replaced room, the last
    replacement per room winning; omitted attributes reset to the new-room
    defaults, status and breakfast are kept.
    """
    r = _flag(replacements, "room_number", rooms, "room_number", "_known")
    outcomes = r.select("seq", "room_number", F.col("_known").alias("accepted"), F.when(~F.col("_known"), F.lit("unknown")).alias("reason"))
    last = (
        r.where("_known")
        .groupBy("room_number")
        .agg(F.max_by(F.struct("room_type", "has_window", "capacity", "area", "price", "description"), F.col("seq")).alias("_v"))
        .select("room_number", "_v.*")
    )
    kept = rooms.select(F.col("room_number").alias("_r"), "status", "has_breakfast")
    replaced = last.join(kept, F.col("room_number") == F.col("_r"), "inner").select(
        "room_number", "room_type", *_room_defaults(), "status", "has_breakfast"
    )
    return outcomes, replaced


def rooms_with_replaced(rooms: DataFrame, replaced: DataFrame) -> DataFrame:
    rest = rooms.join(replaced.select("room_number"), "room_number", "left_anti")
    return rest.unionByName(replaced.select(*ROOM_COLUMNS))


def delete_rooms(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Outcome per room delete request ``(room_number)``: only free rooms are deleted; bookings are not consulted."""
    state = rooms.select(F.col("room_number").alias("_r"), F.col("status").alias("_status"))
    r = requests.join(state, F.col("room_number") == F.col("_r"), "left")
    reason = first_failure(
        (F.col("_r").isNull(), "unknown"), (~F.coalesce(F.col("_status") == ROOM_FREE, F.lit(False)), "not_free")
    )
    return r.select("room_number", reason.isNull().alias("accepted"), reason.alias("reason"))


def rooms_without_deleted(rooms: DataFrame, outcomes: DataFrame) -> DataFrame:
    return rooms.join(outcomes.where("accepted").select("room_number"), "room_number", "left_anti")


# --- departments ----------------------------------------------------------------

def add_departments(requests: DataFrame, departments: DataFrame) -> DataFrame:
    """Outcome per department request ``(request_no, department_id, department_name, description)``."""
    r = requests.withColumn("_name", clean_text("department_name"))
    r = _flag(r, "department_id", departments, "department_id", "_id_taken")
    r = _flag(r, "_name", departments.select(clean_text("department_name").alias("n")), "n", "_name_taken")
    static = first_failure(
        (F.col("_name").isNull(), "missing_name"),
        (F.col("_id_taken"), "duplicate_id"),
        (F.col("_name_taken"), "duplicate_name"),
    )
    r = r.withColumn("_static", static)
    decided = accept_in_order(
        r.where(F.col("_static").isNull()), "request_no", ["department_id", "_name"], ["duplicate_id", "duplicate_name"]
    )
    r = r.join(decided, "request_no", "left")
    reason = F.coalesce(F.col("_static"), F.col("reason"))
    return r.select(
        "request_no", "department_id", "department_name", reason.isNull().alias("accepted"), reason.alias("reason")
    )


def departments_with_added(departments: DataFrame, outcomes: DataFrame, requests: DataFrame, now) -> DataFrame:
    acc = outcomes.where("accepted").select("request_no")
    r = requests.join(acc, "request_no", "inner")
    ts = ntz_lit(now)
    new = r.select(
        "department_id",
        clean_text("department_name").alias("department_name"),
        (F.col("manager") if "manager" in requests.columns else F.lit(None).cast("string")).alias("manager"),
        F.coalesce(F.col("description") if "description" in requests.columns else F.lit(None), F.lit("")).alias(
            "description"
        ),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )
    return departments.unionByName(new)


DEPARTMENT_PATCH_COLUMNS = ["department_name", "manager", "description"]


def _held_by_other(requests: DataFrame, holders: DataFrame, owner: str, value: str) -> DataFrame:
    """``requests`` with ``_held``: whether a row other than the requester's holds its ``value``."""
    held = holders.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_value")).agg(F.min(owner).alias("_a"), F.max(owner).alias("_b"))
    other = F.coalesce((F.col("_a") != F.col(owner)) | (F.col("_b") != F.col(owner)), F.lit(False))
    return requests.join(held, F.col(value) == F.col("_value"), "left").withColumn("_held", other).drop("_value", "_a", "_b")


def patch_departments(patches: DataFrame, departments: DataFrame) -> DataFrame:
    """Outcome per patch ``(seq, department_id, department_name, manager, description)``; NULL leaves a value as it is.

    Rejected, first failing: an unknown id, a patch that gives nothing, or a
    name held by another department in the snapshot or claimed by an earlier
    accepted patch. Keeping one's own name is accepted.
    """
    given = [c for c in DEPARTMENT_PATCH_COLUMNS if c in patches.columns]
    p = patches.withColumns({c: F.lit(None).cast("string") for c in DEPARTMENT_PATCH_COLUMNS if c not in given})
    p = _flag(p, "department_id", departments, "department_id", "_known")
    p = _held_by_other(p, departments, "department_id", "department_name")
    empty = F.coalesce(*DEPARTMENT_PATCH_COLUMNS).isNull()
    p = p.withColumn("_static", first_failure((~F.col("_known"), "unknown"), (empty, "empty"), (F.col("_held"), "duplicate_name")))
    decided = accept_in_order(p.where(F.col("_static").isNull()), "seq", ["department_name"], ["duplicate_name"])
    p = p.join(decided, "seq", "left")
    reason = F.coalesce(F.col("_static"), F.col("reason"))
    return p.select("seq", "department_id", reason.isNull().alias("accepted"), reason.alias("reason"), *DEPARTMENT_PATCH_COLUMNS)


def departments_after_patches(departments: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """``departments`` with the last value that accepted patches give for each column."""
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_{c}") for c in DEPARTMENT_PATCH_COLUMNS]
    patched = outcomes.where("accepted").groupBy(F.col("department_id").alias("_d")).agg(*last)
    j = departments.join(patched, F.col("department_id") == F.col("_d"), "left")
    new = {c: F.coalesce(f"_{c}", c) for c in DEPARTMENT_PATCH_COLUMNS}
    new["updated_at"] = F.when(F.col("_d").isNotNull(), ntz_lit(now)).otherwise(F.col("updated_at"))
    return j.select(*[new.get(c, F.col(c)).alias(c) for c in departments.columns])


def delete_departments(requests: DataFrame, departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Outcome per department delete: unknown ids and departments with any employee (any status) are kept."""
    r = _flag(requests, "department_id", departments, "department_id", "_known")
    r = _flag(r, "department_id", employees, "department_id", "_staffed")
    reason = first_failure((~F.col("_known"), "unknown"), (F.col("_staffed"), "has_employees"))
    return r.select("department_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def departments_without_deleted(departments: DataFrame, outcomes: DataFrame) -> DataFrame:
    return departments.join(outcomes.where("accepted").select("department_id"), "department_id", "left_anti")


# --- employees ------------------------------------------------------------------

def add_employees(requests: DataFrame, employees: DataFrame, as_of) -> DataFrame:
    """Outcome per new-hire request keyed by ``request_key`` (request order).

    Text is trimmed. Rejected, first failing: empty name, gender not 男/女,
    username held by an existing employee or an earlier accepted request.
    Accepted rows get a salary (0 when missing or not a number), default hire
    date and status, a new employee id and a password hash when both
    username and password are present.
    """
    r = requests.select(
        "request_key",
        clean_text("employee_name").alias("_name"),
        clean_text("gender").alias("_gender"),
        clean_text("username").alias("_username"),
        F.col("password").alias("_password"),
        clean_text(F.col("salary").cast("string")).alias("_salary"),
        clean_text("hire_date").alias("_hire"),
        clean_text("status").alias("_status"),
    )
    r = _flag(r, "_username", employees, "username", "_taken")
    static = first_failure(
        (F.col("_name").isNull(), "missing_name"),
        (~F.coalesce(F.col("_gender").isin(list(GENDERS)), F.lit(False)), "invalid_gender"),
        (F.col("_taken"), "username_taken"),
    )
    r = r.withColumn("_static", static)
    decided = accept_in_order(r.where(F.col("_static").isNull()), "request_key", ["_username"], ["username_taken"])
    r = r.join(decided, "request_key", "left")
    reason = F.coalesce(F.col("_static"), F.col("reason"))
    r = r.withColumn("accepted", reason.isNull()).withColumn("reason", reason)
    hire = F.coalesce(F.col("_hire"), F.lit(as_date(as_of).isoformat()))
    accepted = r.where("accepted").select("request_key", F.col("_hire").alias("hire_date"))
    ids = new_hire_ids(accepted, employees, as_of)
    r = r.join(ids, "request_key", "left").withColumn("_hire_text", hire)
    salary = F.coalesce(F.col("_salary").try_cast("decimal(10,2)"), F.lit(0).cast("decimal(10,2)"))
    pw_hash = F.when(F.col("_username").isNotNull() & F.col("_password").isNotNull(), sha256_hex(F.col("_password")))
    acc = F.col("accepted")
    return r.select(
        F.col("request_key").alias("employee_id"),
        "accepted",
        "reason",
        "new_employee_id",
        F.when(acc, F.col("_username")).alias("username"),
        F.when(acc, salary).alias("salary"),
        F.when(acc, F.coalesce(F.col("_status"), F.lit(EMPLOYED))).alias("status"),
        F.when(acc, pw_hash).alias("password_hash"),
        F.when(acc, F.col("_hire_text")).alias("hire_date"),
    )


def employees_with_added(employees: DataFrame, outcomes: DataFrame, requests: DataFrame, now) -> DataFrame:
    acc = outcomes.where("accepted").select(
        F.col("employee_id").alias("request_key"), "new_employee_id", "username", "salary", "status", "password_hash", "hire_date"
    )
    r = requests.select(
        "request_key",
        clean_text("employee_name").alias("employee_name"),
        clean_text("gender").alias("gender"),
        clean_text("phone").alias("phone"),
        clean_text("email").alias("email"),
        clean_text("department_id").alias("department_id"),
        clean_text("position_name").alias("position_name"),
    ).join(acc, "request_key", "inner")
    ts = ntz_lit(now)
    new = r.select(
        F.col("new_employee_id").alias("employee_id"),
        "employee_name",
        "gender",
        "phone",
        "email",
        "department_id",
        "position_name",
        "hire_date",
        F.lit(None).cast("string").alias("termination_date"),
        "status",
        "salary",
        "username",
        "password_hash",
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )
    return employees.unionByName(new.select(*EMPLOYEE_COLUMNS))


# Employee columns a patch may set.
EMPLOYEE_PATCH_COLUMNS = [
    "employee_name",
    "gender",
    "phone",
    "email",
    "department_id",
    "position_name",
    "hire_date",
    "termination_date",
    "status",
    "salary",
    "username",
]


def patch_employees(patches: DataFrame, employees: DataFrame, as_of, now) -> tuple[DataFrame, DataFrame]:
    """Apply employee patches ``(seq, employee_id, <patch columns>)`` in seq order.

    Returns ``(outcomes, patched)``. A patch is rejected for an unknown id, an
    empty patch, a bad gender or status, or a username held by another
    employee or claimed by an earlier accepted patch. A change from a
    non-NULL status other than terminated to terminated stamps
    ``termination_date`` with ``as_of`` when it is empty; rehiring keeps it.
    """
    present = [c for c in EMPLOYEE_PATCH_COLUMNS if c in patches.columns]
    p = patches
    for c in EMPLOYEE_PATCH_COLUMNS:
        if c not in present:
            p = p.withColumn(c, F.lit(None).cast("string"))
    p = _flag(p, "employee_id", employees, "employee_id", "_known")
    p = _held_by_other(p, employees, "employee_id", "username")
    empty = F.lit(True)
    for c in present:
        empty = empty & F.col(c).isNull()
    static = first_failure(
        (~F.col("_known"), "unknown"),
        (empty, "empty_patch"),
        (_invalid_enum(F.col("gender"), GENDERS), "invalid_gender"),
        (_invalid_enum(F.col("status"), (EMPLOYED, TERMINATED)), "invalid_status"),
        (F.col("_held"), "username_taken"),
    )
    p = p.withColumn("_static", static).drop("_held")
    decided = accept_in_order(p.where(F.col("_static").isNull()), "seq", ["username"], ["username_taken"])
    p = p.join(decided, "seq", "left")
    reason = F.coalesce(F.col("_static"), F.col("reason"))
    outcomes = p.select("seq", "employee_id", reason.isNull().alias("accepted"), reason.alias("reason"))
    acc = p.where(reason.isNull())
    stored = employees.select(
        F.col("employee_id").alias("_e"), F.col("status").alias("_old_status"), F.col("termination_date").alias("_old_term")
    )
    acc = acc.join(stored, F.col("employee_id") == F.col("_e"), "inner")
    # Status and termination date in force before each patch: the last value
    # set by an earlier accepted patch, else the stored one. Patches of one
    # employee are bucketed by seq, so a much-patched employee is split.
    order, bucket = ["seq"], id_bucket(F.col("seq"))
    carried = {"status": "_status_set", "termination_date": "_term_set"}
    acc = carry_forward(acc, ["employee_id"], order, bucket, carried, include_current=False)
    acc = acc.withColumn("_before", F.coalesce(F.col("_status_set"), F.col("_old_status"))).withColumn(
        "_term_before", F.coalesce(F.col("_term_set"), F.col("_old_term"))
    )
    stamp = (
        F.col("status").isNotNull()
        & (F.col("status") == TERMINATED)
        & F.col("_before").isNotNull()
        & (F.col("_before") != TERMINATED)
        & F.col("_term_before").isNull()
        & F.col("termination_date").isNull()
    )
    acc = acc.withColumn("termination_date", F.when(stamp, F.lit(as_date(as_of).isoformat())).otherwise(F.col("termination_date")))
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_new_{c}") for c in EMPLOYEE_PATCH_COLUMNS]
    merged = acc.groupBy(F.col("employee_id").alias("_p")).agg(*aggs)
    j = employees.join(merged, F.col("employee_id") == F.col("_p"), "inner")
    cols = []
    for c in employees.columns:
        if c in EMPLOYEE_PATCH_COLUMNS:
            new = F.col(f"_new_{c}")
            if c == "salary":
                new = new.try_cast("decimal(10,2)")
            cols.append(F.coalesce(new, F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(ntz_lit(now).alias(c))
        else:
            cols.append(F.col(c))
    return outcomes, j.select(*cols)


def employees_with_patched(employees: DataFrame, patched: DataFrame) -> DataFrame:
    rest = employees.join(patched.select("employee_id"), "employee_id", "left_anti")
    return rest.unionByName(patched.select(*employees.columns))


def delete_employees(requests: DataFrame, employees: DataFrame) -> DataFrame:
    r = _flag(requests, "employee_id", employees, "employee_id", "_known")
    return r.select("employee_id", F.col("_known").alias("accepted"), F.when(~F.col("_known"), F.lit("unknown")).alias("reason"))


def employees_without_deleted(employees: DataFrame, outcomes: DataFrame) -> DataFrame:
    return employees.join(outcomes.where("accepted").select("employee_id"), "employee_id", "left_anti")


def dangling_after_delete(bookings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Bookings whose employee was deleted: they keep the id, which no longer names an employee."""
    gone = outcomes.where("accepted").select(F.col("employee_id").alias("_gone")).distinct()
    j = bookings.join(gone, F.col("employee_id") == F.col("_gone"), "inner")
    return j.select("order_id", "employee_id", F.lit(False).alias("employee_known"))


# --- customers ------------------------------------------------------------------

def register_guests(signups: DataFrame, customers: DataFrame) -> DataFrame:
    """Outcome per signup, judged in signup_id order on trimmed values.

    Rejected: a missing name, phone or ID card; else a phone or ID card equal
    to an existing guest's (also trimmed) or to an earlier accepted
    signup's. Accepted signups get ids after the highest existing id.
    """
    s = signups.select(
        "signup_id",
        clean_text("name").alias("name"),
        clean_text("phone").alias("phone"),
        clean_text("id_card").alias("id_card"),
    )
    # One lookup for both keys: tagged (kind, value) pairs asked by the batch,
    # matched against the guests' trimmed phones and cards.
    asked = (
        s.select(F.lit("p").alias("_t"), F.col("phone").alias("_k"))
        .unionByName(s.select(F.lit("c").alias("_t"), F.col("id_card").alias("_k")))
        .where(F.col("_k").isNotNull())
        .distinct()
    )
    held = customers.select(F.lit("p").alias("_t"), clean_text("phone").alias("_k")).unionByName(
        customers.select(F.lit("c").alias("_t"), clean_text("id_card").alias("_k"))
    )
    present = held.join(asked, ["_t", "_k"], "left_semi").distinct()
    for tag, col, name in (("p", "phone", "_phone_known"), ("c", "id_card", "_card_known")):
        hits = present.where(F.col("_t") == tag).select(F.col("_k").alias(f"_h{tag}"), F.lit(True).alias(name))
        s = s.join(hits, F.col(col) == F.col(f"_h{tag}"), "left").drop(f"_h{tag}").withColumn(name, F.coalesce(name, F.lit(False)))
    static = first_failure(
        (F.col("name").isNull() | F.col("phone").isNull() | F.col("id_card").isNull(), "missing_field"),
        (F.col("_phone_known") | F.col("_card_known"), "duplicate"),
    )
    s = s.select("signup_id", "name", "phone", "id_card", static.alias("_static")).checkpoint()
    decided = accept_in_order(s.where(F.col("_static").isNull()), "signup_id", ["phone", "id_card"], ["duplicate", "duplicate"])
    s = s.join(decided, "signup_id", "left")
    reason = F.coalesce(F.col("_static"), F.col("reason"))
    s = s.withColumn("accepted", reason.isNull()).withColumn("reason", reason)
    from lodgeframe.operators.identifiers import dense_ids

    acc = dense_ids(s.where("accepted").select("signup_id"), "signup_id", "_n")
    top = customers.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    acc = acc.crossJoin(top).select("signup_id", (F.col("_top") + F.col("_n")).alias("customer_id"))
    s = s.join(acc, "signup_id", "left")
    return s.select("signup_id", "accepted", "reason", "customer_id", "name", "phone", "id_card")


def customers_with_registered(customers: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    stamp = F.lit(as_timestamp(now).strftime("%Y-%m-%d %H:%M:%S"))
    new = outcomes.where("accepted").select(F.col("customer_id").alias("id"), "name", "phone", "id_card", stamp.alias("created_at"))
    return customers.unionByName(new)


def patch_customers(patches: DataFrame, customers: DataFrame) -> DataFrame:
    """Outcome per guest patch ``(seq, id, name, phone, id_card)`` with the resulting values.

    Values are trimmed; NULL or empty ones leave the column unchanged.
    Unknown ids and patches with nothing left to set are rejected. Patches
    of one guest apply in seq order.
    """
    p = patches.select("seq", "id", clean_text("name").alias("_name"), clean_text("phone").alias("_phone"), clean_text("id_card").alias("_card"))
    p = _flag(p, "id", customers, "id", "_known")
    empty = F.col("_name").isNull() & F.col("_phone").isNull() & F.col("_card").isNull()
    reason = first_failure((~F.col("_known"), "unknown"), (empty, "empty_patch"))
    p = p.withColumn("reason", reason).withColumn("accepted", reason.isNull())
    acc = p.where("accepted").select("seq", "id", "_name", "_phone", "_card")
    order, bucket = ["seq"], id_bucket(F.col("seq"))
    acc = carry_forward(acc, ["id"], order, bucket, {"_name": "_n", "_phone": "_p", "_card": "_c"})
    stored = customers.select(F.col("id").alias("_id"), F.col("name").alias("_sn"), F.col("phone").alias("_sp"), F.col("id_card").alias("_sc"))
    acc = acc.join(stored, F.col("id") == F.col("_id"), "inner").select(
        "seq",
        F.coalesce("_n", "_sn").alias("name"),
        F.coalesce("_p", "_sp").alias("phone"),
        F.coalesce("_c", "_sc").alias("id_card"),
    )
    return p.select("seq", "id", "accepted", "reason").join(acc, "seq", "left")


def customers_after_patches(customers: DataFrame, outcomes: DataFrame) -> DataFrame:
    last = outcomes.where("accepted").groupBy(F.col("id").alias("_id")).agg(
        F.max_by(F.struct("name", "phone", "id_card"), F.col("seq")).alias("_v")
    )
    j = customers.join(last, F.col("id") == F.col("_id"), "left")
    cols = [F.coalesce(F.col(f"_v.{c}"), F.col(c)).alias(c) if c in ("name", "phone", "id_card") else F.col(c) for c in customers.columns]
    return j.select(*cols)


def delete_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    r = _flag(requests, "id", customers, "id", "_known")
    return r.select("id", F.col("_known").alias("accepted"), F.when(~F.col("_known"), F.lit("unknown")).alias("reason"))


def customers_without_deleted(customers: DataFrame, outcomes: DataFrame) -> DataFrame:
    return customers.join(outcomes.where("accepted").select("id"), "id", "left_anti")


def bookings_columns(df: DataFrame) -> DataFrame:
    return df.select(*BOOKING_COLUMNS)
