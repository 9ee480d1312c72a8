"""Change feeds for rooms, staff and guests, applied in arrival order.

A feed mixes additions, updates and deletions, and whether a change is accepted
can depend on earlier ones. None of the rules needs the changes replayed one by
one:

* A guest or employee is deleted once, by the first deletion of a known id.
* A username belongs for good to whoever held it at the start or else asked for
  it first, so an owner per name decides all claims.
* A free room exists or not, depending on the last addition or deletion before;
  that is carried forward in buckets, so a busy room is split over many tasks.

Each feed gives one outcome row per change (``change_id``, ``accepted``,
``reason``), from which the new tables are derived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeframe.functions import as_date, clean_text
from lodgeframe.operators.changes import first_failure
from lodgeframe.operators.identifiers import assign_serial_ids, hire_year, remap_customer_ids
from lodgeframe.operators.sequencing import carry_forward, id_bucket, row_numbers
from lodgeframe.sources.schemas import SCHEMAS
from lodgeframe.vocab import EMPLOYED, GENDERS, NEW_ROOM_DEFAULTS, ROOM_FREE, TERMINATED

ROOM_ATTRIBUTES = ("room_type", "has_window", "capacity", "area", "price", "description")
STAFF_ATTRIBUTES = ("employee_name", "gender", "phone", "email", "department_id", "position_name", "hire_date", "status", "salary", "username")
GUEST_ATTRIBUTES = ("name", "phone", "id_card")


def _last(column: str, when: Column | None = None) -> Column:
    """The value of a group's latest change that has one (or, with ``when``, of the latest for which it holds)."""
    return F.max_by(F.col(column), F.when(F.col(column).isNotNull() if when is None else when, F.col("change_id")))


def _nothing_set(columns: Sequence[str]) -> Column:
    return F.coalesce(*[F.col(c).cast("string") for c in columns]).isNull()


def _with_removal(changes: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """Add ``_known`` and ``_removed``, the first deletion of a key that ``table`` has."""
    asked = changes.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(
        F.min(F.when(F.col("op") == "delete", F.col("change_id"))).alias("_removed")
    )
    known = table.select(F.col(table_key).alias("_k")).join(asked, "_k").withColumn("_known", F.lit(True))
    out = changes.join(known, F.col(key) == F.col("_k"), "left").drop("_k")
    return out.withColumn("_known", F.coalesce("_known", F.lit(False)))


def _not_there(key_name: str) -> list[tuple[Column, str]]:
    """Failures of an update or deletion whose key is unknown or already deleted."""
    gone = (F.col("change_id") > F.col("_removed")) & F.col("op").isin("update", "delete")
    return [(F.col("op").isin("update", "delete") & ~F.col("_known"), f"unknown_{key_name}"), (gone, f"deleted_{key_name}")]


# --- rooms ----------------------------------------------------------------------

def room_change_outcomes(changes: DataFrame, rooms: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Outcome per room change: ``change_id, room_number, op, accepted, reason``.

    A room that isn't free at the start can't be deleted, so it exists
    throughout. Any other room exists after a valid addition and doesn't after
    a deletion, whether these were accepted or changed nothing.
    """
    state = rooms.select(F.col("room_number").alias("_r"), F.coalesce(F.col("status") == ROOM_FREE, F.lit(False)).alias("_free"))
    c = changes.select("change_id", "room_number", "op", "room_type").join(state, F.col("room_number") == F.col("_r"), "left")
    untyped = F.col("op").isin("add", "replace") & F.col("room_type").isNull()
    leaves = F.when((F.col("op") == "add") & ~untyped, F.lit(True)).when(F.col("op") == "delete", F.lit(False))
    c = c.select("change_id", "room_number", "op", "_r", "_free", untyped.alias("_untyped"), leaves.alias("_leaves"))
    c = carry_forward(c, ["room_number"], ["change_id"], id_bucket(F.col("change_id"), bucket_width), {"_leaves": "_before"}, include_current=False)
    in_use = F.col("_r").isNotNull() & ~F.col("_free")
    exists = in_use | F.coalesce("_before", F.col("_r").isNotNull())
    reason = first_failure(
        (~F.col("op").isin("add", "replace", "delete"), "unknown_op"),
        (F.col("_untyped"), "missing_type"),
        ((F.col("op") == "add") & exists, "exists"),
        ((F.col("op") != "add") & ~exists, "unknown_room"),
        ((F.col("op") == "delete") & in_use, "not_free"),
    )
    return c.select("change_id", "room_number", "op", reason.isNull().alias("accepted"), reason.alias("reason"))


def rooms_after_changes(rooms: DataFrame, changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Rooms that exist at the end. The latest accepted addition or replacement gives a room all its attributes."""
    accepted = changes.join(outcomes.where("accepted").select("change_id"), "change_id", "left_semi")
    given = {c: F.coalesce(c, F.lit(NEW_ROOM_DEFAULTS[c]).cast(SCHEMAS["rooms"][c].dataType)) if c in NEW_ROOM_DEFAULTS else F.col(c) for c in ROOM_ATTRIBUTES}
    sets = F.when(F.col("op").isin("add", "replace"), F.col("change_id"))
    last = accepted.groupBy(F.col("room_number").alias("_r")).agg(
        F.max_by(F.struct(*[v.alias(c) for c, v in given.items()]), sets).alias("_given"),
        _last("op", F.col("op").isin("add", "delete")).alias("_life"),
    )
    j = rooms.join(last, F.col("room_number") == F.col("_r"), "full").where("_life IS NULL OR _life = 'add'")
    new = F.col("_life").isNotNull()
    columns = {c: F.when(F.col("_given").isNotNull(), F.col(f"_given.{c}")).otherwise(F.col(c)) for c in ROOM_ATTRIBUTES}
    columns |= {
        "room_number": F.coalesce("room_number", "_r"),
        "status": F.when(new, F.lit(ROOM_FREE)).otherwise(F.col("status")),
        "has_breakfast": F.when(~new, F.col("has_breakfast")),
    }
    return j.select(*[columns.get(c, F.col(c)).alias(c) for c in rooms.columns])


# --- staff ----------------------------------------------------------------------

def _staff_values(changes: DataFrame, as_of) -> DataFrame:
    """The values that each change asks for: hires are trimmed and get defaults, updates stay as given."""
    hire = F.col("op") == "hire"
    types = SCHEMAS["employees"]
    defaults = {"hire_date": F.lit(as_date(as_of).isoformat()), "status": F.lit(EMPLOYED), "salary": F.lit(0).cast(types["salary"].dataType)}
    columns = []
    for c in STAFF_ATTRIBUTES:
        cleaned = clean_text(c) if types[c].dataType.simpleString() == "string" else F.col(c)
        columns.append(F.when(hire, F.coalesce(cleaned, defaults[c]) if c in defaults else cleaned).otherwise(F.col(c)).alias(c))
    return changes.select("change_id", "op", "employee_id", *columns, "changed_at")


def staff_change_outcomes(changes: DataFrame, employees: DataFrame, as_of) -> DataFrame:
    """Outcome per staff change: ``change_id, employee_id, op, accepted, reason``; accepted hires carry their new id.

    A username that somebody held at the start can only be taken by them. Any
    other belongs to the first employee whose otherwise valid change asks for
    it. It stays theirs after they give it up or leave.
    """
    c = _with_removal(_staff_values(changes, as_of), "employee_id", employees, "employee_id")
    hire, update = F.col("op") == "hire", F.col("op") == "update"
    reason = first_failure(
        (~F.col("op").isin("hire", "update", "delete"), "unknown_op"),
        (hire & F.col("employee_name").isNull(), "missing_name"),
        (hire & F.col("gender").isNull(), "missing_gender"),
        *_not_there("employee"),
        (update & _nothing_set(STAFF_ATTRIBUTES), "empty"),
        ((hire | update) & ~F.col("gender").isin(*GENDERS), "invalid_gender"),
        ((hire | update) & ~F.col("status").isin(EMPLOYED, TERMINATED), "invalid_status"),
    )
    # Every hire is a person of their own, named by the change.
    person = F.when(hire, F.concat(F.lit("hire "), F.col("change_id").cast("string"))).otherwise(F.concat(F.lit("id "), F.col("employee_id")))
    judged = c.select("change_id", "employee_id", "op", "hire_date", F.when(hire | update, F.col("username")).alias("_name"), person.alias("_person"), reason.alias("reason")).checkpoint()
    claims = judged.where("reason IS NULL AND _name IS NOT NULL").groupBy(F.col("_name").alias("_n")).agg(F.min_by("_person", "change_id").alias("_first"))
    holders = employees.join(claims.select(F.col("_n").alias("username")), "username", "left_semi").groupBy(F.col("username").alias("_n")).agg(
        F.min("employee_id").alias("_low"), F.max("employee_id").alias("_high")
    )
    # A name that several people held at the start is nobody's to take.
    holder = F.when(F.col("_low") == F.col("_high"), F.concat(F.lit("id "), F.col("_low"))).when(F.col("_low").isNotNull(), F.lit(""))
    owners = claims.join(holders, "_n", "left").select("_n", F.coalesce(holder, "_first").alias("_owner"))
    judged = judged.join(owners, F.col("_name") == F.col("_n"), "left")
    taken = F.col("reason").isNull() & (F.col("_owner") != F.col("_person"))
    judged = judged.withColumn("reason", F.when(taken, F.lit("username_taken")).otherwise(F.col("reason")))
    hired = judged.where("reason IS NULL AND op = 'hire'").select("change_id", hire_year(F.col("hire_date"), as_of).alias("_year"))
    ids = assign_serial_ids(hired, employees, "employee_id", F.col("_year"), 4, [F.col("change_id").asc()], id_bucket(F.col("change_id")), "_new_id")
    out = judged.join(ids.select("change_id", "_new_id"), "change_id", "left")
    return out.select("change_id", F.coalesce("_new_id", "employee_id").alias("employee_id"), "op", F.col("reason").isNull().alias("accepted"), "reason")


def employees_after_changes(employees: DataFrame, changes: DataFrame, outcomes: DataFrame, as_of) -> DataFrame:
    """Staff who remain, with the latest value set for each attribute, and new staff.

    Someone whose status changes to terminated from another gets ``as_of`` as
    termination date unless they have one. That happened if any update
    terminated a person employed at the start, or one came after a return.
    """
    decided = outcomes.where("accepted").select("change_id", F.col("employee_id").alias("_e"))
    accepted = _staff_values(changes, as_of).join(decided, "change_id")
    ended, back = F.col("status") == TERMINATED, F.col("status") == EMPLOYED
    merged = accepted.where("op <> 'hire'").groupBy("_e").agg(
        *[_last(c).alias(f"_{c}") for c in STAFF_ATTRIBUTES],
        F.max("changed_at").alias("_updated_at"),
        F.max(F.when(ended, F.col("change_id"))).alias("_ended"),
        F.min(F.when(back, F.col("change_id"))).alias("_back"),
        F.max(F.col("op") == "delete").alias("_deleted"),
    )
    j = employees.join(merged, F.col("employee_id") == F.col("_e"), "left").where("NOT coalesce(_deleted, false)")
    left = F.col("_ended").isNotNull() & (F.coalesce(F.col("status") != TERMINATED, F.lit(False)) | F.coalesce(F.col("_back") < F.col("_ended"), F.lit(False)))
    new = {c: F.coalesce(f"_{c}", c) for c in STAFF_ATTRIBUTES}
    new["termination_date"] = F.coalesce("termination_date", F.when(left, F.lit(as_date(as_of).isoformat())))
    new["updated_at"] = F.coalesce("_updated_at", "updated_at")
    stayed = j.select(*[new.get(c, F.col(c)).alias(c) for c in employees.columns])
    own = {**{c: F.col(c) for c in STAFF_ATTRIBUTES}, "employee_id": F.col("_e"), "created_at": F.col("changed_at"), "updated_at": F.col("changed_at")}
    hired = accepted.where("op = 'hire'").select(*[own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in employees.schema])
    return stayed.unionByName(hired)


# --- guests ---------------------------------------------------------------------

def _guest_values(changes: DataFrame) -> DataFrame:
    return changes.select("change_id", "op", "customer_id", *[clean_text(c).alias(c) for c in GUEST_ATTRIBUTES])


def guest_change_outcomes(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Outcome per guest change: ``change_id, customer_id, op, accepted, reason``."""
    c = _with_removal(_guest_values(changes), "customer_id", customers, "id")
    reason = first_failure(
        (~F.col("op").isin("update", "delete"), "unknown_op"),
        *_not_there("guest"),
        ((F.col("op") == "update") & _nothing_set(GUEST_ATTRIBUTES), "empty"),
    )
    return c.select("change_id", "customer_id", "op", reason.isNull().alias("accepted"), reason.alias("reason"))


def customers_after_changes(customers: DataFrame, changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Guests who remain, numbered 1, 2, ... in the order of their old ids; ``old_id`` and the columns of ``customers``."""
    accepted = _guest_values(changes).join(outcomes.where("accepted").select("change_id"), "change_id", "left_semi")
    merged = accepted.groupBy(F.col("customer_id").alias("_g")).agg(
        *[_last(c).alias(f"_{c}") for c in GUEST_ATTRIBUTES], F.max(F.col("op") == "delete").alias("_deleted")
    )
    j = customers.join(merged, F.col("id") == F.col("_g"), "left").where("NOT coalesce(_deleted, false)")
    new = {c: F.coalesce(f"_{c}", c) for c in GUEST_ATTRIBUTES} | {"id": F.col("_id")}
    numbered = row_numbers(j.withColumnRenamed("id", "old_id"), [F.col("old_id").asc()], "_id")
    return numbered.select("old_id", *[new.get(c, F.col(c)).alias(c) for c in customers.columns])


def bookings_of_renumbered(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Bookings with the new ids of their guests; NULL where the guest was deleted or never existed."""
    return remap_customer_ids(bookings, customers.select("old_id", F.col("id").alias("new_id")))


def with_booking_counts(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``bookings``, how many carry the guest's id. Bookings are counted before they meet the guests."""
    held = bookings.groupBy(F.col("customer_id").alias("_c")).agg(F.count(F.lit(1)).alias("bookings"))
    joined = customers.join(held, F.col("id") == F.col("_c"), "left").drop("_c")
    return joined.withColumn("bookings", F.coalesce("bookings", F.lit(0)).cast("bigint"))
