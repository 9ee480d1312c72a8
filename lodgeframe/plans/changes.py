"""Batch table-change jobs over the operations feeds.

Each job computes one outcome row per request, writes the outcomes and the
new table snapshots under a fresh run folder (never over its inputs) and
returns the rows the query reports, read back from storage. New snapshots are
derived from the written outcomes, so the validation work runs once and the
lineage of the snapshots starts at storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.operators import changes as ops
from lodgeframe.operators import identifiers, roomstate
from lodgeframe.plans.common import AS_OF, NOW, run_folder, write_outcomes, write_parquet
from lodgeframe.sources.tables import Catalog


def admit_bookings(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Admit the booking request batch, append accepted bookings and mark their rooms booked."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "admit_bookings", out_dir)
    requests, bookings, rooms = c.booking_requests, c.bookings, c.rooms
    outcomes = write_outcomes(ops.admit_bookings(requests, bookings, rooms, as_of), folder)
    new = ops.admitted_bookings(outcomes, requests)
    write_parquet(bookings.unionByName(new), f"{folder}/bookings")
    write_parquet(ops.rooms_marked_booked(rooms, outcomes, requests), f"{folder}/rooms")
    return outcomes


def assign_booking_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order id for every booking request: submission day + serial after that day's highest."""
    c = Catalog(spark, data_dir)
    return identifiers.booking_ids(c.booking_requests.select("request_id", "submitted_at"), c.bookings).select(
        "request_id", "order_id"
    )


ASSIGN_BOOKING_IDS_SQL = """
WITH r AS (SELECT request_id, strftime(submitted_at, '%y%m%d') AS prefix FROM booking_requests),
h AS (SELECT substr(order_id, 1, 6) AS prefix,
             max(CASE WHEN regexp_full_match(substr(order_id, 7), '[0-9]+') THEN CAST(substr(order_id, 7) AS HUGEINT) ELSE 0 END) AS hi
      FROM bookings WHERE length(order_id) >= 6 GROUP BY 1),
n AS (SELECT r.request_id, r.prefix, coalesce(h.hi, 0) + row_number() OVER (PARTITION BY r.prefix ORDER BY r.request_id) AS s
      FROM r LEFT JOIN h USING (prefix))
SELECT request_id, prefix || CASE WHEN length(CAST(s AS VARCHAR)) < 3 THEN lpad(CAST(s AS VARCHAR), 3, '0') ELSE CAST(s AS VARCHAR) END AS order_id
FROM n
"""


def compact_customer_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Renumber guests 1..N in id order, write guests and remapped bookings, and return the id map."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "compact_customer_ids", out_dir)
    id_map = write_parquet(identifiers.compact_customer_ids(c.customers), f"{folder}/id_map")
    m = id_map.select(F.col("old_id").alias("_old"), "new_id")
    renumbered = c.customers.join(m, F.col("id") == F.col("_old"), "inner").select(
        F.col("new_id").alias("id"), "name", "phone", "id_card", "created_at"
    )
    write_parquet(renumbered, f"{folder}/customers")
    write_parquet(identifiers.remap_customer_ids(c.bookings, id_map), f"{folder}/bookings")
    return id_map


COMPACT_CUSTOMER_IDS_SQL = """
SELECT id AS old_id, row_number() OVER (ORDER BY id)::BIGINT AS new_id, (count(*) OVER () + 1)::BIGINT AS next_id FROM customers
"""


def apply_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the payment batch in arrival order and write bookings with their final paid totals."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "apply_payments", out_dir)
    outcomes = write_outcomes(ops.apply_payments(c.payments, c.bookings), folder)
    write_parquet(ops.bookings_after_payments(c.bookings, outcomes), f"{folder}/bookings")
    return outcomes


APPLY_PAYMENTS_SQL = """
WITH p AS (SELECT p.payment_id, p.order_id, p.payment_amount, b.order_id IS NOT NULL AS known,
                  coalesce(b.paid_amount, 0) AS start, b.total_amount
           FROM payments p LEFT JOIN bookings b ON b.order_id = p.order_id),
q AS (SELECT *, CASE WHEN payment_amount IS NULL OR payment_amount <= 0 THEN 'invalid_amount'
                     WHEN NOT known THEN 'unknown_order' END AS reason FROM p),
a AS (SELECT payment_id, (start + sum(payment_amount) OVER (PARTITION BY order_id ORDER BY payment_id
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(20,2) AS paid_after,
             total_amount
      FROM q WHERE reason IS NULL)
SELECT q.payment_id, q.order_id, q.reason IS NULL AS accepted, q.reason, a.paid_after,
       CASE WHEN a.paid_after IS NULL THEN NULL WHEN a.paid_after <= 0 THEN '未支付' WHEN a.paid_after >= a.total_amount THEN '已支付'
            ELSE '部分支付' END AS status_after
FROM q LEFT JOIN a USING (payment_id)
"""


def replay_room_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the room action feed once per distinct action and write rooms with their final status."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "replay_room_actions", out_dir)
    distinct = c.room_actions.distinct()
    outcomes = write_outcomes(roomstate.replay(distinct, c.rooms), folder)
    final = roomstate.final_statuses(c.rooms, outcomes).drop("actions_applied")
    write_parquet(final, f"{folder}/rooms")
    return outcomes


def register_guests(spark: SparkSession, data_dir: str, now=NOW, out_dir: str | None = None) -> DataFrame:
    """Register the guest signup batch and append accepted guests to customers."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "register_guests", out_dir)
    outcomes = write_outcomes(ops.register_guests(c.guest_signups, c.customers), folder)
    write_parquet(ops.customers_with_registered(c.customers, outcomes, now), f"{folder}/customers")
    return outcomes


_PATCH_COLS = ", ".join(ops.BOOKING_PATCH_COLUMNS)


def patch_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the update patches of the change feed and return the touched bookings with their new values."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "patch_bookings", out_dir)
    patches = c.booking_changes.where(F.col("op") == "update")
    outcomes = write_outcomes(ops.patch_outcomes(patches, c.bookings), folder)
    accepted = patches.join(outcomes.where("accepted").select("change_id"), "change_id", "left_semi")
    merged = ops.merged_patches(accepted)
    snapshot = write_parquet(ops.patched_bookings(c.bookings, merged), f"{folder}/bookings")
    touched = snapshot.join(merged.select(F.col("_o").alias("order_id")), "order_id", "left_semi")
    return touched.select("order_id", *ops.BOOKING_PATCH_COLUMNS, "updated_at")


_VALID_ENUMS = (
    "(order_status IS NULL OR order_status IN ('预定中', '已入住', '已完成', '已取消', '异常')) AND "
    "(payment_status IS NULL OR payment_status IN ('未支付', '已支付', '已退款', '部分支付'))"
)
_NOT_EMPTY = "NOT (" + " AND ".join(f"{c} IS NULL" for c in ops.BOOKING_PATCH_COLUMNS) + ")"

PATCH_BOOKINGS_SQL = f"""
WITH a AS (SELECT ch.* FROM booking_changes ch
           WHERE ch.op = 'update' AND ch.order_id IN (SELECT order_id FROM bookings) AND {_NOT_EMPTY} AND {_VALID_ENUMS}),
m AS (SELECT order_id, {", ".join(f"arg_max({c}, change_id) FILTER (WHERE {c} IS NOT NULL) AS n_{c}" for c in ops.BOOKING_PATCH_COLUMNS)},
             arg_max(changed_at, change_id) AS n_updated_at
      FROM a GROUP BY order_id)
SELECT b.order_id, {", ".join(f"coalesce(m.n_{c}, b.{c}) AS {c}" for c in ops.BOOKING_PATCH_COLUMNS)}, m.n_updated_at AS updated_at
FROM bookings b JOIN m USING (order_id)
"""


def apply_booking_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the booking change feed (updates and deletes in change_id order) into a new bookings snapshot."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "apply_booking_changes", out_dir)
    outcomes = write_outcomes(ops.change_outcomes(c.booking_changes, c.bookings), folder)
    return write_parquet(ops.bookings_after_changes(c.bookings, c.booking_changes, outcomes), f"{folder}/bookings")


APPLY_BOOKING_CHANGES_SQL = f"""
WITH d AS (SELECT order_id, min(change_id) AS del FROM booking_changes
           WHERE op = 'delete' AND order_id IN (SELECT order_id FROM bookings) GROUP BY order_id),
a AS (SELECT ch.* FROM booking_changes ch LEFT JOIN d USING (order_id)
      WHERE ch.op = 'update' AND ch.order_id IN (SELECT order_id FROM bookings) AND (d.del IS NULL OR ch.change_id < d.del)
        AND {_NOT_EMPTY} AND {_VALID_ENUMS}),
m AS (SELECT order_id, {", ".join(f"arg_max({c}, change_id) FILTER (WHERE {c} IS NOT NULL) AS n_{c}" for c in ops.BOOKING_PATCH_COLUMNS)},
             arg_max(changed_at, change_id) AS n_updated_at
      FROM a GROUP BY order_id)
SELECT b.order_id, b.customer_id, {", ".join(f"coalesce(m.n_{c}, b.{c}) AS {c}" for c in ops.BOOKING_PATCH_COLUMNS)},
       b.created_at, coalesce(m.n_updated_at, b.updated_at) AS updated_at
FROM bookings b LEFT JOIN m USING (order_id)
WHERE b.order_id NOT IN (SELECT order_id FROM d)
"""


def delete_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the delete requests of the change feed; rooms are not freed."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "delete_bookings", out_dir)
    requests = c.booking_changes.where(F.col("op") == "delete").select("change_id", "order_id")
    outcomes = write_outcomes(ops.delete_outcomes(requests, c.bookings), folder)
    deleted = outcomes.where("accepted").select("order_id")
    write_parquet(c.bookings.join(deleted, "order_id", "left_anti"), f"{folder}/bookings")
    return outcomes


DELETE_BOOKINGS_SQL = """
WITH r AS (SELECT change_id, order_id, order_id IN (SELECT order_id FROM bookings) AS known
           FROM booking_changes WHERE op = 'delete')
SELECT change_id, order_id, known AND change_id = min(change_id) FILTER (WHERE known) OVER (PARTITION BY order_id) AS accepted FROM r
"""


def _admit_sql() -> str:
    from lodgeframe.plans.common import render_sql, sql_date

    return render_sql(
        f"""
WITH r AS (SELECT q.*, {sql_date("q.check_in_date")} AS pi, {sql_date("q.check_out_date")} AS po,
                  rm.room_number IS NOT NULL AS known, rm.status AS rstatus, rm.price AS rprice
           FROM booking_requests q LEFT JOIN rooms rm ON rm.room_number = q.room_number),
s AS (SELECT room_number, {sql_date("check_in_date")} AS si, {sql_date("check_out_date")} AS so FROM bookings
      WHERE order_status NOT IN ('已取消', '已完成')),
cl AS (SELECT DISTINCT r.request_id FROM r JOIN s ON s.room_number = r.room_number AND s.so > r.pi AND s.si < r.po),
x AS (SELECT r.*, CASE
        WHEN customer_id IS NULL OR room_number IS NULL OR check_in_date IS NULL OR check_out_date IS NULL THEN 'missing_field'
        WHEN pi IS NULL OR po IS NULL THEN 'invalid_date'
        WHEN NOT known THEN 'no_room'
        WHEN coalesce(rstatus <> '空闲', true) THEN 'not_free'
        WHEN request_id IN (SELECT request_id FROM cl) THEN 'conflict'
        WHEN NOT ({_VALID_ENUMS}) THEN 'invalid_status' END AS reason0
      FROM r),
y AS (SELECT x.*, CASE WHEN reason0 IS NULL AND request_id <> min(request_id) FILTER (WHERE reason0 IS NULL)
                                OVER (PARTITION BY room_number) THEN 'not_free' ELSE reason0 END AS reason
      FROM x),
h AS (SELECT coalesce(max(CASE WHEN regexp_full_match(substr(order_id, 7), '[0-9]+') THEN CAST(substr(order_id, 7) AS HUGEINT)
                               ELSE 0 END), 0) AS hi
      FROM bookings WHERE substr(order_id, 1, 6) = strftime($AS_OF, '%y%m%d')),
n AS (SELECT request_id, (SELECT hi FROM h) + row_number() OVER (ORDER BY request_id) AS s FROM y WHERE reason IS NULL)
SELECT y.request_id, y.reason IS NULL AS accepted, y.reason,
       strftime($AS_OF, '%y%m%d') || CASE WHEN length(CAST(n.s AS VARCHAR)) < 3 THEN lpad(CAST(n.s AS VARCHAR), 3, '0')
                                           ELSE CAST(n.s AS VARCHAR) END AS order_id,
       CASE WHEN y.reason IS NULL THEN CAST(greatest(date_diff('day', pi, po), 1) AS INTEGER) END AS days,
       CASE WHEN y.reason IS NULL THEN CAST(CASE WHEN coalesce(total_amount <= 0, true) AND coalesce(rprice > 0, false)
                                                 THEN rprice * greatest(date_diff('day', pi, po), 1)
                                                 ELSE coalesce(total_amount, 0) END AS DECIMAL(10,2)) END AS total_amount
FROM y LEFT JOIN n USING (request_id)
""",
        AS_OF=AS_OF,
    )


ADMIT_BOOKINGS_SQL = _admit_sql()
