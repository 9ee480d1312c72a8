"""Jobs about stays and guests over time: vacancies, clashes, sales, histories, refunds and merged guests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.operators import feeds, history, identity
from lodgeframe.operators import stays as ops
from lodgeframe.operators.changes import BOOKING_PATCH_COLUMNS
from lodgeframe.operators.reports import revenue_window
from lodgeframe.plans.common import AS_OF, NIGHTS_END, NIGHTS_START, render_sql, run_folder, sql_date, sql_utrim, write_parquet
from lodgeframe.sources.tables import Catalog
from lodgeframe.vocab import CHECKED_IN, COMPLETED

_STAYS = f"""
stays AS (SELECT *, {sql_date("check_in_date")} AS s_in, {sql_date("check_out_date")} AS s_out FROM bookings),
open_stays AS (SELECT * FROM stays WHERE order_status NOT IN ('已取消', '已完成') AND s_in < s_out
               AND room_number IN (SELECT room_number FROM rooms))
"""


def room_vacancies(spark: SparkSession, data_dir: str, start=NIGHTS_START, end=NIGHTS_END) -> DataFrame:
    """Unbroken free periods of every room between two dates, for selling longer stays."""
    c = Catalog(spark, data_dir)
    return ops.room_vacancies(c.rooms, c.bookings, start, end)


ROOM_VACANCIES_SQL = render_sql(
    f"""
WITH {_STAYS},
nights AS (SELECT CAST(unnest(generate_series($LO, $HI - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS n),
free AS (SELECT r.room_number, n FROM rooms r CROSS JOIN nights
         WHERE NOT EXISTS (SELECT 1 FROM open_stays s WHERE s.room_number = r.room_number AND s.s_in <= n AND n < s.s_out)),
runs AS (SELECT *, n - CAST(row_number() OVER (PARTITION BY room_number ORDER BY n) AS INTEGER) AS run FROM free)
SELECT room_number, min(n) AS free_from, max(n) + 1 AS free_to, CAST(count(*) AS INTEGER) AS nights, any_value(room_type) AS room_type,
       coalesce(any_value(status) = '空闲', false) AS bookable
FROM runs JOIN rooms USING (room_number) GROUP BY room_number, run
""",
    LO=NIGHTS_START,
    HI=NIGHTS_END,
)


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of open bookings that claim the same room for overlapping nights."""
    c = Catalog(spark, data_dir)
    return ops.double_bookings(c.bookings, c.rooms)


DOUBLE_BOOKINGS_SQL = f"""
WITH {_STAYS}
SELECT a.order_id, b.order_id AS other_order_id, a.room_number, greatest(a.s_in, b.s_in) AS overlap_from, least(a.s_out, b.s_out) AS overlap_to,
       CAST(least(a.s_out, b.s_out) - greatest(a.s_in, b.s_in) AS INTEGER) AS nights
FROM open_stays a JOIN open_stays b ON a.room_number = b.room_number AND a.order_id < b.order_id AND a.s_in < b.s_out AND b.s_in < a.s_out
"""


def room_performance(spark: SparkSession, data_dir: str, order_states: Sequence[str] = (CHECKED_IN, COMPLETED)) -> DataFrame:
    """Nights sold, revenue per sold and per available night for each month and room type."""
    c = Catalog(spark, data_dir)
    return ops.room_performance(c.bookings, c.rooms, order_states)


ROOM_PERFORMANCE_SQL = f"""
WITH {_STAYS},
parts AS (SELECT date_trunc('month', n)::DATE AS month, room_type, count(*) AS nights, sum(total_amount)::DOUBLE / (s_out - s_in) AS share
         FROM (SELECT *, unnest(generate_series(s_in, s_out - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS n FROM stays
               WHERE order_status IN ('已入住', '已完成') AND s_in < s_out) JOIN rooms USING (room_number)
         GROUP BY month, room_type, s_out - s_in),
sold AS (SELECT month, room_type, sum(nights)::BIGINT AS room_nights, sum(share) AS revenue FROM parts GROUP BY ALL),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM sold), (SELECT max(month) FROM sold), INTERVAL 1 MONTH))::DATE AS month),
types AS (SELECT room_type, count(*) AS n FROM rooms GROUP BY room_type),
f AS (SELECT months.month, types.room_type, coalesce(room_nights, 0) AS room_nights, n * day(last_day(months.month)) AS available_nights, coalesce(revenue, 0) AS revenue
      FROM months CROSS JOIN types LEFT JOIN sold ON sold.month = months.month AND sold.room_type = types.room_type)
SELECT *, CASE WHEN room_nights > 0 THEN revenue / room_nights END AS adr, revenue / available_nights AS revpar FROM f
"""


def correct_room_status(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Set every room's status to what bookings say about the night of ``as_of``; rooms out of service keep theirs."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "correct_room_status", out_dir)
    statuses = write_parquet(ops.right_room_statuses(c.rooms, c.bookings, as_of), f"{folder}/statuses", changed="count_if(changed)")
    write_parquet(ops.rooms_with_statuses(c.rooms, statuses), f"{folder}/rooms")
    return statuses


CORRECT_ROOM_STATUS_SQL = render_sql(
    f"""
WITH {_STAYS},
held AS (SELECT room_number, count(*) AS n, bool_or(order_status = '已入住') AS inside FROM stays
         WHERE order_status IN ('已入住', '预定中') AND s_in <= $AS_OF AND s_out > $AS_OF GROUP BY room_number),
s AS (SELECT r.room_number, r.status AS old_status, coalesce(n, 0) AS bookings,
             CASE WHEN r.status IS NOT NULL AND {sql_utrim("r.status")} NOT IN ('空闲', '已预订', '已入住') THEN r.status
                  WHEN inside THEN '已入住' WHEN n > 0 THEN '已预订' ELSE '空闲' END AS status
      FROM rooms r LEFT JOIN held USING (room_number))
SELECT room_number, old_status, status, status IS DISTINCT FROM old_status AS changed, bookings FROM s
""",
    AS_OF=AS_OF,
)


def refunds_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings for which more was paid than is owed, with the part that was charged twice."""
    c = Catalog(spark, data_dir)
    return ops.refunds_due(c.bookings, c.payments, c.customers)


REFUNDS_DUE_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY order_id, payment_amount, paid_at ORDER BY payment_id) > 1 AS again
           FROM payments WHERE payment_amount > 0),
s AS (SELECT order_id, sum(payment_amount) AS paid, coalesce(sum(payment_amount) FILTER (WHERE again), 0) AS twice FROM p GROUP BY order_id),
b AS (SELECT b.*, (coalesce(paid_amount, 0) + coalesce(paid, 0))::DECIMAL(20,2) AS received, coalesce(twice, 0)::DECIMAL(20,2) AS double_charged,
             (CASE WHEN order_status = '已取消' THEN 0 ELSE total_amount END)::DECIMAL(10,2) AS owed
      FROM bookings b LEFT JOIN s USING (order_id) WHERE payment_status IS DISTINCT FROM '已退款')
SELECT order_id, customer_id, name, phone, received, owed, (received - owed)::DECIMAL(20,2) AS refund, double_charged
FROM b LEFT JOIN customers c ON c.id = b.customer_id WHERE received > owed
"""


def forecast_room_demand(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rooms that will be asked for on each of the next 30 nights; ``as_of`` defaults to 60 days before the latest booking was made."""
    bookings = Catalog(spark, data_dir).bookings
    if as_of is None:
        latest = bookings.agg(F.to_date(F.max("created_at")).alias("day")).first()["day"]
        as_of = (latest or AS_OF) - timedelta(days=60)
    return ops.forecast_room_demand(bookings, as_of)


def merge_duplicate_guests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the records of one person, linked by phones or ID cards, into one and move their bookings to it."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "merge_duplicate_guests", out_dir)
    groups = write_parquet(identity.duplicate_groups(c.customers), f"{folder}/groups")
    dropped = groups.where("id <> group_id").select("id")
    write_parquet(c.customers.join(dropped, "id", "left_anti").select(*c.customers.columns), f"{folder}/customers")
    bookings = write_parquet(identity.bookings_of_kept(c.bookings, groups), f"{folder}/bookings")
    return feeds.with_booking_counts(identity.merged_guests(c.customers, groups), bookings)


def booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every booking with the period in which it held."""
    c = Catalog(spark, data_dir)
    return history.booking_versions(c.bookings, c.booking_changes)


_FILLED = ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in BOOKING_PATCH_COLUMNS)
BOOKING_HISTORY_SQL = f"""
WITH e AS (SELECT order_id, NULL::TIMESTAMP AS made_at, -1 AS change_id, 'first' AS op, {", ".join(BOOKING_PATCH_COLUMNS)} FROM bookings
           UNION ALL
           SELECT order_id, changed_at, change_id, op, {", ".join(BOOKING_PATCH_COLUMNS)} FROM booking_changes
           WHERE order_id IN (SELECT order_id FROM bookings) AND (op = 'delete' OR op = 'update'
             AND coalesce(payment_status IN ('未支付', '部分支付', '已支付', '已退款'), true)
             AND coalesce(order_status IN ('预定中', '已入住', '已完成', '已取消', '异常'), true)
             AND coalesce({", ".join(f"{c}::VARCHAR" for c in BOOKING_PATCH_COLUMNS)}) IS NOT NULL)),
d AS (SELECT *, coalesce(sum((op = 'delete')::INT) OVER (PARTITION BY order_id ORDER BY made_at NULLS FIRST, change_id
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ended FROM e),
v AS (SELECT order_id, op, made_at AS valid_from, lead(made_at) OVER w2 AS valid_to, {_FILLED}
      FROM d WHERE ended = 0
      WINDOW w AS (PARTITION BY order_id ORDER BY made_at NULLS FIRST, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY order_id ORDER BY made_at NULLS FIRST, change_id))
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version, valid_from, valid_to,
       {", ".join(BOOKING_PATCH_COLUMNS)}
FROM v WHERE op <> 'delete' AND (valid_from IS NULL OR valid_to IS NULL OR valid_from <> valid_to)
"""


def guest_stay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, nights and the last stay of every guest, from completed bookings."""
    c = Catalog(spark, data_dir)
    return history.guest_stay_history(c.bookings, c.customers)


GUEST_STAY_HISTORY_SQL = f"""
WITH v AS (SELECT customer_id, {sql_date("check_in_date")} AS s_in, {sql_date("check_out_date")} AS s_out FROM bookings WHERE order_status = '已完成')
SELECT customer_id, any_value(name) AS name, count(*) AS visits,
       CAST(sum(CASE WHEN s_out > s_in THEN s_out - s_in ELSE 1 END) AS BIGINT) AS nights, max(s_out) AS last_stay
FROM v JOIN customers c ON c.id = v.customer_id GROUP BY customer_id
"""


def guest_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new guests who came back in each later month."""
    return history.guest_retention(Catalog(spark, data_dir).bookings)


GUEST_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT customer_id, date_trunc('month', {sql_date("check_in_date")})::DATE AS m FROM bookings
           WHERE order_status = '已完成' AND {sql_date("check_in_date")} IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM v GROUP BY customer_id),
n AS (SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_later, count(*) AS guests FROM v JOIN c USING (customer_id) GROUP BY ALL)
SELECT cohort, months_later, guests, cohort_guests, guests / cohort_guests AS share
FROM n JOIN (SELECT cohort, count(*) AS cohort_guests FROM c GROUP BY cohort) USING (cohort)
"""


def revenue_by_employee(spark: SparkSession, data_dir: str, as_of=AS_OF, start=None, end=None, shared_id: str = "2019001") -> DataFrame:
    """Booked value and bookings per employee over a creation-date range; ``shared_id`` names the account that the desk shares."""
    c = Catalog(spark, data_dir)
    return history.revenue_by_employee(c.bookings, c.employees, *revenue_window(as_of, start, end), shared_id)


REVENUE_BY_EMPLOYEE_SQL = render_sql(
    """
SELECT b.employee_id, any_value(e.employee_name) AS employee_name, b.employee_id = '2019001' AS shared_account,
       sum(total_amount)::DECIMAL(20,2) AS revenue, count(*) AS order_count
FROM bookings b LEFT JOIN employees e USING (employee_id)
WHERE CAST(b.created_at AS DATE) BETWEEN $AS_OF - 30 AND $AS_OF AND b.employee_id IS NOT NULL GROUP BY b.employee_id
""",
    AS_OF=AS_OF,
)
