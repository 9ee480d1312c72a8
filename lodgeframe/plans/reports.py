"""Report jobs: staff, guests, bookings, rooms, occupancy and revenue.

Each job reads the feeds it needs and returns one DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
feeds; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeframe.operators import reports as ops
from lodgeframe.plans.common import (
    AS_OF,
    NIGHTS_END,
    NIGHTS_START,
    render_sql,
    sql_avg_cents,
    sql_cents_ratio,
    sql_date,
    sql_percent,
    sql_timestamp,
)
from lodgeframe.sources.tables import Catalog
from lodgeframe.vocab import ACTIVE_STATES


def headcount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, employed and terminated staff and the employed share in percent."""
    return ops.headcount_summary(Catalog(spark, data_dir).employees)


HEADCOUNT_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE status = '在职')::BIGINT AS active,
       count(*) FILTER (WHERE status = '离职')::BIGINT AS terminated,
       {sql_percent("count(*) FILTER (WHERE status = '在职')", "count(*)")} AS active_rate
FROM employees
"""


def headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employed staff per department, departments without staff shown as 0."""
    cat = Catalog(spark, data_dir)
    return ops.headcount_by_department(cat.departments, cat.employees)


HEADCOUNT_BY_DEPARTMENT_SQL = """
WITH c AS (
  SELECT d.department_id, d.department_name,
         (SELECT count(*) FROM employees e WHERE e.department_id = d.department_id AND e.status = '在职')::BIGINT AS count
  FROM departments d)
SELECT CAST(row_number() OVER (ORDER BY count DESC, department_id) AS INTEGER) AS position,
       department_id, department_name, count
FROM c
"""


def booking_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per order status over all time, with the overall total on every row."""
    return ops.booking_status_counts(Catalog(spark, data_dir).bookings)


BOOKING_STATUS_COUNTS_SQL = """
SELECT order_status, count(*)::BIGINT AS count, (SELECT count(*) FROM bookings)::BIGINT AS total
FROM bookings GROUP BY order_status
"""


def payment_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per payment status over all time."""
    return ops.payment_status_counts(Catalog(spark, data_dir).bookings)


PAYMENT_STATUS_COUNTS_SQL = """
SELECT payment_status, count(*)::BIGINT AS count FROM bookings GROUP BY payment_status
"""


def today_booking_stats(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Counts, booked and paid value and payment rate of the bookings created on ``as_of``."""
    return ops.today_booking_stats(Catalog(spark, data_dir).bookings, as_of)


_DAY_SELECT = """
       count(*)::BIGINT AS {p}total,
       count(*) FILTER (WHERE order_status = '预定中')::BIGINT AS {p}reserved,
       count(*) FILTER (WHERE order_status = '已入住')::BIGINT AS {p}checked_in,
       count(*) FILTER (WHERE order_status = '已完成')::BIGINT AS {p}completed,
       coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS {p}total_amount,
       coalesce(sum(coalesce(paid_amount, 0)), 0)::DECIMAL(20,2) AS {p}paid_amount"""

TODAY_BOOKING_STATS_SQL = render_sql(
    f"""
SELECT *, {sql_percent("round(today_paid_amount * 100)", "round(today_total_amount * 100)")} AS payment_rate
FROM (SELECT {_DAY_SELECT.format(p="today_")}
      FROM bookings WHERE CAST(created_at AS DATE) = $AS_OF)
""",
    AS_OF=AS_OF,
)


def day_revenue(spark: SparkSession, data_dir: str, stat_date=AS_OF) -> DataFrame:
    """Bookings, status counts, booked and paid value for bookings created on ``stat_date``."""
    return ops.day_revenue(Catalog(spark, data_dir).bookings, stat_date)


DAY_REVENUE_SQL = render_sql(
    f"""
SELECT {_DAY_SELECT.format(p="").replace(" AS total,", " AS total_orders,")}
FROM bookings WHERE CAST(created_at AS DATE) = $AS_OF
""",
    AS_OF=AS_OF,
)


def booking_trend(spark: SparkSession, data_dir: str, as_of=AS_OF, days_back: int = 7) -> DataFrame:
    """Bookings and booked value per creation day from ``days_back`` days before ``as_of`` on."""
    return ops.booking_trend(Catalog(spark, data_dir).bookings, as_of, days_back)


BOOKING_TREND_SQL = render_sql(
    """
SELECT CAST(created_at AS DATE) AS date, count(*)::BIGINT AS count, sum(total_amount)::DECIMAL(20,2) AS total_amount
FROM bookings WHERE CAST(created_at AS DATE) >= $AS_OF - INTERVAL 7 DAY GROUP BY 1
""",
    AS_OF=AS_OF,
)


def week_trend(spark: SparkSession, data_dir: str, as_of=AS_OF, days_back: int = 6) -> DataFrame:
    """Dashboard trend: bookings and booked value per creation day from six days before ``as_of`` on."""
    return ops.week_trend(Catalog(spark, data_dir).bookings, as_of, days_back)


WEEK_TREND_SQL = render_sql(
    """
SELECT CAST(created_at AS DATE) AS date, count(*)::BIGINT AS orders, sum(total_amount)::DECIMAL(20,2) AS revenue
FROM bookings WHERE CAST(created_at AS DATE) >= $AS_OF - INTERVAL 6 DAY GROUP BY 1
""",
    AS_OF=AS_OF,
)


def customer_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """All guests and guests created on ``as_of``."""
    return ops.customer_summary(Catalog(spark, data_dir).customers, as_of)


CUSTOMER_SUMMARY_SQL = render_sql(
    f"""
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE CAST({sql_timestamp("created_at")} AS DATE) = $AS_OF)::BIGINT AS today_new
FROM customers
""",
    AS_OF=AS_OF,
)


def customer_trend(spark: SparkSession, data_dir: str, as_of=AS_OF, days_back: int = 7) -> DataFrame:
    """New guests per creation day from ``days_back`` days before ``as_of`` on."""
    return ops.customer_trend(Catalog(spark, data_dir).customers, as_of, days_back)


CUSTOMER_TREND_SQL = render_sql(
    f"""
SELECT date, count(*)::BIGINT AS count
FROM (SELECT CAST({sql_timestamp("created_at")} AS DATE) AS date FROM customers)
WHERE date >= $AS_OF - INTERVAL 7 DAY GROUP BY date
""",
    AS_OF=AS_OF,
)


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` guests with the highest all-time booked value."""
    cat = Catalog(spark, data_dir)
    return ops.top_customers(cat.bookings, cat.customers, k)


TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, id) AS INTEGER) AS rank, id, name, total_spent, order_count
FROM (SELECT c.id, c.name, sum(b.total_amount)::DECIMAL(20,2) AS total_spent, count(*)::BIGINT AS order_count
      FROM bookings b JOIN customers c ON c.id = b.customer_id GROUP BY c.id, c.name)
ORDER BY total_spent DESC, id LIMIT 10
"""


def room_status_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms and average price per stored room status."""
    return ops.room_status_stats(Catalog(spark, data_dir).rooms)


ROOM_STATUS_STATS_SQL = f"""
SELECT status, count(*)::BIGINT AS count, {sql_avg_cents("price")} AS avg_price FROM rooms GROUP BY status
"""


def room_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms, average price and area per room type, most common first."""
    return ops.room_type_stats(Catalog(spark, data_dir).rooms)


ROOM_TYPE_STATS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, room_type) AS INTEGER) AS position, *
FROM (SELECT room_type, count(*)::BIGINT AS count, {sql_avg_cents("price")} AS avg_price,
             {sql_avg_cents("area")} AS avg_area
      FROM rooms GROUP BY room_type)
"""


def room_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms per price band."""
    return ops.room_price_bands(Catalog(spark, data_dir).rooms)


ROOM_PRICE_BANDS_SQL = """
SELECT CASE WHEN price < 200 THEN '经济型 (<200)' WHEN price <= 400 THEN '舒适型 (200-400)'
            WHEN price > 400 THEN '豪华型 (>400)' END AS price_range, count(*)::BIGINT AS count
FROM rooms GROUP BY 1
"""


def average_room_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average room price weighted by room type, as the dashboard shows it."""
    return ops.average_room_price(Catalog(spark, data_dir).rooms)


AVERAGE_ROOM_PRICE_SQL = f"""
WITH t AS (SELECT room_type, count(*) AS n, {sql_avg_cents("price")} AS avg_price FROM rooms GROUP BY room_type)
SELECT {sql_cents_ratio("sum(round(coalesce(avg_price, 0) * 100) * n)", "coalesce(sum(n), 0)")} AS avg_room_price FROM t
"""


_ACTIVE = "('预定中', '已入住')"


def occupancy(spark: SparkSession, data_dir: str, stat_date=AS_OF, active=ACTIVE_STATES) -> DataFrame:
    """Rooms occupied on ``stat_date`` and the occupancy rate."""
    cat = Catalog(spark, data_dir)
    return ops.occupancy(cat.bookings, cat.rooms, stat_date, active)


OCCUPANCY_SQL = render_sql(
    f"""
WITH o AS (SELECT count(DISTINCT room_number) AS occupied FROM bookings
           WHERE order_status IN {_ACTIVE} AND {sql_date("check_in_date")} <= $AS_OF
             AND $AS_OF < {sql_date("check_out_date")}),
     r AS (SELECT count(*) AS total FROM rooms)
SELECT occupied::BIGINT AS occupied, total::BIGINT AS total, {sql_percent("occupied", "total")} AS occupancy_rate FROM o, r
""",
    AS_OF=AS_OF,
)


def arrivals(spark: SparkSession, data_dir: str, stat_date=AS_OF, active=ACTIVE_STATES) -> DataFrame:
    """Distinct rooms with an active booking checking in on ``stat_date``."""
    return ops.arrivals(Catalog(spark, data_dir).bookings, stat_date, active)


ARRIVALS_SQL = render_sql(
    f"""
SELECT count(DISTINCT room_number)::BIGINT AS arriving_rooms FROM bookings
WHERE order_status IN {_ACTIVE} AND {sql_date("check_in_date")} = $AS_OF
""",
    AS_OF=AS_OF,
)


def occupancy_by_night(
    spark: SparkSession, data_dir: str, start=NIGHTS_START, end=NIGHTS_END, active=ACTIVE_STATES
) -> DataFrame:
    """Exact occupied rooms and occupancy rate for every night from ``start`` to ``end``."""
    cat = Catalog(spark, data_dir)
    return ops.occupancy_by_night(cat.bookings, cat.rooms, start, end, active)


OCCUPANCY_BY_NIGHT_SQL = render_sql(
    f"""
WITH nights AS (SELECT CAST(unnest(generate_series($START, $END, INTERVAL 1 DAY)) AS DATE) AS night),
     s AS (SELECT room_number, {sql_date("check_in_date")} AS ci, {sql_date("check_out_date")} AS co
           FROM bookings WHERE order_status IN {_ACTIVE}),
     o AS (SELECT n.night, count(DISTINCT s.room_number) AS occupied
           FROM nights n JOIN s ON s.ci <= n.night AND n.night < s.co GROUP BY n.night),
     r AS (SELECT count(*) AS total_rooms FROM rooms)
SELECT n.night, coalesce(o.occupied, 0)::BIGINT AS occupied, r.total_rooms::BIGINT AS total_rooms,
       {sql_percent("coalesce(o.occupied, 0)", "r.total_rooms")} AS occupancy_rate
FROM nights n LEFT JOIN o USING (night), r
""",
    START=NIGHTS_START,
    END=NIGHTS_END,
)


def stay_flags(spark: SparkSession, data_dir: str, stat_date=AS_OF, active=ACTIVE_STATES) -> DataFrame:
    """Each active booking flagged 1 when its stay covers ``stat_date``."""
    return ops.stay_flags(Catalog(spark, data_dir).bookings, stat_date, active)


STAY_FLAGS_SQL = render_sql(
    f"""
SELECT order_id, room_number, ci AS check_in, co AS check_out, order_status,
       CAST(coalesce(ci <= $AS_OF AND $AS_OF < co, false) AS INTEGER) AS is_occupied
FROM (SELECT *, {sql_date("check_in_date")} AS ci, {sql_date("check_out_date")} AS co FROM bookings)
WHERE order_status IN {_ACTIVE}
""",
    AS_OF=AS_OF,
)


def stays_touching(spark: SparkSession, data_dir: str, stat_date=AS_OF, active=ACTIVE_STATES) -> DataFrame:
    """Active bookings whose stay touches ``stat_date``, departure day included."""
    return ops.stays_touching(Catalog(spark, data_dir).bookings, stat_date, active)


STAYS_TOUCHING_SQL = render_sql(
    f"""
SELECT order_id, room_number, ci AS check_in, co AS check_out, order_status
FROM (SELECT *, {sql_date("check_in_date")} AS ci, {sql_date("check_out_date")} AS co FROM bookings)
WHERE order_status IN {_ACTIVE} AND ci <= $AS_OF AND $AS_OF <= co
""",
    AS_OF=AS_OF,
)


def revenue_totals(spark: SparkSession, data_dir: str, as_of=AS_OF, start=None, end=None) -> DataFrame:
    """Booked revenue, paid, bookings, unpaid and average booking value over a creation-date range."""
    lo, hi = ops.revenue_window(as_of, start, end)
    return ops.revenue_totals(Catalog(spark, data_dir).bookings, lo, hi)


_IN_RANGE = "CAST(created_at AS DATE) BETWEEN $AS_OF - INTERVAL 30 DAY AND $AS_OF"

REVENUE_TOTALS_SQL = render_sql(
    f"""
SELECT total_revenue, total_paid, order_count, (total_revenue - total_paid)::DECIMAL(20,2) AS unpaid,
       {sql_cents_ratio("round(total_revenue * 100)", "order_count")} AS avg_order_value
FROM (SELECT coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS total_revenue,
             coalesce(sum(coalesce(paid_amount, 0)), 0)::DECIMAL(20,2) AS total_paid,
             count(*)::BIGINT AS order_count
      FROM bookings WHERE {_IN_RANGE})
""",
    AS_OF=AS_OF,
)


def revenue_daily(spark: SparkSession, data_dir: str, as_of=AS_OF, start=None, end=None) -> DataFrame:
    """Daily booked revenue, paid value and bookings over a creation-date range."""
    lo, hi = ops.revenue_window(as_of, start, end)
    return ops.revenue_daily(Catalog(spark, data_dir).bookings, lo, hi)


REVENUE_DAILY_SQL = render_sql(
    f"""
SELECT CAST(created_at AS DATE) AS date, sum(total_amount)::DECIMAL(20,2) AS daily_revenue,
       sum(coalesce(paid_amount, 0))::DECIMAL(20,2) AS daily_paid, count(*)::BIGINT AS daily_orders
FROM bookings WHERE {_IN_RANGE} GROUP BY 1
""",
    AS_OF=AS_OF,
)


def revenue_by_room_type(spark: SparkSession, data_dir: str, as_of=AS_OF, start=None, end=None) -> DataFrame:
    """Booked revenue, bookings and average value per room type over a creation-date range."""
    lo, hi = ops.revenue_window(as_of, start, end)
    cat = Catalog(spark, data_dir)
    return ops.revenue_by_room_type(cat.bookings, cat.rooms, lo, hi)


REVENUE_BY_ROOM_TYPE_SQL = render_sql(
    f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, room_type) AS INTEGER) AS position, room_type, revenue,
       order_count, {sql_cents_ratio("round(revenue * 100)", "order_count")} AS avg_order_value
FROM (SELECT r.room_type, sum(b.total_amount)::DECIMAL(20,2) AS revenue, count(*)::BIGINT AS order_count
      FROM bookings b JOIN rooms r ON r.room_number = b.room_number
      WHERE {_IN_RANGE.replace("created_at", "b.created_at")} GROUP BY r.room_type)
""",
    AS_OF=AS_OF,
)


def revenue_by_payment_status(spark: SparkSession, data_dir: str, as_of=AS_OF, start=None, end=None) -> DataFrame:
    """Booked value and bookings per payment status over a creation-date range."""
    lo, hi = ops.revenue_window(as_of, start, end)
    return ops.revenue_by_payment_status(Catalog(spark, data_dir).bookings, lo, hi)


REVENUE_BY_PAYMENT_STATUS_SQL = render_sql(
    f"""
SELECT payment_status, sum(total_amount)::DECIMAL(20,2) AS amount, count(*)::BIGINT AS count
FROM bookings WHERE {_IN_RANGE} GROUP BY payment_status
""",
    AS_OF=AS_OF,
)
