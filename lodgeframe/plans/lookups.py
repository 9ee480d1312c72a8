"""Lookup jobs: enriched booking views, searches, listings and probes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from lodgeframe.operators import lookups as ops
from lodgeframe.plans.common import AS_OF, render_sql, run_folder, sql_date, sql_utrim
from lodgeframe.sources.tables import Catalog
from lodgeframe.vocab import CHECKED_IN, PAID, ROOM_FREE

# Default parameters of the lookup jobs.
ORDER_ID = "240102001"
CUSTOMER_ID = 1
ROOM_NUMBER = "101"
ROOM_START = _dt.date(2024, 3, 1)
ROOM_END = _dt.date(2024, 12, 31)
STATUS = CHECKED_IN
SEARCH = {"keyword": "10", "order_status": None, "payment_status": PAID, "start": _dt.date(2024, 6, 1), "end": _dt.date(2024, 9, 30)}
PAGE = 2
CUSTOMER_KEYWORD = "12"
ROOM_SEARCH = {"keyword": "0", "status": ROOM_FREE, "has_window": 1, "min_capacity": 2}
EMPLOYEE_KEYWORD = "2019"

_ENRICH = """
FROM bookings b
LEFT JOIN customers c ON c.id = b.customer_id
LEFT JOIN rooms r ON r.room_number = b.room_number
LEFT JOIN employees e ON e.employee_id = b.employee_id"""
_LISTED = (
    "b.order_id, b.customer_id, b.room_number, b.employee_id, b.check_in_date, b.check_out_date, b.days, "
    "b.total_amount, b.paid_amount, b.payment_status, b.order_status, b.created_at"
)


def bookings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking with guest name and phone, room type and employee name, newest first."""
    c = Catalog(spark, data_dir)
    return ops.bookings_enriched(c.bookings, c.customers, c.rooms, c.employees)


BOOKINGS_ENRICHED_SQL = f"""
SELECT b.*, c.name AS customer_name, c.phone AS customer_phone, r.room_type, e.employee_name {_ENRICH}
"""


def booking_detail(spark: SparkSession, data_dir: str, order_id: str = ORDER_ID) -> DataFrame:
    """Full detail of one booking."""
    c = Catalog(spark, data_dir)
    return ops.booking_detail(c.bookings, c.customers, c.rooms, c.employees, order_id)


BOOKING_DETAIL_SQL = render_sql(
    f"""
SELECT {_LISTED}, c.name AS customer_name, c.phone AS customer_phone, c.id_card AS customer_id_card,
       r.room_type, r.price AS room_price, r.status AS room_status, e.employee_name {_ENRICH}
WHERE b.order_id = $ORDER_ID
""",
    ORDER_ID=ORDER_ID,
)


def bookings_on_date(spark: SparkSession, data_dir: str, day=AS_OF) -> DataFrame:
    """Bookings created on ``day``, newest first, with guest name, room type and employee name."""
    c = Catalog(spark, data_dir)
    return ops.bookings_on_date(c.bookings, c.customers, c.rooms, c.employees, day)


BOOKINGS_ON_DATE_SQL = render_sql(
    f"""
SELECT {_LISTED},
       CAST(row_number() OVER (ORDER BY b.created_at DESC NULLS LAST, b.order_id) AS INTEGER) AS position,
       c.name AS customer_name, r.room_type, e.employee_name {_ENRICH}
WHERE CAST(b.created_at AS DATE) = $DAY
""",
    DAY=AS_OF,
)


def bookings_for_customer(spark: SparkSession, data_dir: str, customer_id: int = CUSTOMER_ID) -> DataFrame:
    """One guest's bookings, latest check-in first."""
    c = Catalog(spark, data_dir)
    return ops.bookings_for_customer(c.bookings, c.rooms, c.employees, customer_id)


BOOKINGS_FOR_CUSTOMER_SQL = render_sql(
    f"""
SELECT {_LISTED},
       CAST(row_number() OVER (ORDER BY {sql_date("b.check_in_date")} DESC NULLS LAST, b.order_id) AS INTEGER) AS position,
       r.room_type, e.employee_name {_ENRICH}
WHERE b.customer_id = $CUSTOMER_ID
""",
    CUSTOMER_ID=CUSTOMER_ID,
)


def bookings_for_room(
    spark: SparkSession, data_dir: str, room_number: str = ROOM_NUMBER, start=ROOM_START, end=ROOM_END
) -> DataFrame:
    """One room's stays inside an optional date range, latest check-in first."""
    c = Catalog(spark, data_dir)
    return ops.bookings_for_room(c.bookings, c.customers, c.employees, room_number, start, end)


BOOKINGS_FOR_ROOM_SQL = render_sql(
    f"""
SELECT {_LISTED},
       CAST(row_number() OVER (ORDER BY {sql_date("b.check_in_date")} DESC NULLS LAST, b.order_id) AS INTEGER) AS position,
       c.name AS customer_name, e.employee_name {_ENRICH}
WHERE b.room_number = $ROOM AND coalesce({sql_date("b.check_in_date")} >= $START, false)
  AND coalesce({sql_date("b.check_out_date")} <= $END, false)
""",
    ROOM=ROOM_NUMBER,
    START=ROOM_START,
    END=ROOM_END,
)


def bookings_with_status(spark: SparkSession, data_dir: str, status: str = STATUS) -> DataFrame:
    """All bookings with one order status, earliest check-in first."""
    c = Catalog(spark, data_dir)
    return ops.bookings_with_status(c.bookings, c.customers, c.rooms, c.employees, status)


BOOKINGS_WITH_STATUS_SQL = render_sql(
    f"""
SELECT {_LISTED},
       CAST(row_number() OVER (ORDER BY {sql_date("b.check_in_date")} ASC NULLS FIRST, b.order_id) AS INTEGER) AS position,
       c.name AS customer_name, r.room_type, e.employee_name {_ENRICH}
WHERE b.order_status = $STATUS
""",
    STATUS=STATUS,
)


def _search(spark: SparkSession, data_dir: str, params: dict) -> DataFrame:
    c = Catalog(spark, data_dir)
    return ops.filter_bookings(c.bookings, c.customers, c.rooms, c.employees, **params)


def filter_bookings(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Enriched bookings matching keyword, statuses and a contained date range, newest first."""
    return ops.newest_matches(_search(spark, data_dir, {**SEARCH, **params}))


def _sql_lower(x: str) -> str:
    return f"translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


_SEARCH_WHERE = render_sql(
    f"""
WHERE b.payment_status = $PAY
  AND coalesce({sql_date("b.check_in_date")} >= $START, false) AND coalesce({sql_date("b.check_out_date")} <= $END, false)
  AND (coalesce(strpos({_sql_lower("b.order_id")}, $KW) > 0, false) OR coalesce(strpos({_sql_lower("c.name")}, $KW) > 0, false)
       OR coalesce(strpos({_sql_lower("b.room_number")}, $KW) > 0, false) OR coalesce(strpos({_sql_lower("c.phone")}, $KW) > 0, false))
""",
    PAY=SEARCH["payment_status"],
    START=SEARCH["start"],
    END=SEARCH["end"],
    KW=SEARCH["keyword"],
)

FILTER_BOOKINGS_SQL = f"""
SELECT b.order_id, b.customer_id, c.name AS customer_name, c.phone AS customer_phone, b.room_number, r.room_type,
       e.employee_name, b.check_in_date, b.check_out_date, b.total_amount, b.paid_amount, b.payment_status,
       b.order_status, b.created_at {_ENRICH}
{_SEARCH_WHERE}
"""


def export_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Write every enriched booking matching the search filters as JSON records to a new folder.

    Returns the records read back from the folder with the search schema.
    """
    matches = ops.newest_matches(_search(spark, data_dir, {**SEARCH, **params}))
    folder = run_folder(spark, "export_bookings", out_dir)
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    matches.write.mode("errorifexists").option("ignoreNullFields", "false").option("timestampNTZFormat", micros).json(
        folder
    )
    return spark.read.schema(matches.schema).option("timestampNTZFormat", micros).json(folder)


EXPORT_BOOKINGS_SQL = FILTER_BOOKINGS_SQL


def page_bookings(spark: SparkSession, data_dir: str, page: int = PAGE, **params) -> DataFrame:
    """One page of ten matching bookings, newest first, with the unpaged match count."""
    filters = {**SEARCH, **params}
    c = Catalog(spark, data_dir)
    total = ops.count_matches(c.bookings, c.customers, **filters)
    return ops.page_bookings(_search(spark, data_dir, filters), page, total=total)


PAGE_BOOKINGS_SQL = f"""
WITH m AS (
  SELECT b.order_id, c.name AS customer_name, c.phone AS customer_phone, b.room_number, r.room_type, e.employee_name,
         b.order_status, b.payment_status, b.created_at {_ENRICH}
  {_SEARCH_WHERE}),
n AS (SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, order_id) AS INTEGER) AS position, * FROM m)
SELECT n.*, (SELECT count(*) FROM m)::BIGINT AS total FROM n WHERE position BETWEEN {10 * (PAGE - 1) + 1} AND {10 * PAGE}
"""


def list_departments(spark: SparkSession, data_dir: str, department_id: str | None = None) -> DataFrame:
    """Departments by id, without the manager."""
    return ops.list_departments(Catalog(spark, data_dir).departments, department_id)


LIST_DEPARTMENTS_SQL = "SELECT department_id, department_name, description, created_at, updated_at FROM departments"


def list_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every room in text order of room number."""
    return ops.list_rooms(Catalog(spark, data_dir).rooms)


LIST_ROOMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY room_number) AS INTEGER) AS position, * FROM rooms
"""


def list_customers(spark: SparkSession, data_dir: str, customer_id: int | None = None) -> DataFrame:
    """Guests by id."""
    return ops.list_customers(Catalog(spark, data_dir).customers, customer_id)


LIST_CUSTOMERS_SQL = "SELECT * FROM customers"


def search_customers(spark: SparkSession, data_dir: str, keyword: str = CUSTOMER_KEYWORD) -> DataFrame:
    """Guests matching a keyword pattern in name, phone or ID card, or by an all-digit id."""
    return ops.search_customers(Catalog(spark, data_dir).customers, keyword)


SEARCH_CUSTOMERS_SQL = render_sql(
    f"""
SELECT * FROM customers
WHERE coalesce({_sql_lower("name")} LIKE $PAT, false) OR coalesce({_sql_lower("phone")} LIKE $PAT, false)
   OR coalesce({_sql_lower("id_card")} LIKE $PAT, false) OR id = $ID
""",
    PAT="%" + CUSTOMER_KEYWORD + "%",
    ID=int(CUSTOMER_KEYWORD),
)


def search_rooms(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Rooms by number substring, status, window and minimum capacity."""
    return ops.search_rooms(Catalog(spark, data_dir).rooms, **{**ROOM_SEARCH, **params})


SEARCH_ROOMS_SQL = render_sql(
    """
SELECT room_number, room_type, has_window, price, status, area, capacity FROM rooms
WHERE strpos(room_number, $KW) > 0 AND status = $STATUS AND has_window = $WIN AND capacity >= $CAP
""",
    KW=ROOM_SEARCH["keyword"],
    STATUS=ROOM_SEARCH["status"],
    WIN=ROOM_SEARCH["has_window"],
    CAP=ROOM_SEARCH["min_capacity"],
)


def search_employees(spark: SparkSession, data_dir: str, keyword: str = EMPLOYEE_KEYWORD) -> DataFrame:
    """Employees with a listed field containing the keyword."""
    c = Catalog(spark, data_dir)
    return ops.search_employees(c.employees, c.departments, keyword)


SEARCH_EMPLOYEES_SQL = render_sql(
    """
SELECT e.employee_id, e.employee_name, e.gender, e.phone, d.department_name, e.position_name, e.hire_date, e.status
FROM employees e LEFT JOIN departments d ON d.department_id = e.department_id
WHERE coalesce(strpos(e.employee_id, $KW) > 0, false) OR coalesce(strpos(e.employee_name, $KW) > 0, false)
   OR coalesce(strpos(e.gender, $KW) > 0, false) OR strpos(coalesce(e.phone, '-'), $KW) > 0
   OR strpos(coalesce(d.department_name, '-'), $KW) > 0 OR strpos(coalesce(e.position_name, '-'), $KW) > 0
   OR strpos(coalesce(e.hire_date, '-'), $KW) > 0 OR coalesce(strpos(e.status, $KW) > 0, false)
""",
    KW=EMPLOYEE_KEYWORD,
)


def employees_enriched(spark: SparkSession, data_dir: str, employee_id: str | None = None) -> DataFrame:
    """Employees with department name, without password hashes."""
    c = Catalog(spark, data_dir)
    return ops.employees_enriched(c.employees, c.departments, employee_id)


EMPLOYEES_ENRICHED_SQL = """
SELECT e.employee_id, e.employee_name, e.gender, e.phone, e.email, e.department_id, d.department_name, e.position_name,
       e.hire_date, e.termination_date, e.status, e.salary, e.username, e.created_at, e.updated_at
FROM employees e LEFT JOIN departments d ON d.department_id = e.department_id
"""


def existing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each guest signup, whether its phone or ID card is already on file."""
    c = Catalog(spark, data_dir)
    return ops.existing_customers(c.guest_signups, c.customers)


def _sql_key(x: str) -> str:
    return f"nullif({sql_utrim(x)}, '')"


EXISTING_CUSTOMERS_SQL = f"""
SELECT signup_id, phone_known, card_known, phone_known OR card_known AS exists
FROM (SELECT s.signup_id,
             EXISTS (SELECT 1 FROM customers c WHERE {_sql_key("c.phone")} = {_sql_key("s.phone")}) AS phone_known,
             EXISTS (SELECT 1 FROM customers c WHERE {_sql_key("c.id_card")} = {_sql_key("s.id_card")}) AS card_known
      FROM guest_signups s)
"""


def taken_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct username in the access log, whether an employee holds it."""
    c = Catalog(spark, data_dir)
    return ops.taken_usernames(c.access_log, c.employees)


TAKEN_USERNAMES_SQL = """
SELECT DISTINCT a.username, EXISTS (SELECT 1 FROM employees e WHERE e.username = a.username) AS taken
FROM access_log a
"""


def room_availability(spark: SparkSession, data_dir: str, exclude_order_id: str | None = None) -> DataFrame:
    """Availability of each booking request's room for its dates, with the conflicting bookings."""
    c = Catalog(spark, data_dir)
    return ops.room_availability(ops.request_probes(c.booking_requests), c.rooms, c.bookings, exclude_order_id)


ROOM_AVAILABILITY_SQL = f"""
WITH p AS (SELECT request_id, room_number, {sql_date("check_in_date")} AS pi, {sql_date("check_out_date")} AS po
           FROM booking_requests),
p2 AS (SELECT * FROM p WHERE room_number IS NOT NULL AND pi IS NOT NULL AND po IS NOT NULL),
s AS (SELECT order_id, room_number, {sql_date("check_in_date")} AS si, {sql_date("check_out_date")} AS so
      FROM bookings WHERE order_status NOT IN ('已取消', '已完成')),
c AS (SELECT p2.request_id, count(*) AS conflicts, string_agg(s.order_id, ',' ORDER BY s.order_id) AS ids
      FROM p2 JOIN s ON s.room_number = p2.room_number AND s.so > p2.pi AND s.si < p2.po GROUP BY p2.request_id),
j AS (SELECT p2.request_id, r.room_number IS NOT NULL AS known, r.status, coalesce(c.conflicts, 0) AS conflicts,
             coalesce(c.ids, '') AS conflict_ids
      FROM p2 LEFT JOIN rooms r ON r.room_number = p2.room_number LEFT JOIN c USING (request_id))
SELECT request_id, reason IS NULL AS available, reason, conflicts::BIGINT AS conflicts, conflict_ids
FROM (SELECT *, CASE WHEN NOT known THEN 'no_room' WHEN coalesce(status <> '空闲', true) THEN 'not_free'
                     WHEN conflicts > 0 THEN 'conflict' END AS reason FROM j)
"""
