"""Enriched booking views, searches, listings and availability probes.

Enrichment joins are left equi-joins on unique dimension keys, so a booking
never repeats or disappears. Rows whose lookup key is NULL can match nothing;
their key is replaced by a value no dimension holds and spread by the booking
id, so NULL keys do not pile into one shuffle partition. Hot keys (the walk-in
guest, the shared desk account) are left to adaptive execution, which splits
oversized partitions of the left side of a left outer join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeframe.functions import as_date, ascii_case_like, ascii_lower, literal_contains, ntz_lit, parse_text_date, utrim
from lodgeframe.operators.sequencing import sorted_positions
from lodgeframe.vocab import NON_BLOCKING_STATES, ROOM_FREE

# Prefix of the stand-in key for NULL lookup keys; no stored key starts with it.
_NO_KEY = "\u0000"


def left_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, columns: dict[str, str]) -> DataFrame:
    """Left-join ``columns`` (dimension column -> output name) of a unique-key dimension onto ``fact``."""
    dim_cols = dim.select(F.col(dim_key).alias("_dk"), *[F.col(c).alias(alias) for c, alias in columns.items()])
    key = F.col(fact_key)
    if dict(fact.dtypes)[fact_key] == "string":
        spread = F.coalesce(key, F.concat(F.lit(_NO_KEY), F.col("order_id")) if "order_id" in fact.columns else key)
        joined = fact.withColumn("_fk", spread).join(dim_cols, F.col("_fk") == F.col("_dk"), "left")
        return joined.drop("_fk", "_dk")
    joined = fact.join(dim_cols, key == F.col("_dk"), "left")
    return joined.drop("_dk")


def enrich_bookings(
    bookings: DataFrame,
    customers: DataFrame | None = None,
    rooms: DataFrame | None = None,
    employees: DataFrame | None = None,
    customer_columns: dict[str, str] | None = None,
    room_columns: dict[str, str] | None = None,
    employee_columns: dict[str, str] | None = None,
) -> DataFrame:
    out = bookings
    if customers is not None:
        cols = customer_columns or {"name": "customer_name", "phone": "customer_phone"}
        out = left_lookup(out, customers, "customer_id", "id", cols)
    if rooms is not None:
        out = left_lookup(out, rooms, "room_number", "room_number", room_columns or {"room_type": "room_type"})
    if employees is not None:
        cols = employee_columns or {"employee_name": "employee_name"}
        out = left_lookup(out, employees, "employee_id", "employee_id", cols)
    return out


def newest_first() -> tuple[Column, Column]:
    return (F.col("created_at").desc_nulls_last(), F.col("order_id").asc())

_LISTED = [
    "order_id",
    "customer_id",
    "room_number",
    "employee_id",
    "check_in_date",
    "check_out_date",
    "days",
    "total_amount",
    "paid_amount",
    "payment_status",
    "order_status",
    "created_at",
]


def bookings_enriched(bookings, customers, rooms, employees) -> DataFrame:
    enriched = enrich_bookings(bookings, customers, rooms, employees)
    cols = bookings.columns + ["customer_name", "customer_phone", "room_type", "employee_name"]
    return enriched.select(*cols).orderBy(*newest_first())


def booking_detail(bookings, customers, rooms, employees, order_id: str) -> DataFrame:
    one = bookings.where(F.col("order_id") == F.lit(order_id))
    enriched = enrich_bookings(
        one,
        customers,
        rooms,
        employees,
        customer_columns={"name": "customer_name", "phone": "customer_phone", "id_card": "customer_id_card"},
        room_columns={"room_type": "room_type", "price": "room_price", "status": "room_status"},
    )
    return enriched.select(
        *_LISTED,
        "customer_name",
        "customer_phone",
        "customer_id_card",
        "room_type",
        "room_price",
        "room_status",
        "employee_name",
    )


def bookings_on_date(bookings, customers, rooms, employees, day) -> DataFrame:
    lo = _dt.datetime.combine(as_date(day), _dt.time())
    hi = lo + _dt.timedelta(days=1)
    that_day = bookings.where((F.col("created_at") >= ntz_lit(lo)) & (F.col("created_at") < ntz_lit(hi))).select(*_LISTED)
    ranked = sorted_positions(that_day, newest_first())
    enriched = enrich_bookings(ranked, customers, rooms, employees, customer_columns={"name": "customer_name"})
    return enriched.select(*_LISTED, "position", "customer_name", "room_type", "employee_name")


def _by_check_in(df: DataFrame, descending: bool) -> DataFrame:
    ci = parse_text_date("check_in_date")
    df = df.withColumn("_ci", ci)
    if descending:
        order = (F.col("_ci").desc_nulls_last(), F.col("order_id").asc())
    else:
        order = (F.col("_ci").asc_nulls_first(), F.col("order_id").asc())
    return sorted_positions(df, order).drop("_ci")


def bookings_for_customer(bookings, rooms, employees, customer_id: int) -> DataFrame:
    mine = bookings.where(F.col("customer_id") == F.lit(customer_id)).select(*_LISTED)
    ranked = _by_check_in(mine, descending=True)
    enriched = enrich_bookings(ranked, None, rooms, employees)
    return enriched.select(*_LISTED, "position", "room_type", "employee_name")


def contained_in(start=None, end=None) -> Column:
    """Stay lies inside ``[start, end]``: check-in on or after start and check-out on or before end."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & F.coalesce(parse_text_date("check_in_date") >= F.lit(as_date(start)), F.lit(False))
    if end is not None:
        cond = cond & F.coalesce(parse_text_date("check_out_date") <= F.lit(as_date(end)), F.lit(False))
    return cond


def bookings_for_room(bookings, customers, employees, room_number: str, start=None, end=None) -> DataFrame:
    stays = bookings.where(F.col("room_number") == F.lit(room_number)).where(contained_in(start, end))
    ranked = _by_check_in(stays.select(*_LISTED), descending=True)
    enriched = enrich_bookings(ranked, customers, None, employees, customer_columns={"name": "customer_name"})
    return enriched.select(*_LISTED, "position", "customer_name", "employee_name")


def bookings_with_status(bookings, customers, rooms, employees, status: str) -> DataFrame:
    chosen = bookings.where(F.col("order_status") == F.lit(status)).select(*_LISTED)
    ranked = _by_check_in(chosen, descending=False)
    enriched = enrich_bookings(ranked, customers, rooms, employees, customer_columns={"name": "customer_name"})
    return enriched.select(*_LISTED, "position", "customer_name", "room_type", "employee_name")


# --- booking search ------------------------------------------------------------

SEARCH_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_name",
    "customer_phone",
    "room_number",
    "room_type",
    "employee_name",
    "check_in_date",
    "check_out_date",
    "total_amount",
    "paid_amount",
    "payment_status",
    "order_status",
    "created_at",
]


def _booking_filters(bookings: DataFrame, order_status, payment_status, start, end) -> DataFrame:
    rows = bookings
    if order_status:
        rows = rows.where(F.col("order_status") == F.lit(order_status))
    if payment_status:
        rows = rows.where(F.col("payment_status") == F.lit(payment_status))
    return rows.where(contained_in(start or None, end or None))


def _keyword_filter(rows: DataFrame, keyword: str | None) -> DataFrame:
    """Rows whose order id, guest name, room number or guest phone contains the keyword (ASCII case folded)."""
    if not keyword:
        return rows
    kw = keyword.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    hit = F.lit(False)
    for c in ("order_id", "customer_name", "room_number", "customer_phone"):
        hit = hit | literal_contains(ascii_lower(F.col(c)), kw)
    return rows.where(hit)


def filter_bookings(
    bookings,
    customers,
    rooms,
    employees,
    keyword: str | None = None,
    order_status: str | None = None,
    payment_status: str | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Enriched bookings matching every given filter.

    Status and date filters apply to the bookings scan before any join; the
    keyword spans the guest's name and phone, so it applies after the guest
    lookup.
    """
    rows = _booking_filters(bookings, order_status, payment_status, start, end)
    enriched = enrich_bookings(rows, customers, rooms, employees)
    return _keyword_filter(enriched, keyword).select(*SEARCH_COLUMNS)


def count_matches(
    bookings,
    customers,
    keyword: str | None = None,
    order_status: str | None = None,
    payment_status: str | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """One row ``total``: the number of bookings :func:`filter_bookings` returns.

    Room and staff lookups never add or remove a booking, so the count skips
    them, and skips the guest lookup too when there is no keyword.
    """
    rows = _booking_filters(bookings, order_status, payment_status, start, end)
    if keyword:
        rows = _keyword_filter(enrich_bookings(rows, customers), keyword)
    return rows.agg(F.count(F.lit(1)).alias("total"))


def newest_matches(matches: DataFrame) -> DataFrame:
    """Search matches in display order: created_at descending (NULL last), then order_id."""
    return matches.orderBy(*newest_first())


PAGE_COLUMNS = [
    "position",
    "order_id",
    "customer_name",
    "customer_phone",
    "room_number",
    "room_type",
    "employee_name",
    "order_status",
    "payment_status",
    "created_at",
    "total",
]


def page_bookings(matches: DataFrame, page: int, page_size: int = 10, total: DataFrame | None = None) -> DataFrame:
    """One page of matches, newest first, with the unpaged match count on every row.

    The page is a top-k (``TakeOrderedAndProject``), so only ``page × size``
    rows per task reach the final sort, whatever the number of matches.
    ``total`` (one row) may come from :func:`count_matches`, which avoids
    running the lookups a second time just to count.
    """
    if page < 1:
        raise ValueError("page must be 1 or more")
    skip = (page - 1) * page_size
    top = matches.orderBy(*newest_first()).limit(skip + page_size)
    from pyspark.sql import Window

    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())))
    shown = numbered.where(F.col("position") > skip)
    if total is None:
        total = matches.agg(F.count(F.lit(1)).alias("total"))
    return shown.crossJoin(total).select(*PAGE_COLUMNS)


# --- listings and searches ----------------------------------------------------

def list_departments(departments: DataFrame, department_id: str | None = None) -> DataFrame:
    rows = departments
    if department_id is not None:
        rows = rows.where(F.col("department_id") == F.lit(department_id))
    return rows.select("department_id", "department_name", "description", "created_at", "updated_at").orderBy(
        "department_id"
    )


def list_rooms(rooms: DataFrame) -> DataFrame:
    ranked = sorted_positions(rooms, (F.col("room_number").asc_nulls_first(),))
    cols = ["position"] + [c for c in rooms.columns]
    return ranked.select(*cols).orderBy("position")


def list_customers(customers: DataFrame, customer_id: int | None = None) -> DataFrame:
    rows = customers
    if customer_id is not None:
        rows = rows.where(F.col("id") == F.lit(customer_id))
    return rows.orderBy("id")


def search_customers(customers: DataFrame, keyword: str) -> DataFrame:
    """Guests whose name, phone or ID card matches ``%keyword%`` (ASCII case folded), or whose id equals an all-digit keyword."""
    if keyword == "":
        return customers.orderBy("id")
    hit = ascii_case_like(F.col("name"), keyword)
    hit = hit | ascii_case_like(F.col("phone"), keyword) | ascii_case_like(F.col("id_card"), keyword)
    if keyword.isascii() and keyword.isdigit():
        hit = hit | (F.col("id").cast("decimal(38,0)") == F.lit(int(keyword)).cast("decimal(38,0)"))
    return customers.where(hit).orderBy("id")


def search_rooms(
    rooms: DataFrame,
    keyword: str | None = None,
    status: str | None = None,
    has_window: int | None = None,
    min_capacity: int | None = None,
) -> DataFrame:
    rows = rooms
    if keyword is not None and keyword.strip():
        rows = rows.where(literal_contains(F.col("room_number"), keyword.strip()))
    if status:
        rows = rows.where(F.col("status") == F.lit(status))
    if has_window is not None and has_window != "":
        rows = rows.where(F.col("has_window") == F.lit(int(has_window)))
    if min_capacity is not None and min_capacity != "":
        rows = rows.where(F.col("capacity") >= F.lit(int(min_capacity)))
    return rows.select("room_number", "room_type", "has_window", "price", "status", "area", "capacity")


def employees_enriched(employees: DataFrame, departments: DataFrame, employee_id: str | None = None) -> DataFrame:
    """Employees with their department name and without password hashes."""
    rows = employees
    if employee_id is not None:
        rows = rows.where(F.col("employee_id") == F.lit(employee_id))
    depts = departments.select(F.col("department_id").alias("_d"), "department_name")
    # Departments are a fixed, small lookup table, so broadcasting them is bounded.
    joined = rows.join(F.broadcast(depts), F.col("department_id") == F.col("_d"), "left").drop("_d")
    return joined.select(
        "employee_id",
        "employee_name",
        "gender",
        "phone",
        "email",
        "department_id",
        "department_name",
        "position_name",
        "hire_date",
        "termination_date",
        "status",
        "salary",
        "username",
        "created_at",
        "updated_at",
    ).orderBy("employee_id")


def search_employees(employees: DataFrame, departments: DataFrame, keyword: str | None) -> DataFrame:
    """Employees with any listed field containing the trimmed keyword (case-sensitive); missing fields read as '-'."""
    depts = departments.select(F.col("department_id").alias("_d"), "department_name")
    rows = employees.join(F.broadcast(depts), F.col("department_id") == F.col("_d"), "left").drop("_d")
    out = rows.select(
        "employee_id", "employee_name", "gender", "phone", "department_name", "position_name", "hire_date", "status"
    )
    kw = (keyword or "").strip()
    if not kw:
        return out
    dash = F.lit("-")
    fields: Sequence[Column] = (
        F.col("employee_id"),
        F.col("employee_name"),
        F.col("gender"),
        F.coalesce(F.col("phone"), dash),
        F.coalesce(F.col("department_name"), dash),
        F.coalesce(F.col("position_name"), dash),
        F.coalesce(F.col("hire_date"), dash),
        F.col("status"),
    )
    hit = F.lit(False)
    for f in fields:
        hit = hit | literal_contains(f, kw)
    return out.where(hit)


# --- existence probes ---------------------------------------------------------

def existing_customers(signups: DataFrame, customers: DataFrame) -> DataFrame:
    """For each signup, whether its trimmed phone or ID card is already on file.

    Written as two equi-joins against distinct known values rather than one
    join with an OR condition, which Spark could only run as a nested loop.
    """
    s = signups.select(
        "signup_id",
        F.nullif(utrim("phone"), F.lit("")).alias("_sp"),
        F.nullif(utrim("id_card"), F.lit("")).alias("_sc"),
    )
    # Keep only guest values the batch asks about before any shuffle of the guest table.
    asked_p = s.select(F.col("_sp").alias("_p")).where("_p IS NOT NULL").distinct()
    asked_c = s.select(F.col("_sc").alias("_c")).where("_c IS NOT NULL").distinct()
    phones = customers.select(F.nullif(utrim("phone"), F.lit("")).alias("_p")).join(asked_p, "_p", "left_semi").distinct()
    cards = customers.select(F.nullif(utrim("id_card"), F.lit("")).alias("_c")).join(asked_c, "_c", "left_semi").distinct()
    s = s.join(phones.withColumn("_pk", F.lit(True)), F.col("_sp") == F.col("_p"), "left")
    s = s.join(cards.withColumn("_ck", F.lit(True)), F.col("_sc") == F.col("_c"), "left")
    phone_known = F.coalesce(F.col("_pk"), F.lit(False))
    card_known = F.coalesce(F.col("_ck"), F.lit(False))
    return s.select(
        "signup_id",
        phone_known.alias("phone_known"),
        card_known.alias("card_known"),
        (phone_known | card_known).alias("exists"),
    )


def taken_usernames(access_log: DataFrame, employees: DataFrame) -> DataFrame:
    names = access_log.select("username").where(F.col("username").isNotNull()).distinct()
    held = employees.select(F.col("username").alias("_u")).where("_u IS NOT NULL").distinct().withColumn("_t", F.lit(True))
    joined = names.join(held, F.col("username") == F.col("_u"), "left")
    return joined.select("username", F.coalesce("_t", F.lit(False)).alias("taken"))


# --- availability -------------------------------------------------------------

WEEK_DAYS = 7


def _weeks(first: Column, last: Column) -> Column:
    """Week numbers (days since epoch // 7) from ``first`` to ``last``, both dates."""
    lo = F.floor(F.unix_date(first) / WEEK_DAYS)
    hi = F.floor(F.unix_date(last) / WEEK_DAYS)
    return F.sequence(lo, hi)


def _span_weeks(a: Column, b: Column) -> Column:
    """Weeks covering ``[least(a, b), greatest(a, b) - 1]``, and at least the week of the earlier date."""
    lo = F.least(a, b)
    hi = F.greatest(F.date_sub(F.greatest(a, b), 1), lo)
    return _weeks(lo, hi)


def overlapping_pairs(probes: DataFrame, stays: DataFrame) -> DataFrame:
    """Pairs of (probe, stay) of the same room with ``s_out > p_in`` and ``s_in < p_out``.

    For ordinary ranges that is an overlap of the half-open ``[in, out)``
    ranges. Both sides are exploded into the weeks they span and joined on
    ``(room_number, week)``; a pair is kept only in the week of the later of
    the two earlier dates, a day that lies in both spans whenever the
    condition holds (reversed and zero-length ranges included), so each pair
    appears once and stays of a busy room in other weeks are never paired
    with a probe. Probes carry ``(request_id, room_number, p_in, p_out)``;
    stays ``(order_id, room_number, s_in, s_out)``; NULL dates match nothing.
    """
    p = probes.where(F.col("p_in").isNotNull() & F.col("p_out").isNotNull())
    s = stays.where(F.col("s_in").isNotNull() & F.col("s_out").isNotNull())
    # A pair needs s_out > p_in >= min(p_in) and s_in < p_out <= max(p_out): stays
    # outside the batch's span (most of the history) are dropped before exploding.
    span = p.agg(F.min("p_in").alias("lo"), F.max("p_out").alias("hi")).first()
    if span is None or span["lo"] is None:
        s = s.where(F.lit(False))
    else:
        s = s.where((F.col("s_out") > F.lit(span["lo"])) & (F.col("s_in") < F.lit(span["hi"])))
    p = p.withColumn("week", F.explode(_span_weeks(F.col("p_in"), F.col("p_out"))))
    s = s.withColumn("week", F.explode(_span_weeks(F.col("s_in"), F.col("s_out"))))
    joined = p.join(s, ["room_number", "week"], "inner")
    meet = F.greatest(F.least(F.col("p_in"), F.col("p_out")), F.least(F.col("s_in"), F.col("s_out")))
    keep = (
        (F.col("s_out") > F.col("p_in"))
        & (F.col("s_in") < F.col("p_out"))
        & (F.floor(F.unix_date(meet) / WEEK_DAYS) == F.col("week"))
    )
    return joined.where(keep).drop("week")


def blocking_stays(bookings: DataFrame) -> DataFrame:
    """Stays that block their room: any order status other than cancelled or completed; a missing status doesn't block."""
    return bookings.where(~F.col("order_status").isin(list(NON_BLOCKING_STATES))).select(
        "order_id",
        "room_number",
        parse_text_date("check_in_date").alias("s_in"),
        parse_text_date("check_out_date").alias("s_out"),
    )


def room_availability(probes: DataFrame, rooms: DataFrame, bookings: DataFrame, exclude_order_id: str | None = None) -> DataFrame:
    """Availability of each probe ``(request_id, room_number, p_in, p_out)``.

    reason is 'no_room', 'not_free' or 'conflict' (first that applies) or
    NULL when available; conflicts and sorted conflict ids are computed for
    every probe.
    """
    stays = blocking_stays(bookings)
    if exclude_order_id is not None:
        stays = stays.where(F.col("order_id") != F.lit(exclude_order_id))
    pairs = overlapping_pairs(probes, stays)
    per_probe = pairs.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("conflicts"),
        F.array_join(F.sort_array(F.collect_list("order_id")), ",").alias("conflict_ids"),
    )
    room_state = rooms.select(F.col("room_number").alias("_r"), F.col("status").alias("_status"), F.lit(True).alias("_known"))
    out = probes.join(room_state, F.col("room_number") == F.col("_r"), "left").join(per_probe, "request_id", "left")
    conflicts = F.coalesce(F.col("conflicts"), F.lit(0)).cast("bigint")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("no_room"))
        .when(~F.coalesce(F.col("_status") == ROOM_FREE, F.lit(False)), F.lit("not_free"))
        .when(conflicts > 0, F.lit("conflict"))
    )
    return out.select(
        "request_id",
        reason.isNull().alias("available"),
        reason.alias("reason"),
        conflicts.alias("conflicts"),
        F.coalesce(F.col("conflict_ids"), F.lit("")).alias("conflict_ids"),
    )


def request_probes(requests: DataFrame) -> DataFrame:
    """Booking requests with a room and two parseable dates, as availability probes."""
    p = requests.select(
        "request_id",
        "room_number",
        parse_text_date("check_in_date").alias("p_in"),
        parse_text_date("check_out_date").alias("p_out"),
    )
    return p.where(F.col("room_number").isNotNull() & F.col("p_in").isNotNull() & F.col("p_out").isNotNull())
