"""What stays do to rooms over time: free periods, clashes, sales per month, right statuses and refunds.

A stay takes its room on the nights ``[s_in, s_out)``. Long histories are
reduced before anything is ordered, and no row per night is made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.functions import as_date, date_lit, parse_text_date, utrim
from lodgeframe.operators.lookups import blocking_stays
from lodgeframe.vocab import ACTIVE_STATES, CANCELLED, CHECKED_IN, REFUNDED, ROOM_BOOKED, ROOM_FREE, ROOM_OCCUPIED


def _ordered(stays: DataFrame) -> DataFrame:
    """Stays that take their room for a night at least."""
    return stays.where(F.col("s_in") < F.col("s_out"))


def room_vacancies(rooms: DataFrame, bookings: DataFrame, start, end) -> DataFrame:
    """Longest unbroken runs of free nights per room from ``start`` to the day before ``end``.

    Stays are cut to the range and reduced to the latest check-out per room and
    check-in, so even the busiest room has no more rows to order than the range
    has nights. A run begins where no earlier stay reaches the next check-in.
    """
    first, last = date_lit(start), date_lit(end)
    if as_date(start) >= as_date(end):
        rooms = rooms.where(F.lit(False))
    taken = _ordered(blocking_stays(bookings)).where((F.col("s_out") > first) & (F.col("s_in") < last))
    taken = taken.select("room_number", F.greatest("s_in", first).alias("s_in"), F.least("s_out", last).alias("s_out"))
    # Every room also has an empty stay at the start, which the first run follows.
    marks = rooms.select("room_number", first.alias("s_in"), first.alias("s_out"))
    taken = taken.unionByName(marks).groupBy("room_number", "s_in").agg(F.max("s_out").alias("s_out"))
    order = Window.partitionBy("room_number").orderBy("s_in")
    runs = taken.select(
        "room_number",
        F.max("s_out").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("free_from"),
        F.coalesce(F.lead("s_in").over(order), last).alias("free_to"),
    ).where("free_from < free_to")
    bookable = F.coalesce(F.col("status") == ROOM_FREE, F.lit(False))
    return runs.join(rooms.select("room_number", "room_type", bookable.alias("bookable")), "room_number").select(
        "room_number", "free_from", "free_to", F.datediff("free_to", "free_from").alias("nights"), "room_type", "bookable"
    )


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Pairs of stays ``(order_id, room_number, s_in, s_out)`` of one room that share a night, each pair once.

    Of two overlapping stays, the later one begins during the earlier. Time is
    cut into spans of 2, 4, 8, ... days, and each stay lies in one or two spans
    about as long as itself; another stay looks for it in the span of its own
    first day. A busy room is thereby split by time, and the rows compared
    follow the pairs found, also where some stays last for years.
    """
    day = F.unix_date("s_in").cast("bigint")
    size = F.length(F.bin(F.datediff("s_out", "s_in").cast("bigint") - 1))  # the stay has at most 2 ** size nights
    stays = _ordered(stays).select("order_id", "room_number", "s_in", "s_out", day.alias("_day"), size.alias("_size"))
    sizes = [r[0] for r in stays.select("_size").distinct().collect()]  # at most 22, as dates end in the year 9999
    if not sizes:
        sizes = [1]
    span = "shiftright({day}, _size)"
    early = stays.selectExpr(
        "order_id AS _a", "room_number", "s_in AS _a_in", "s_out AS _a_out", "_size",
        f"explode(array_distinct(array({span.format(day='_day')}, {span.format(day='unix_date(s_out) - 1')}))) AS _span",
    )
    late = stays.withColumn("_size", F.explode(F.array(*map(F.lit, sizes)))).selectExpr(
        "order_id AS _b", "room_number", "s_in AS _b_in", "s_out AS _b_out", "_size", f"{span.format(day='_day')} AS _span"
    )
    begins_within = (F.col("_b_in") < F.col("_a_out")) & (
        (F.col("_b_in") > F.col("_a_in")) | ((F.col("_b_in") == F.col("_a_in")) & (F.col("_b") > F.col("_a")))
    )
    pairs = early.join(late, ["room_number", "_size", "_span"]).where(begins_within)
    until = F.least("_a_out", "_b_out")
    return pairs.select(
        F.least("_a", "_b").alias("order_id"),
        F.greatest("_a", "_b").alias("other_order_id"),
        "room_number",
        F.col("_b_in").alias("overlap_from"),
        until.alias("overlap_to"),
        F.datediff(until, "_b_in").alias("nights"),
    )


def double_bookings(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Pairs of open bookings that claim the same known room for the same nights."""
    return overlapping_stays(blocking_stays(bookings).join(rooms.select("room_number"), "room_number", "left_semi"))


def room_performance(bookings: DataFrame, rooms: DataFrame, order_states: Sequence[str]) -> DataFrame:
    """Nights sold and revenue per month and room type, also per sold and per available night.

    A stay is cut into one row per calendar month. Amounts times nights are
    added up exactly per length of stay and divided once at the end.
    """
    stays = bookings.where(F.col("order_status").isin(list(order_states))).select(
        "room_number", "total_amount", parse_text_date("check_in_date").alias("s_in"), parse_text_date("check_out_date").alias("s_out")
    )
    months = F.sequence(F.trunc("s_in", "month"), F.trunc(F.date_sub("s_out", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    parts = _ordered(stays).withColumn("month", F.explode(months))
    nights = F.datediff(F.least("s_out", F.add_months("month", 1)), F.greatest("s_in", "month"))
    parts = parts.groupBy("room_number", "month", F.datediff("s_out", "s_in").alias("_length")).agg(
        F.sum(nights).alias("_nights"), F.sum(F.col("total_amount") * nights).alias("_amount")
    )
    sold = parts.join(rooms.select("room_number", "room_type"), "room_number").groupBy("month", "room_type", "_length").agg(
        F.sum("_nights").alias("_nights"), F.sum("_amount").alias("_amount")
    )
    sold = sold.groupBy("month", "room_type").agg(
        F.sum("_nights").alias("room_nights"), F.sum(F.col("_amount").cast("double") / F.col("_length")).alias("revenue")
    ).checkpoint()
    first, last = sold.agg(F.min("month"), F.max("month")).first()
    types = rooms.groupBy("room_type").agg(F.count(F.lit(1)).alias("_rooms"))
    if first is None:
        types, first, last = types.where(F.lit(False)), as_date("1970-01-01"), as_date("1970-01-01")
    calendar = types.withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))))
    available = F.col("_rooms") * F.dayofmonth(F.last_day("month"))
    filled = calendar.join(sold, ["month", "room_type"], "left").select(
        "month",
        "room_type",
        F.coalesce("room_nights", F.lit(0)).cast("bigint").alias("room_nights"),
        available.cast("bigint").alias("available_nights"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
    adr = F.when(F.col("room_nights") > 0, F.col("revenue") / F.col("room_nights"))
    return filled.withColumn("adr", adr).withColumn("revpar", F.col("revenue") / F.col("available_nights"))


def right_room_statuses(rooms: DataFrame, bookings: DataFrame, as_of) -> DataFrame:
    """Stored and right status of every room for the night of ``as_of``, and how many bookings hold it.

    Rooms with any other text as status, such as one under repair, keep it.
    """
    night = date_lit(as_of)
    holding = bookings.where(F.col("order_status").isin(list(ACTIVE_STATES))).where(
        (parse_text_date("check_in_date") <= night) & (parse_text_date("check_out_date") > night)
    )
    held = holding.groupBy(F.col("room_number").alias("_r")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.col("order_status") == CHECKED_IN).alias("_inside")
    )
    j = rooms.join(held, F.col("room_number") == F.col("_r"), "left")
    right = F.when(F.col("_inside"), F.lit(ROOM_OCCUPIED)).when(F.col("_n") > 0, F.lit(ROOM_BOOKED)).otherwise(F.lit(ROOM_FREE))
    in_service = F.col("status").isNull() | utrim("status").isin(ROOM_FREE, ROOM_BOOKED, ROOM_OCCUPIED)
    status = F.when(in_service, right).otherwise(F.col("status"))
    return j.select(
        "room_number",
        F.col("status").alias("old_status"),
        status.alias("status"),
        (~status.eqNullSafe(F.col("status"))).alias("changed"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("bookings"),
    )


def rooms_with_statuses(rooms: DataFrame, statuses: DataFrame) -> DataFrame:
    """``rooms`` with the statuses that :func:`right_room_statuses` found."""
    new = statuses.select("room_number", F.col("status").alias("_new"))
    return rooms.join(new, "room_number", "left").select(*[F.col("_new").alias(c) if c == "status" else F.col(c) for c in rooms.columns])


def refunds_due(bookings: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Bookings that received more than is owed, and how much of it came from repeated payments.

    Payments of the same booking, amount and time are one payment and its
    repeats; they are reduced to a row before they are added up per booking.
    """
    same = payments.where("payment_amount > 0").groupBy("order_id", "payment_amount", "paid_at").agg(F.count(F.lit(1)).alias("_times"))
    paid = same.groupBy(F.col("order_id").alias("_o")).agg(
        F.sum(F.col("payment_amount") * F.col("_times")).alias("_paid"), F.sum(F.col("payment_amount") * (F.col("_times") - 1)).alias("_again")
    )
    unsettled = bookings.where(~F.coalesce(F.col("payment_status") == REFUNDED, F.lit(False)))
    j = unsettled.join(paid, F.col("order_id") == F.col("_o"), "left")
    nothing = F.lit(0)
    received: Column = F.coalesce("paid_amount", nothing) + F.coalesce("_paid", nothing)
    owed = F.when(F.col("order_status") == CANCELLED, nothing).otherwise(F.col("total_amount"))
    due = j.select(
        "order_id",
        "customer_id",
        received.cast("decimal(20,2)").alias("received"),
        owed.cast("decimal(10,2)").alias("owed"),
        F.coalesce("_again", nothing).cast("decimal(20,2)").alias("double_charged"),
    ).where("received > owed")
    guests = customers.select(F.col("id").alias("_id"), "name", "phone")
    return due.join(guests, F.col("customer_id") == F.col("_id"), "left").select(
        "order_id", "customer_id", "name", "phone", "received", "owed", (F.col("received") - F.col("owed")).cast("decimal(20,2)").alias("refund"), "double_charged"
    )


def forecast_room_demand(bookings: DataFrame, as_of, days: int = 30, learned_nights: int = 56) -> DataFrame:
    """Bookings on the books for each of the next ``days`` nights, and how many there will be in the end.

    What is still to come for a night in ``h`` days is what came, on average,
    in the last ``h`` days before each of the past ``learned_nights`` nights.
    Only bookings created up to ``as_of`` are looked at. They are counted per
    arrival, departure and creation day before they are spread over nights.
    """
    today = date_lit(as_of)
    first, last = F.date_sub(today, learned_nights - 1), F.date_add(today, days)
    created = F.to_date("created_at")
    known = bookings.where(created <= today).select(
        created.alias("created"), parse_text_date("check_in_date").alias("s_in"), parse_text_date("check_out_date").alias("s_out")
    )
    known = _ordered(known).where((F.col("s_out") > first) & (F.col("s_in") <= last))
    alike = known.groupBy(F.greatest("s_in", first).alias("a"), F.least(F.date_sub("s_out", 1), last).alias("b"), "created").agg(F.count(F.lit(1)).alias("n"))
    nights = alike.withColumn("night", F.explode(F.sequence("a", "b"))).groupBy("night", "created").agg(F.sum("n").alias("n")).checkpoint()
    booked = nights.where(F.col("night") > today).groupBy("night").agg(F.sum("n").alias("_booked"))
    # A booking made `lead` days before a past night was still to come when the night lay more than that ahead.
    lead = F.greatest(F.datediff("night", "created"), F.lit(0))
    past = nights.where((F.col("night") <= today) & (lead < days))
    still = past.withColumn("ahead", F.explode(F.sequence(lead + 1, F.lit(days)))).groupBy("ahead").agg((F.sum("n") / learned_nights).alias("_still"))
    ahead = bookings.sparkSession.range(1, days + 1).select(F.col("id").cast("int").alias("ahead"), F.date_add(today, F.col("id").cast("int")).alias("night"))
    j = ahead.join(booked, "night", "left").join(still, "ahead", "left")
    on_the_books = F.coalesce("_booked", F.lit(0)).cast("bigint")
    return j.select("night", on_the_books.alias("on_the_books"), (on_the_books + F.coalesce("_still", F.lit(0.0))).alias("expected"))
