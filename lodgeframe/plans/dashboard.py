"""Dashboard, chart, nested report and export jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgeframe.operators import dashboard as ops
from lodgeframe.operators import reports
from lodgeframe.plans.common import AS_OF, NOW, render_sql, run_folder, sql_date, sql_percent, sql_timestamp
from lodgeframe.sources.tables import Catalog


def dashboard_summary(spark: SparkSession, data_dir: str, stat_date=AS_OF) -> DataFrame:
    """One-row operations dashboard for ``stat_date``."""
    c = Catalog(spark, data_dir)
    return ops.dashboard_summary(c.employees, c.customers, c.rooms, c.bookings, stat_date)


DASHBOARD_SUMMARY_SQL = render_sql(
    f"""
WITH s AS (SELECT count(*) AS employees, count(*) FILTER (WHERE status = '在职') AS active_employees FROM employees),
g AS (SELECT count(*) AS customers FROM customers),
r AS (SELECT count(*) AS rooms FROM rooms),
b AS (SELECT count(DISTINCT CASE WHEN order_status IN ('预定中', '已入住') AND {sql_date("check_in_date")} <= $D
                               AND $D < {sql_date("check_out_date")} THEN room_number END) AS occupied_rooms,
             count(*) AS total_orders,
             count(*) FILTER (WHERE CAST(created_at AS DATE) = $D) AS day_orders,
             count(*) FILTER (WHERE CAST(created_at AS DATE) = $D AND order_status = '预定中') AS day_reserved,
             count(*) FILTER (WHERE CAST(created_at AS DATE) = $D AND order_status = '已入住') AS day_checked_in,
             count(*) FILTER (WHERE CAST(created_at AS DATE) = $D AND order_status = '已完成') AS day_completed,
             coalesce(sum(total_amount) FILTER (WHERE CAST(created_at AS DATE) = $D), 0) AS day_total_amount,
             coalesce(sum(coalesce(paid_amount, 0)) FILTER (WHERE CAST(created_at AS DATE) = $D), 0) AS day_paid_amount
      FROM bookings)
SELECT $D AS stat_date, employees::BIGINT AS employees, active_employees::BIGINT AS active_employees,
       customers::BIGINT AS customers, rooms::BIGINT AS rooms, occupied_rooms::BIGINT AS occupied_rooms,
       {sql_percent("occupied_rooms", "rooms")} AS occupancy_rate, total_orders::BIGINT AS total_orders,
       day_orders::BIGINT AS day_orders, day_reserved::BIGINT AS day_reserved, day_checked_in::BIGINT AS day_checked_in,
       day_completed::BIGINT AS day_completed, day_total_amount::DECIMAL(20,2) AS day_total_amount,
       day_paid_amount::DECIMAL(20,2) AS day_paid_amount
FROM s, g, r, b
""",
    D=AS_OF,
)


def chart_series(spark: SparkSession, data_dir: str, as_of=AS_OF, charts: Sequence[str] = ops.CHARTS, start=None, end=None) -> DataFrame:
    """Label and value series of the dashboard charts in one long table; an unknown chart name is an error.

    ``start`` and ``end`` bound the days of the revenue trend.
    """
    if isinstance(charts, str):
        charts = (charts,)
    c = Catalog(spark, data_dir)
    return ops.chart_series(c.employees, c.departments, c.bookings, c.rooms, c.customers, as_of, charts, start, end)


CHART_SERIES_SQL = render_sql(
    f"""
WITH ed AS (SELECT d.department_name AS label,
                   (SELECT count(*) FROM employees e WHERE e.department_id = d.department_id AND e.status = '在职') AS value
            FROM departments d),
os AS (SELECT order_status AS label, count(*) AS value FROM bookings GROUP BY 1),
rt AS (SELECT room_type AS label, count(*) AS value FROM rooms GROUP BY 1),
rv AS (SELECT strftime(CAST(created_at AS DATE), '%Y-%m-%d') AS label, sum(total_amount) AS value FROM bookings GROUP BY 1),
ct AS (SELECT strftime(d, '%Y-%m-%d') AS label, count(*) AS value
       FROM (SELECT CAST({sql_timestamp("created_at")} AS DATE) AS d FROM customers) WHERE d >= $D - INTERVAL 7 DAY GROUP BY 1)
SELECT 'employee_dept' AS chart, CAST(row_number() OVER (ORDER BY value DESC, label NULLS FIRST) AS INTEGER) AS position, label, value::DECIMAL(20,2) AS value FROM ed
UNION ALL SELECT 'order_status', CAST(row_number() OVER (ORDER BY label NULLS FIRST) AS INTEGER), label, value::DECIMAL(20,2) FROM os
UNION ALL SELECT 'room_type', CAST(row_number() OVER (ORDER BY value DESC, label NULLS FIRST) AS INTEGER), label, value::DECIMAL(20,2) FROM rt
UNION ALL SELECT 'revenue_trend', CAST(row_number() OVER (ORDER BY label NULLS FIRST) AS INTEGER), label, value::DECIMAL(20,2) FROM rv
UNION ALL SELECT 'customer_trend', CAST(row_number() OVER (ORDER BY label NULLS FIRST) AS INTEGER), label, value::DECIMAL(20,2) FROM ct
""",
    D=AS_OF,
)


def full_report(spark: SparkSession, data_dir: str, as_of=AS_OF, stat_date=None) -> DataFrame:
    """Nested report: dashboard, staff, booking, guest, room and revenue sections and four chart series."""
    c = Catalog(spark, data_dir)
    return ops.full_report(c.employees, c.departments, c.customers, c.rooms, c.bookings, as_of, stat_date)


def export_report(
    spark: SparkSession,
    data_dir: str,
    export_type: str = "json",
    as_of=AS_OF,
    stat_date=None,
    export_time=NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the day's dashboard as a JSON document (``json``) or a plain-text digest (``summary``).

    The document is written to a new folder and returned as ``(export_time,
    report)`` read back from it. An unknown export type is an error.
    """
    if export_type not in ops.EXPORT_TYPES:
        raise ValueError(f"unknown export type: {export_type!r}")
    c = Catalog(spark, data_dir)
    stat_date = stat_date or as_of
    dash = ops.dashboard_summary(c.employees, c.customers, c.rooms, c.bookings, stat_date)
    if export_type == "json":
        doc = ops.report_json(dash, export_time)
    else:
        doc = ops.report_text(dash, reports.customer_summary(c.customers, stat_date), export_time)
    folder = run_folder(spark, f"export_report_{export_type}", out_dir)
    doc.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/record")
    written = spark.read.parquet(f"{folder}/record")
    written.select("report").write.mode("errorifexists").text(f"{folder}/document")
    return written


def export_report_json(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The day's dashboard as one JSON document stamped with the export time."""
    return export_report(spark, data_dir, "json", **params)


def export_report_text(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """A four-part plain-text digest of staff, guests, rooms and bookings with revenue."""
    return export_report(spark, data_dir, "summary", **params)
