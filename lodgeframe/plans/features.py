"""Audit, entitlement, forecast, manifest, identity and approximate-count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeframe.operators import access, approx, identity, manifest, quality, weather
from lodgeframe.plans.common import NIGHTS_END, NIGHTS_START, NOW, run_folder
from lodgeframe.sources.tables import Catalog
from lodgeframe.vocab import ACTIVE_STATES, DEPARTMENT_PAGES


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of the declared keys, required columns, enums, unique columns and foreign keys."""
    c = Catalog(spark, data_dir)
    return quality.check_constraints({t: c.table(t) for t in ("departments", "employees", "customers", "rooms", "bookings")})


def _constraints_sql() -> str:
    parts = []
    for table, cols in quality.REQUIRED.items():
        key = quality.KEYS[table]
        for col in cols:
            parts.append(f"SELECT '{table}', CAST({key} AS VARCHAR), 'not_null:{col}' FROM {table} WHERE {col} IS NULL")
    for table, enums in quality.ENUMS.items():
        key = quality.KEYS[table]
        for col, allowed in enums.items():
            vals = ", ".join(f"'{v}'" for v in allowed)
            parts.append(f"SELECT '{table}', CAST({key} AS VARCHAR), 'enum:{col}' FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN ({vals})")
    for table, key in quality.KEYS.items():
        parts.append(f"SELECT '{table}', CAST({key} AS VARCHAR), 'primary_key' FROM {table} GROUP BY {key} HAVING count(*) > 1")
    for table, cols in quality.UNIQUE.items():
        key = quality.KEYS[table]
        for col in cols:
            parts.append(
                f"SELECT '{table}', CAST({key} AS VARCHAR), 'unique:{col}' FROM {table} WHERE {col} IN "
                f"(SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"
            )
    for (table, col), (ref, ref_key) in quality.FOREIGN.items():
        key = quality.KEYS[table]
        parts.append(
            f"SELECT '{table}', CAST({key} AS VARCHAR), 'foreign_key:{col}' FROM {table} t WHERE {col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.{ref_key} = t.{col})"
        )
    body = "\nUNION\n".join(parts)
    return f"SELECT col0 AS table_name, col1 AS row_key, col2 AS rule FROM ({body}) AS v(col0, col1, col2)"


CHECK_CONSTRAINTS_SQL = _constraints_sql()


def audit_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each access-log request marked allowed or denied under the department page grants."""
    return access.audit_access(Catalog(spark, data_dir).access_log)


_GRANTS_VALUES = ", ".join(f"('{d}', '{p}')" for d, pages in DEPARTMENT_PAGES.items() for p in pages)

AUDIT_ACCESS_SQL = f"""
WITH g(department_name, page) AS (VALUES {_GRANTS_VALUES})
SELECT a.logged_at, a.username, a.role, a.department_name, a.page,
       coalesce(a.role = 'admin', false) OR coalesce(a.page IN ('dashboard', 'weather', 'theme'), false)
       OR EXISTS (SELECT 1 FROM g WHERE g.department_name = a.department_name AND g.page = a.page) AS allowed
FROM access_log a
"""


def employee_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages every employed staff member may open through their department."""
    c = Catalog(spark, data_dir)
    return access.employee_entitlements(c.employees, c.departments)


EMPLOYEE_ENTITLEMENTS_SQL = f"""
WITH g(department_name, page) AS (VALUES {_GRANTS_VALUES}),
gp AS (SELECT department_name, list_sort(list(page)) AS pages FROM g GROUP BY 1)
SELECT e.employee_id, e.username, d.department_name, coalesce(gp.pages, CAST([] AS VARCHAR[])) AS pages
FROM employees e LEFT JOIN departments d ON d.department_id = e.department_id
LEFT JOIN gp ON gp.department_name = d.department_name
WHERE e.status = '在职'
"""


def flatten_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city forecast day of the stored weather payloads."""
    return weather.flatten_forecasts(Catalog(spark, data_dir).forecasts)


def _day(field: str) -> str:
    return f"json_extract_string(d, '$.{field}')"


def _int_text_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


_FORECAST_DAYS = """
WITH f AS (SELECT forecast_id, city, payload FROM forecasts WHERE json_valid(payload)),
ok AS (SELECT * FROM f WHERE json_type(payload, '$.code') = 'VARCHAR' AND json_extract_string(payload, '$.code') = '200'),
d AS (SELECT forecast_id, city, CAST(g.i AS INTEGER) AS position, json_extract(payload, '$.daily[' || g.i || ']') AS d
      FROM ok, generate_series(0, CAST(coalesce(json_array_length(payload, '$.daily'), 0) AS BIGINT) - 1) AS g(i))
"""

FLATTEN_FORECASTS_SQL = (
    _FORECAST_DAYS
    + f"""
SELECT forecast_id, city, position, {_day("fxDate")} AS fx_date, {_day("textDay")} AS text_day,
       {_day("textNight")} AS text_night, {_int_text_sql(_day("tempMin"))} AS temp_min, {_int_text_sql(_day("tempMax"))} AS temp_max,
       {_day("humidity")} AS humidity, {_day("windDirDay")} AS wind_dir_day, {_day("windScaleDay")} AS wind_scale_day,
       {_day("sunrise")} AS sunrise, {_day("sunset")} AS sunset
FROM d
"""
)


def classify_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather icon class and a month-day-weekday label for each forecast day."""
    return weather.classify_forecasts(weather.flatten_forecasts(Catalog(spark, data_dir).forecasts))


def _icon_sql(x: str) -> str:
    from lodgeframe.vocab import WEATHER_ICON_DEFAULT, WEATHER_ICON_RULES

    whens = " ".join(
        "WHEN " + " OR ".join(f"coalesce(strpos({x}, '{n}') > 0, false)" for n in needles) + f" THEN '{icon}'"
        for needles, icon in WEATHER_ICON_RULES
    )
    return f"(CASE {whens} ELSE '{WEATHER_ICON_DEFAULT}' END)"


def _label_sql(x: str) -> str:
    from lodgeframe.plans.common import sql_date
    from lodgeframe.vocab import WEEKDAY_NAMES

    d = sql_date(x)
    names = "[" + ", ".join(f"'{n}'" for n in WEEKDAY_NAMES) + "]"
    return f"(CASE WHEN {d} IS NOT NULL THEN CAST(month({d}) AS VARCHAR) || '月' || CAST(day({d}) AS VARCHAR) || '日 ' || {names}[dayofweek({d}) + 1] END)"


CLASSIFY_FORECASTS_SQL = (
    _FORECAST_DAYS
    + f"""
SELECT forecast_id, position, {_icon_sql(_day("textDay"))} AS icon, {_label_sql(_day("fxDate"))} AS label FROM d
"""
)


def build_manifest(spark: SparkSession, data_dir: str, generated_at=NOW, out_dir: str | None = None) -> DataFrame:
    """SHA-256 of every document, written as a manifest with its object count and generation time."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "build_manifest", out_dir)
    entries = manifest.object_hashes(manifest.documents_as_objects(c.documents))
    return manifest.write_manifest(entries, folder, generated_at)


BUILD_MANIFEST_SQL = "SELECT CAST(doc_id AS VARCHAR) AS path, sha256(coalesce(text, '')) AS sha256 FROM documents"


def guest_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest records linked by a shared trimmed phone or ID card, grouped into connected components."""
    return identity.duplicate_groups(Catalog(spark, data_dir).customers)


def approx_occupied_rooms_by_night(
    spark: SparkSession, data_dir: str, start=NIGHTS_START, end=NIGHTS_END, active=ACTIVE_STATES
) -> DataFrame:
    """Estimated distinct occupied rooms for every night of a range."""
    return approx.approx_occupied_rooms_by_night(Catalog(spark, data_dir).bookings, start, end, active)


def approx_distinct_guests_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct guests booking on each creation day."""
    return approx.approx_distinct_guests_by_day(Catalog(spark, data_dir).bookings)
