"""Job defaults, run folders and SQL building blocks shared by the jobs.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults,
reads the feeds it needs from ``data_dir`` and returns a DataFrame. Jobs that
produce new table snapshots write them under a fresh run folder and return the
rows read back from storage, which also cuts the lineage for later stages.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Default business day of the jobs: the day the booking request batch arrives.
AS_OF = _dt.date(2024, 12, 20)
NOW = _dt.datetime(2024, 12, 20, 23, 59, 59)
# Default range of nights for the occupancy calendars.
NIGHTS_START = _dt.date(2024, 12, 1)
NIGHTS_END = _dt.date(2025, 1, 15)

OUTPUT_CONF = "spark.lodgeframe.output.dir"


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder for written snapshots.

    An explicit ``out_dir`` wins, then the ``spark.lodgeframe.output.dir``
    setting, then the session's checkpoint folder (``spark.checkpoint.dir``),
    which on a cluster names shared storage every executor can reach.
    """
    if out_dir:
        return out_dir.rstrip("/")
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/lodgeframe"
    raise ValueError(f"no output folder: pass out_dir, set {OUTPUT_CONF} or spark.checkpoint.dir")


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job``; runs never overwrite each other or their inputs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark, out_dir)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, path: str, **numbers: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return it read back from storage.

    ``numbers`` are aggregates to report about the rows, such as
    ``changed="count_if(changed)"``. They are observed while the rows are
    written, so nothing is read twice, then logged and put beside the folder as
    ``<path>_report``.
    """
    seen = Observation() if numbers else None
    counted = df.observe(seen, *[F.expr(n).cast("bigint").alias(name) for name, n in numbers.items()]) if seen else df
    counted.write.mode("errorifexists").parquet(path)
    if seen:
        found = seen.get
        log.info("%s: %s", path, found)
        report = df.sparkSession.range(1).select(*[F.lit(found[n]).cast("bigint").alias(n) for n in numbers])
        report.coalesce(1).write.mode("errorifexists").json(f"{path}_report")
    return df.sparkSession.read.parquet(path)


def write_outcomes(outcomes: DataFrame, folder: str) -> DataFrame:
    """Write one outcome row per request to ``<folder>/outcomes`` and report how many requests there were and how many applied."""
    return write_parquet(outcomes, f"{folder}/outcomes", requests="count(*)", applied="count_if(accepted)")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; lineage is cut there with ``DataFrame.checkpoint``."""
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise ValueError("spark.checkpoint.dir is not set; iterative jobs need shared checkpoint storage")
    return checkpoint


# --- SQL building blocks for the DuckDB statements of the reports -------------
# Leading or trailing white space, Unicode separators included.
SQL_EDGE_SPACE = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"


def sql_utrim(x: str) -> str:
    return f"regexp_replace({x}, {SQL_EDGE_SPACE}, '', 'g')"


def sql_date(x: str) -> str:
    """Date from ``YYYY-MM-DD`` or ``YYYY/MM/DD`` text, NULL otherwise."""
    t = sql_utrim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN CAST(try_strptime(replace({t}, '/', '-'), '%Y-%m-%d') AS DATE) END)"
    )


def sql_timestamp(x: str) -> str:
    t = sql_utrim(x)
    time = "([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9}){0,2})?"
    once = f"regexp_replace({t}, '([.][0-9]+)[.][0-9]+$', '\\1')"
    pattern = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{time}|[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}{time}"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{pattern}') "
        f"THEN TRY_CAST(replace(replace({once}, '/', '-'), 'T', ' ') AS TIMESTAMP) END)"
    )


def sql_percent(part_cents: str, whole_cents: str) -> str:
    """``part / whole * 100`` half-even to 2 places as DOUBLE, 0 when whole is 0; integer inputs."""
    p = f"(CAST({part_cents} AS HUGEINT) * 10000)"
    q = f"CAST({whole_cents} AS HUGEINT)"
    d = f"(abs({p}) // abs({q}))"
    m = f"(abs({p}) % abs({q}))"
    up = f"(CASE WHEN 2 * {m} > abs({q}) THEN 1 WHEN 2 * {m} < abs({q}) THEN 0 ELSE {d} % 2 END)"
    return f"(CASE WHEN coalesce({q}, 0) = 0 THEN 0.0 ELSE CAST(sign({p}) * sign({q}) * ({d} + {up}) AS DOUBLE) / 100.0 END)"


def sql_cents_ratio(total_cents: str, count: str) -> str:
    """``total / count`` in cents rounded half away from zero, as DECIMAL(20,2); 0 when count is 0."""
    p = f"CAST({total_cents} AS HUGEINT)"
    q = f"CAST({count} AS HUGEINT)"
    r = f"((2 * abs({p}) + abs({q})) // (2 * abs({q})))"
    return f"(CASE WHEN coalesce({q}, 0) = 0 THEN CAST(0 AS DECIMAL(20,2)) ELSE CAST(CAST(sign({p}) * sign({q}) * {r} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END)"


def sql_avg_cents(col: str, scale: int = 100) -> str:
    """Average of non-NULL values rounded half away from zero to cents as DECIMAL(14,2); NULL if none."""
    total = f"sum(CAST(round({col} * {scale}) AS HUGEINT))"
    n = f"count({col})"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST({sql_cents_ratio(total, n)} AS DECIMAL(14,2)) END)"


def sql_literal(value) -> str:
    if isinstance(value, _dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, _dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def render_sql(sql: str, **params) -> str:
    """Fill ``$NAME`` tokens with SQL literals, longest names first."""
    for name in sorted(params, key=len, reverse=True):
        sql = sql.replace("$" + name, sql_literal(params[name]))
    return sql
