"""Audit of the five core tables against their declared constraints.

Foreign keys are declared but were never enforced, so orphans are normal;
this audit lists every violation as ``(table_name, row_key, rule)``. NULL
passes enum and unique rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.sources.schemas import KEYS
from lodgeframe.vocab import EMPLOYED, GENDERS, ORDER_STATES, PAYMENT_STATES, TERMINATED

REQUIRED = {
    "departments": ["department_name"],
    "employees": ["employee_name"],
    "customers": ["name", "phone", "id_card"],
    "rooms": ["room_type"],
    "bookings": ["customer_id", "room_number", "check_in_date", "check_out_date", "days", "total_amount"],
}
ENUMS = {
    "employees": {"gender": GENDERS, "status": (EMPLOYED, TERMINATED)},
    "bookings": {"payment_status": PAYMENT_STATES, "order_status": ORDER_STATES},
}
UNIQUE = {"departments": ["department_name"], "employees": ["username"]}
# (table, column) -> (referenced table, referenced key)
FOREIGN = {
    ("employees", "department_id"): ("departments", "department_id"),
    ("bookings", "customer_id"): ("customers", "id"),
    ("bookings", "room_number"): ("rooms", "room_number"),
    ("bookings", "employee_id"): ("employees", "employee_id"),
}

#: Rows whose keys one task groups.
KEYS_AT_ONCE = 500_000


def _violations(df: DataFrame, table: str, rule: str) -> DataFrame:
    key = KEYS[table]
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.lit(rule).alias("rule"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that more than one row holds.

    Every row tends to have a key of its own, and ids compress so well that
    tasks sized by their bytes would hold millions of them. The keys are
    therefore dealt over as many tasks as their number asks for.
    """
    tasks = 1 + df.count() // KEYS_AT_ONCE
    return df.select(key).repartition(tasks, key).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")


def _orphan_values(tables: dict[str, DataFrame], table: str, col: str) -> DataFrame:
    """Distinct non-NULL values of ``table.col`` that the referenced key does not hold."""
    ref, ref_key = FOREIGN[(table, col)]
    used = tables[table].select(F.col(col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return used.join(tables[ref].select(F.col(ref_key).alias("_v")), "_v", "left_anti")


def _row_rules(tables: dict[str, DataFrame], table: str) -> DataFrame | None:
    """Every per-row violation of one table (required columns, enums, foreign keys) from a single scan.

    Each row gets the array of rules it breaks, which is exploded; foreign
    keys join the small sets of orphan values found beforehand, so the table
    itself is read once for all of its row rules.
    """
    df = tables[table]
    checks: list[tuple] = []
    for c in REQUIRED.get(table, []):
        checks.append((F.col(c).isNull(), f"not_null:{c}"))
    for c, allowed in ENUMS.get(table, {}).items():
        checks.append((F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)), f"enum:{c}"))
    for (t, c) in FOREIGN:
        if t != table:
            continue
        flag = f"_orphan_{c}"
        orphans = _orphan_values(tables, t, c).select(F.col("_v").alias(f"_o_{c}"), F.lit(True).alias(flag))
        df = df.join(orphans, F.col(c) == F.col(f"_o_{c}"), "left")
        checks.append((F.col(flag).isNotNull(), f"foreign_key:{c}"))
    if not checks:
        return None
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for cond, rule in checks]))
    key = KEYS[table]
    return df.select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.explode(broken).alias("rule")
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct ``(table_name, row_key, rule)`` violation over the five core tables.

    Per-row rules of a table are evaluated in one pass over it; key rules are
    one aggregate per key. Foreign keys are checked on distinct referencing
    values first (a partial aggregation), so only orphan values, never the
    busiest keys, are joined back to the referencing rows.
    """
    parts: list[DataFrame] = []
    for table in KEYS:
        rows = _row_rules(tables, table)
        if rows is not None:
            parts.append(rows)
    for table, key in KEYS.items():
        parts.append(_violations(repeated_keys(tables[table], key), table, "primary_key"))
    for table, cols in UNIQUE.items():
        for c in cols:
            shared = tables[table].where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            rows = tables[table].join(shared.select(c), c, "left_semi")
            parts.append(_violations(rows, table, f"unique:{c}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
