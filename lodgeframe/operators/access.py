"""Page entitlements by department, re-aimed as table jobs.

The grant table is a fixed list of (department, page) pairs, so joining it by
broadcast is bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.vocab import ADMIN_ROLE, DEPARTMENT_PAGES, EMPLOYED, OPEN_PAGES


def grants(spark: SparkSession) -> DataFrame:
    """``(department_name, page)`` for every page granted to a department."""
    rows = [(dept, page) for dept, pages in DEPARTMENT_PAGES.items() for page in pages]
    return spark.createDataFrame(rows, "department_name string, page string")


def audit_access(access_log: DataFrame) -> DataFrame:
    """Each access-log row marked allowed or denied; matching is exact, case and spaces included."""
    g = F.broadcast(grants(access_log.sparkSession).select(F.col("department_name").alias("_d"), F.col("page").alias("_p"), F.lit(True).alias("_g")))
    j = access_log.join(g, (F.col("department_name") == F.col("_d")) & (F.col("page") == F.col("_p")), "left")
    allowed = (
        F.coalesce(F.col("role") == ADMIN_ROLE, F.lit(False))
        | F.coalesce(F.col("page").isin(list(OPEN_PAGES)), F.lit(False))
        | F.col("_g").isNotNull()
    )
    return j.select("logged_at", "username", "role", "department_name", "page", allowed.alias("allowed"))


def employee_entitlements(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Sorted granted pages of every employed staff member through their department's name."""
    spark = employees.sparkSession
    per_dept = grants(spark).groupBy("department_name").agg(F.sort_array(F.collect_list("page")).alias("_pages"))
    depts = departments.select(F.col("department_id").alias("_d"), "department_name")
    staff = employees.where(F.col("status") == EMPLOYED).join(F.broadcast(depts), F.col("department_id") == F.col("_d"), "left")
    j = staff.join(F.broadcast(per_dept.withColumnRenamed("department_name", "_dn")), F.col("department_name") == F.col("_dn"), "left")
    pages = F.coalesce(F.col("_pages"), F.array().cast("array<string>"))
    return j.select("employee_id", "username", "department_name", pages.alias("pages"))
