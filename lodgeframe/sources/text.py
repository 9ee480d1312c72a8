"""Tables delivered as CSV or JSON text, read with their declared schema and without losing or changing a value.

The CSV form has a header line and doubles quotes inside quoted values. A value
that isn't there is NULL, ``""`` is an empty text, and line breaks may stand
inside quotes. JSON has one object per line; a missing field is NULL. Times are
written without a zone and with microseconds in both.

Reading stops at a value that doesn't fit its column instead of making it NULL,
and at a CSV header that differs from the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV = _TIMES | {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# What an unquoted empty value is read as before it becomes NULL. It must differ from
# every text, so it is made of code points that Unicode keeps free of characters.
_ABSENT = "\uffff\ufffe"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A file or folder of CSV text. Line breaks inside values keep a file from being split, so deliver many files."""
    options = _CSV | {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST", "nullValue": _ABSENT, "emptyValue": "", "maxCharsPerColumn": "-1"}
    return spark.read.schema(schema).options(**options).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A file or folder of JSON text with one object per line."""
    return spark.read.schema(schema).options(**_TIMES, mode="FAILFAST").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write text that :func:`read_csv` reads back unchanged."""
    df.write.mode("errorifexists").options(**_CSV, nullValue="", emptyValue='""', quoteAll="false", escapeQuotes="true").csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write text that :func:`read_json` reads back unchanged."""
    df.write.mode("errorifexists").options(**_TIMES, ignoreNullFields="true").json(path)
