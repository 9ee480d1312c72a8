"""Stored weather payloads turned into forecast-day rows and display labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeframe.functions import parse_text_date
from lodgeframe.vocab import WEATHER_ICON_DEFAULT, WEATHER_ICON_RULES, WEEKDAY_NAMES

# JSON keys of one forecast day and the column each becomes.
DAY_FIELDS = {
    "fxDate": "fx_date",
    "textDay": "text_day",
    "textNight": "text_night",
    "tempMin": "temp_min",
    "tempMax": "temp_max",
    "humidity": "humidity",
    "windDirDay": "wind_dir_day",
    "windScaleDay": "wind_scale_day",
    "sunrise": "sunrise",
    "sunset": "sunset",
}

# One forecast day with every leaf read as text; a JSON number becomes its text.
DAY_ARRAY = "array<struct<" + ", ".join(f"{k}: string" for k in DAY_FIELDS) + ">>"


def _int_text(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def flatten_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per forecast day of payloads that parse with ``code`` the JSON string "200"; position 0 is the fetch day.

    Payloads are parsed once into a VARIANT: cut-off text gives NULL, the
    type of ``code`` separates the string "200" from a number, and casting
    ``daily`` to an array of text fields turns numbers into their text.
    """
    parsed = forecasts.select("forecast_id", "city", F.try_parse_json("payload").alias("_v"))
    code = F.try_variant_get("_v", "$.code", "variant")
    ok = parsed.where(
        (F.schema_of_variant(code) == "STRING") & (F.try_variant_get("_v", "$.code", "string") == "200")
    )
    days = ok.select(
        "forecast_id", "city", F.posexplode(F.try_variant_get("_v", "$.daily", DAY_ARRAY)).alias("position", "_d")
    )
    cols = []
    for key, name in DAY_FIELDS.items():
        v = F.col(f"_d.{key}")
        cols.append((_int_text(v) if name in ("temp_min", "temp_max") else v).alias(name))
    return days.select("forecast_id", "city", F.col("position").cast("int").alias("position"), *cols)


def weather_icon(text_day: Column) -> Column:
    expr = None
    for needles, icon in WEATHER_ICON_RULES:
        cond = F.lit(False)
        for n in needles:
            cond = cond | F.coalesce(text_day.contains(n), F.lit(False))
        expr = F.when(cond, F.lit(icon)) if expr is None else expr.when(cond, F.lit(icon))
    return expr.otherwise(F.lit(WEATHER_ICON_DEFAULT))


def day_label(fx_date: Column) -> Column:
    """``<month>月<day>日 <weekday>`` without leading zeros; NULL when the text is not a date."""
    d = parse_text_date(fx_date)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(
        d.isNotNull(),
        F.concat(F.month(d).cast("string"), F.lit("月"), F.dayofmonth(d).cast("string"), F.lit("日 "), F.element_at(names, F.dayofweek(d))),
    )


def classify_forecasts(days: DataFrame) -> DataFrame:
    return days.select("forecast_id", "position", weather_icon(F.col("text_day")).alias("icon"), day_label(F.col("fx_date")).alias("label"))
