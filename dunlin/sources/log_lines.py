"""The activity log as delimited text: eleven comma-separated fields in the log's column order.

An empty field is null where the log allows one. Ids and the age band are
digits, times are written ``2026-11-11 09:15:00.123456`` in UTC, and text is
taken as it is. A line that does not fit is malformed as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunlin.sources.tables import USER_LOG_SCHEMA

NULLABLE = ("brand_id", "age_range", "gender", "province")
NUMBER = r"^[0-9]+\z"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"


def _typed(field: T.StructField, text: Column) -> Column:
    if isinstance(field.dataType, T.StringType):
        return text
    if isinstance(field.dataType, T.TimestampType):
        return F.when(text.rlike(TIME), F.concat(text, F.lit("+00:00")).try_cast("timestamp"))
    return F.when(text.rlike(NUMBER), text.try_cast(field.dataType))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add the log's columns to rows with a ``line``, and ``malformed``; empty lines are skipped."""
    parts = F.split("line", ",", -1)
    rows = lines.filter("line <> ''").withColumn("_fields", parts)
    fits = F.size("_fields") == len(USER_LOG_SCHEMA)
    columns = {}
    for place, field in enumerate(USER_LOG_SCHEMA):
        text = F.try_element_at("_fields", F.lit(place + 1))
        value = _typed(field, text)
        if field.name in NULLABLE:
            fits = fits & ((text == "") | value.isNotNull())
            value = F.when(text != "", value)
        elif field.name != "action":
            fits = fits & value.isNotNull()
        columns[field.name] = value
    return rows.withColumns({**columns, "malformed": ~fits}).drop("_fields")
