"""Operators over raw text lines (``value`` column)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from sway.sources.influence_file import parse_object

# Variants keep apart what is a string and what a number in the file.
CHECKIN = StructType().add("business_id", VariantType()).add("time", MapType(StringType(), VariantType()))
HOUR_NAME = "^(Mon|Tue|Wed|Thu|Fri|Sat|Sun)-([0-9]|[01][0-9]|2[0-3])$"


def filter_lines(lines: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Lines satisfying ``predicate``; every line when it is None."""
    return lines if predicate is None else lines.where(predicate)


def line_count(lines: DataFrame) -> DataFrame:
    """One row ``lines``: the number of rows, 0 for empty input.

    A global count is a partial aggregate: each task counts its own lines
    and only the per-task counts are combined.
    """
    return lines.agg(F.count(F.lit(1)).alias("lines"))


def parse_checkins(lines: DataFrame) -> DataFrame:
    """Every distinct line with its ``business_id`` and ``time``, which are null unless the line is valid.

    A valid line is one JSON object with a non-empty string ``business_id`` and an object ``time``.
    """
    parsed = filter_lines(lines, F.col("value").isNotNull()).select("value").distinct().withColumn("_c", parse_object("value", CHECKIN))
    name = F.when(F.schema_of_variant("_c.business_id") == "STRING", F.try_variant_get("_c.business_id", "$", "string"))
    valid = (name != "") & F.col("_c.time").isNotNull()
    return parsed.select("value", F.when(valid, name).alias("business_id"), F.when(valid, F.col("_c.time")).alias("time"))


def checkin_hours(parsed: DataFrame) -> DataFrame:
    """``business_id, weekday, hour, checkins`` summed over valid lines; entries that name no hour or count are skipped."""
    entries = filter_lines(parsed, F.col("business_id").isNotNull()).select("business_id", F.explode("time").alias("name", "count"))
    whole = F.when(F.schema_of_variant("count") == "BIGINT", F.try_variant_get("count", "$", "long"))
    return entries.where(F.col("name").rlike(HOUR_NAME)).select(
        "business_id", F.substring("name", 1, 3).alias("weekday"), F.substring("name", 5, 2).cast("int").alias("hour"), whole.alias("n"),
    ).where("n > 0").groupBy("business_id", "weekday", "hour").agg(F.sum("n").alias("checkins"))
