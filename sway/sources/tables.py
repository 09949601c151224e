"""Scans of the review site's exports with declared schemas.

The exports arrive as Parquet tables (one folder or file per table), as
JSON lines or, for the raw line files, as text.  Reading with a declared schema skips inference, keeps column
types stable between deliveries and lets Parquet prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sway import schemas
from sway.sources.influence_file import parse_object


def table_path(base_dir: str, name: str, extension: str = "parquet") -> str:
    """Path of table ``name`` inside a folder of exports."""
    return os.path.join(base_dir, f"{name}.{extension}")


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Scan ``path`` in format ``fmt``; infer the schema only when none is given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan JSON lines (any Hadoop URI), inferring the schema when it is None."""
    return read_table(spark, path, schema, fmt="json")


def read_objects(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a JSON-lines export; lines that aren't exactly one JSON object, such as trailers, are skipped."""
    return spark.read.text(path).select(parse_object("value", schema).alias("_row")).where(F.col("_row").isNotNull()).select("_row.*")


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The review export, typed by :data:`sway.schemas.REVIEWS`."""
    return read_table(spark, path, schemas.REVIEWS, fmt)


def read_reviewers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The reviewer profile export, typed by :data:`sway.schemas.REVIEWERS`."""
    return read_table(spark, path, schemas.REVIEWERS, fmt)


def read_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Raw text lines as ``value``; ``fmt='parquet'`` for a table of lines."""
    if fmt == "text":
        return spark.read.text(path)
    return read_table(spark, path, schemas.LINES, fmt)


class TableFolder:
    """A folder holding the exports as ``<name>.parquet``, else as ``<name>.json`` or, for lines, ``<name>.txt``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def path(self, name: str, extension: str = "parquet") -> str:
        return table_path(self.base_dir, name, extension)

    def _read(self, name: str, schema, other) -> DataFrame:
        """Table ``name``, or what ``other`` reads if the folder has no Parquet table of that name."""
        try:
            return read_table(self.spark, self.path(name), schema)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return other()

    def reviews(self) -> DataFrame:
        return self._read("reviews", schemas.REVIEWS, lambda: read_objects(self.spark, self.path("reviews", "json"), schemas.REVIEWS))

    def reviewers(self) -> DataFrame:
        return self._read("reviewers", schemas.REVIEWERS, lambda: read_objects(self.spark, self.path("reviewers", "json"), schemas.REVIEWERS))

    def lines(self, name: str) -> DataFrame:
        """``checkin_lines``, ``influence_lines`` or ``training_lines``."""
        return self._read(name, schemas.LINES, lambda: read_lines(self.spark, self.path(name, "txt")))
