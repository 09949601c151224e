"""The review table as an upsert by ``review_id``.

Every delivered row is appended to a version table by the file sink, whose
commit log makes each micro-batch land exactly once.  :func:`current_reviews`
reads, per ``review_id``, the newest version: an older one can never overwrite
it, whatever the batch sizes, order, re-deliveries or restarts.  The stream
itself keeps no state, so a batch costs what it holds, however long the history.

:func:`compact` folds the version table into a snapshot with one row per
review, for readers that come often; :func:`upsert_batch` merges later versions
into a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sway import schemas
from sway.operators.reviews import latest_versions
from sway.streaming.ratings import read_review_stream


def start_upsert_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                        fmt: str = "parquet", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start merging the reviews arriving in ``source`` into the table at ``table_dir``."""
    return (
        read_review_stream(spark, source, fmt, max_files_per_trigger)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .queryName("sway_review_upsert")
        .start()
    )


def current_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every review in its newest delivered version, with the export's columns."""
    versions = spark.read.schema(schemas.REVIEWS).parquet(table_dir)
    return latest_versions(versions).select(*schemas.REVIEWS.fieldNames())


def compact(spark: SparkSession, table_dir: str, snapshot_dir: str) -> DataFrame:
    """Write the current reviews as a snapshot in the new folder ``snapshot_dir``."""
    current_reviews(spark, table_dir).write.parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)


def upsert_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch form of the upsert: the newer version of every review wins."""
    cols = schemas.REVIEWS.fieldNames()
    return latest_versions(current.select(*cols).unionByName(batch.select(*cols))).select(*cols)

