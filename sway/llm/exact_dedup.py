"""Exact deduplication that no group of copies can slow down.

Copies are combined in three steps, each of which compares whole texts: within
a partition, within a salt (a share of the partitions), and over all salts.  A
text that makes up a third of the corpus therefore reaches the last step as
one row per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sway.llm.storage import written
from sway.operators.skew import salted_join

SALTS = 64


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def combine(docs: DataFrame, keys: list[str], winners: Callable[[bool], list[Column]]) -> DataFrame:
    """Combine rows of equal ``keys`` locally, by salt, and globally.

    ``winners(first)`` are the aggregates; with ``first`` they read rows, else earlier winners.  Spark runs each
    ``groupBy`` within the partitions before it shuffles, which is the local step.
    """
    salted = docs.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
    return salted.groupBy("_salt", *keys).agg(*winners(True)).groupBy(*keys).agg(*winners(False))


def copy_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group of every document of ``docs`` (``doc_id``, ``text``): ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are copies if they are equal as they stand; null counts as empty.  Of a group, the largest ``doc_id`` stays,
    and one row of it if that row is repeated.  A null ``doc_id`` stays only if its group has no other.
    ``digest`` may clash: texts that share a digest are told apart by their content.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", "text", digest(F.col("text")).alias("text_sha256"))

    def winners(first: bool) -> list[Column]:
        return [F.max("doc_id" if first else "keep_id").alias("keep_id"), (F.count(F.lit(1)) if first else F.sum("group_size")).alias("group_size")]

    combined = combine(texts, ["text_sha256", "text"], winners)
    groups, keys = written(combined.drop("text"), "copy_groups"), ["text_sha256"]
    if not groups.groupBy("text_sha256").count().where("count > 1").isEmpty():
        groups, keys = combined, ["text_sha256", "text"]
    again = Window.partitionBy(*keys, "doc_id").orderBy("doc_id")
    rows = texts.select("doc_id", *keys).withColumn("_again", F.row_number().over(again))
    return salted_join(rows, groups, keys, "group_size", "doc_id").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_again") == 1)).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One whole row of ``docs`` per text: the one with the largest ``doc_id``, in the columns of ``docs``.

    A null text counts as a copy of the empty one.
    """
    keyed = docs.select(
        F.struct("*").alias("_row"), F.struct("doc_id").alias("_id"),
        F.coalesce("text", F.lit("")).alias("_text")).withColumn("_digest", sha256(F.col("_text")))

    def winners(first: bool) -> list[Column]:
        return [F.max_by("_row", "_id").alias("_row"), F.max("_id").alias("_id")]

    return combine(keyed, ["_digest", "_text"], winners).select("_row.*")
