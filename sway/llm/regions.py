"""Compare documents within regions, in tasks of bounded size.

A region has residents and visitors.  Residents are compared with all others, visitors only with residents.  Rows are
``region, resident, id, weight``; the weight stands for the memory that a document needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a region's residents may weigh in a task: their shingles, and as much again as this many for each document.
REGION_WEIGHT, DOCUMENT_WEIGHT = 1 << 20, 500


def in_blocks(placed: DataFrame, limit: int = REGION_WEIGHT) -> DataFrame:
    """``placed`` with regions whose residents weigh ``_load`` dealt out in blocks, each of which is a region that others visit."""
    blocks = F.ceil(F.col("_load") / limit).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(1)), blocks).cast("int")
    dealt = placed.withColumn("_own", own).withColumn("_block", F.explode(F.sequence(F.when(F.col("resident"), F.col("_own")).otherwise(0), blocks - 1)))
    return dealt.select(F.xxhash64("region", "_block").alias("region"), (F.col("resident") & (F.col("_block") == F.col("_own"))).alias("resident"), "id", "weight")


def in_tasks(placed: DataFrame, limit: int) -> DataFrame:
    """``placed`` rows with a ``part`` of their region: visitors are dealt out, and residents are in each part."""
    loads = placed.where("not resident").groupBy("region").agg(F.ceil(F.sum("weight") / limit).cast("int").alias("_parts"))
    dealt = placed.join(loads, "region", "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    last = F.col("_parts") - 1
    return dealt.withColumn("part", F.explode(F.when(F.col("resident"), F.sequence(F.lit(0), last)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int"))))).drop("_parts")


def region_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of each region's part in turn."""

    def rows() -> Iterator[dict]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                yield from batch.slice(at, 256).to_pylist()

    for _, group in groupby(rows(), lambda r: (r["region"], r["part"])):
        yield [*group]


def compared(placed: DataFrame, known: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to each part of a region, with what is ``known`` of its documents."""
    whole = placed.join(known, "id").repartition("region", "part").sortWithinPartitions("region", "part")
    return whole.mapInArrow(function, schema)


def shared_weights(ends: np.ndarray, hashes: np.ndarray, chosen: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Weight of the shingles that each set shares with each ``chosen`` one; each counts as 1 without ``weights``."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    number = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
    often = np.flatnonzero(np.bincount(number) > 1)
    column = np.full(number[-1] + 1 if len(number) else 0, -1)
    column[often] = np.arange(len(often))
    row, column = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[order], column[number]
    value = np.ones(len(order), np.float32) if weights is None else np.sqrt(weights[order], dtype=np.float32)
    total = np.zeros((len(ends) - 1, len(chosen)), np.float32)
    by_column = np.searchsorted(column[column >= 0], np.arange(0, len(often) + 4096, 4096))
    row, value, column = row[column >= 0], value[column >= 0], column[column >= 0]
    for a, b in zip(by_column, by_column[1:]):
        held = np.zeros((len(ends) - 1, min(4096, len(often))), np.float32)
        held[row[a:b], column[a:b] & 4095] = value[a:b]
        total += held @ held[chosen].T
    return total


def star(ids: list, kind: pa.DataType, at_home: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    """Links ``a, b`` that connect what ``linked`` (each document with each of those ``at_home``) connects: one for each document at most."""
    names, before, n = np.arange(len(ids)), None, len(ids)
    while before is None or (names != before).any():
        before = names.copy()
        names[at_home] = np.minimum(names[at_home], np.where(linked, names[:, None], n).min(axis=0, initial=n))
        names = np.minimum(names, np.where(linked, names[at_home], n).min(axis=1, initial=n))
    moved = np.flatnonzero(names != np.arange(n))
    return pa.record_batch([pa.array([ids[i] for i in moved], kind), pa.array([ids[i] for i in names[moved]], kind)], ["a", "b"])
