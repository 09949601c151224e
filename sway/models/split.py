"""Repeatable train/test splits.

``DataFrame.randomSplit`` draws per partition, so the same seed can assign a
row differently when the input is partitioned differently.  The split here
hashes the seed with the row's key columns, so a row lands on the same side
however the data is partitioned or ordered, on any cluster size.  Identical
rows hash alike and land on the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 1234
WEIGHTS = (0.6, 0.4)
_BUCKETS = 1_000_000_007


def uniform(seed: int, *cols) -> F.Column:
    """A value in [0, 1) that depends only on ``seed`` and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / F.lit(float(_BUCKETS))


def assign_parts(df: DataFrame, weights=WEIGHTS, seed: int = SEED, key_cols=None,
                 names=("train", "test")) -> DataFrame:
    """Add ``part``: ``names[i]`` with probability ``weights[i]`` (normalised).

    Equal rows are numbered and their numbers hashed too, so that they spread over the parts as others do.
    """
    total = float(sum(weights))
    cuts = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        cuts.append(acc)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    u = uniform(seed, *(key_cols or df.columns), "_copy")
    part = F.lit(names[len(weights) - 1])
    for cut, name in reversed(list(zip(cuts, names))):
        part = F.when(u < F.lit(cut), F.lit(name)).otherwise(part)
    return rows.select(*df.columns, part.alias("part"))


def train_test_split(df: DataFrame, weights=WEIGHTS, seed: int = SEED,
                     key_cols=None) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` by a seeded hash of ``key_cols`` (all columns by default)."""
    parts = assign_parts(df, weights, seed, key_cols)
    train = parts.where(F.col("part") == "train").drop("part")
    test = parts.where(F.col("part") == "test").drop("part")
    return train, test
