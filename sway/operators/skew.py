"""Joins that stay balanced when one key holds a large share of the rows.

The review-side joins of the study (reviews to their period's ratings,
reviews to their day's neighbour means) have a *small* side with one row per
key that already knows how many reviews the key holds.  Keys holding more
than ``rows_per_task`` reviews are *hot*: their reviews are spread over
``ceil(count / rows_per_task)`` salts by a hash of the review id, and the
small side's row is repeated once per salt, so no task receives more than
about ``rows_per_task`` reviews of one key.

The hot-key table is broadcast.  Its size is bounded by the data itself: the
counts sum to the number of reviews, so at most ``reviews / rows_per_task``
keys can be hot (100,000 keys for 2e11 reviews at the default bound).
Cold keys get salt 0 and join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reviews of one key that one task should handle at most.
HOT_KEY_ROWS = 2_000_000


def hot_keys(small: DataFrame, keys: list[str], count_col: str, rows_per_task: int) -> DataFrame:
    """Keys whose count exceeds ``rows_per_task``, with their number of salts."""
    return small.where(F.col(count_col) > F.lit(int(rows_per_task))).select(
        *keys, F.ceil(F.col(count_col) / F.lit(float(rows_per_task))).cast("int").alias("_salts")
    )


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], count_col: str,
                spread_col: str, rows_per_task: int = HOT_KEY_ROWS,
                how: str = "inner", counts: DataFrame | None = None, hashed: bool = False) -> DataFrame:
    """``big.join(small, keys, how)`` with the hot keys of ``small`` split over salts.

    ``count_col`` is the number of ``big`` rows per key, read from ``counts``
    when given (a cheap table of ``keys`` and ``count_col``) and otherwise
    from ``small``; ``spread_col`` on ``big`` spreads a hot key's rows over
    its salts.  With ``hashed``, each task holds its part of ``small`` in memory,
    which spares sorting ``big``: for small sides of few, short rows.
    """
    source = counts if counts is not None else small
    hot = F.broadcast(hot_keys(source, keys, count_col, rows_per_task))
    salted_big = big.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(F.col(spread_col)), F.col("_salts").cast("long")).cast("int")
        ),
    ).drop("_salts")
    repeated_small = small.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    if hashed:
        repeated_small = repeated_small.hint("shuffle_hash")
    return salted_big.join(repeated_small, keys + ["_salt"], how).drop("_salt")
