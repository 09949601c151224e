"""Bucketing of influence scores into class labels and of ratios into bins.

``bucket(x, edges)`` is the number of edges that are ``<= x``: bins are
closed on the left, a negative value falls in bin 0 and a null stays null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five influence classes, from not influential (0) to highly influential (4).
LABEL5_EDGES = (0.1, 0.2, 0.3, 0.4)
# Eight classes: the lowest of the five split into four.
LABEL8_EDGES = (0.025, 0.05, 0.075, 0.1, 0.2, 0.3, 0.4)
# Two classes, split at one half.
LABEL2_EDGES = (0.5,)
# Ten coarse bins for per-review ratios.
BIN10_EDGES = (0.025, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8, 1, 5)
# Twenty-one fine bins for per-review ratios.
BIN21_EDGES = (0.01, 0.02, 0.03, 0.04, 0.06, 0.08, 0.1, 0.15, 0.2, 0.25,
               0.3, 0.35, 0.4, 0.5, 0.6, 0.8, 1, 5, 10, 100)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket(x, edges) -> Column:
    """Number of ``edges`` that are ``<= x`` (an int; null for null)."""
    c = _col(x)
    parts = [(c >= F.lit(float(e))).cast("int") for e in edges]
    return reduce(lambda acc, p: acc + p, parts).cast("int")


def class_label(influence, edges, max_valid: float | None = 1.0) -> Column:
    """Class of an influence score; null when it lies above ``max_valid``."""
    c = _col(influence)
    b = bucket(c, edges)
    if max_valid is None:
        return b
    return F.when(c <= F.lit(float(max_valid)), b)


def label5(influence) -> Column:
    return class_label(influence, LABEL5_EDGES)


def label8(influence) -> Column:
    return class_label(influence, LABEL8_EDGES)


def label2(influence) -> Column:
    """1 from one half upwards, values above 1 included; else 0."""
    return class_label(influence, LABEL2_EDGES, max_valid=None)


def binned_ratio(x, count, edges) -> Column:
    """Bin of ``x / count``; a zero ``count`` gives the top bin."""
    n = _col(count)
    top = F.lit(len(edges))
    ratio = F.try_divide(_col(x).cast("double"), n.cast("double"))
    return F.when(_col(x).isNull() | n.isNull(), F.lit(None).cast("int")).when(
        n == 0, top
    ).otherwise(bucket(ratio, edges))


def bin10(x, count) -> Column:
    return binned_ratio(x, count, BIN10_EDGES)


def bin21(x, count) -> Column:
    return binned_ratio(x, count, BIN21_EDGES)
