"""The reviewer cohorts the influence study compares.

*Elite* reviewers were elite in at least one year; *normal* reviewers never
were (their elite list holds ``"None"``).  A null or empty elite list counts
as elite.  Cohorts depend on the profile only, never on review dates; the
date-aware notion is :func:`sway.operators.neighbours.active_elite_reviews`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sway.functions.profile import cohort, elite_years, is_never_elite

# Default size of the never-elite comparison group.
NORMAL_COHORT_CAP = 47343

# Leading characters of a user id by which the cap is first narrowed down.
PREFIX = 3


def reviewer_cohorts(reviewers: DataFrame) -> DataFrame:
    """``user_id, cohort, elite_years`` for every reviewer."""
    return reviewers.select(
        "user_id", cohort("elite").alias("cohort"), elite_years("elite").alias("elite_years")
    )


def elite_users(reviewers: DataFrame) -> DataFrame:
    """Reviewers who were ever elite (null and empty lists included)."""
    return reviewers.where(~is_never_elite("elite"))


def normal_users(reviewers: DataFrame, cap: int | None = None) -> DataFrame:
    """Never-elite reviewers; with ``cap``, only the ``cap`` smallest user ids.

    The cap is taken before any join, in binary order of ``user_id``, so it
    is repeatable.  Ids are first counted by their leading characters; only
    those up to the group in which the count passes the cap are sorted, so the
    task that merges them gets little more than ``cap`` ids.
    """
    normal = reviewers.where(is_never_elite("elite"))
    if cap is None:
        return normal
    ids = normal.select("user_id", F.substring("user_id", 1, PREFIX).alias("_prefix"))
    before = F.coalesce(F.sum("count").over(Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    needed = ids.groupBy("_prefix").count().withColumn("_before", before).where(F.col("_before") < int(cap))
    near = ids.join(needed, "_prefix", "left_semi")
    return near.select("user_id").orderBy(F.col("user_id").asc()).limit(int(cap))


def cohort_members(reviewers: DataFrame, which: str, cap: int | None = None) -> DataFrame:
    """``user_id`` of the ``'elite'`` or ``'normal'`` cohort.

    A capped cohort has a proven size bound, so it is marked for broadcast;
    an uncapped cohort grows with the data and is
    left to the planner.
    """
    if which == "elite":
        members = elite_users(reviewers).select("user_id")
    elif which == "normal":
        members = normal_users(reviewers, cap).select("user_id")
    else:
        raise ValueError(f"unknown cohort {which!r}; use 'elite' or 'normal'")
    if which == "normal" and cap is not None:
        return F.broadcast(members)
    return members
