"""Cleaning of the review export: current versions, usable rows, quarantine.

The export re-delivers reviews: exact repeats of a row, and corrected
versions with the same ``review_id`` and a later ``ingested_at``.  Only the
latest version of a review counts.  A review is *usable* by the influence
jobs when that latest version has an author, a business, stars and a real
``yyyy-MM-dd`` date.

Choosing the latest version is a top-1 per ``review_id``.  Written as
``row_number() <= 1`` it plans as a partial group limit before the exchange,
so even a review repeated millions of times ships one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sway.functions.dates import strict_date

KEY = "review_id"
VERSION = "ingested_at"

# Columns the influence jobs need from a usable review.
USABLE_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date"]

# Quarantine reasons, in the order they are checked.
REASONS = ("superseded", "missing_user", "missing_business", "missing_stars", "bad_date")


def latest_versions(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``review_id``: the version with the latest ``ingested_at``.

    Rows equal in ``(review_id, ingested_at)`` are copies, so any of them
    represents the version.  ``columns`` prunes the carried columns before
    the shuffle; by default every column is kept.
    """
    if columns is not None:
        keep = list(dict.fromkeys([KEY, VERSION] + list(columns)))
        reviews = reviews.select(*keep)
    latest_first = Window.partitionBy(KEY).orderBy(F.col(VERSION).desc())
    return (
        reviews.withColumn("_version_rank", F.row_number().over(latest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def usable_condition(date: F.Column | None = None) -> F.Column:
    """True for a usable latest version; ``date`` is its date, by default read from the text column."""
    return (
        F.col("user_id").isNotNull()
        & F.col("business_id").isNotNull()
        & F.col("stars").isNotNull()
        & (strict_date("date") if date is None else date).isNotNull()
    )


def usable_reviews(reviews: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Latest versions that the influence jobs may use, with ``date`` as a date.

    Columns: ``review_id, user_id, business_id, stars, date`` plus ``extra``.
    Dates are read before the versions are compared: once per row, and a date
    takes less room than its text when rows are shuffled and sorted.
    """
    cols = USABLE_COLUMNS + list(extra or [])
    dated = reviews.withColumn("date", strict_date("date"))
    return latest_versions(dated, cols).where(usable_condition(F.col("date"))).select(*cols)


def classify_versions(reviews: DataFrame) -> DataFrame:
    """Every distinct version of a review with the first reason it is unusable.

    ``reason`` is null for a usable row.  Exact repeats count once.
    """
    by_review = Window.partitionBy(KEY)
    by_version = Window.partitionBy(KEY, VERSION).orderBy(F.col(VERSION))
    versions = (
        reviews.withColumn("_copy", F.row_number().over(by_version))
        .where(F.col("_copy") == 1)
        .drop("_copy")
        .withColumn("_latest", F.max(VERSION).over(by_review))
    )
    reason = (
        F.when(F.col(VERSION) < F.col("_latest"), F.lit("superseded"))
        .when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("business_id").isNull(), F.lit("missing_business"))
        .when(F.col("stars").isNull(), F.lit("missing_stars"))
        .when(strict_date("date").isNull(), F.lit("bad_date"))
    )
    return versions.withColumn("reason", reason).drop("_latest")


def review_quarantine(reviews: DataFrame) -> DataFrame:
    """Distinct unusable rows: ``review_id, ingested_at, reason``."""
    return (
        classify_versions(reviews)
        .where(F.col("reason").isNotNull())
        .select(KEY, VERSION, "reason")
    )
