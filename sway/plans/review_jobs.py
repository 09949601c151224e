"""Jobs over the review export: cleaning, period ratings, context, cohorts.

Each job takes the session and the folder holding the exports
(``reviews.parquet``, ``reviewers.parquet``, ...), writes its tables to a run
folder below the session's shared folder and returns its main result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sway.operators import cohorts, ratings, reviews
from sway.operators.lines import checkin_hours, line_count, parse_checkins
from sway.plans.workspace import Workspace


def business_yearly_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean stars of every business in every calendar year with a usable review.

    Columns: ``business_id, year, rating, reviews``.  Repeats and superseded
    versions never count twice; reviews without an author are dropped first.
    """
    ws = Workspace(spark, base_dir, "business_yearly_ratings", out_dir)
    usable = reviews.usable_reviews(ws.inputs.reviews())
    return ws.table("yearly_ratings", ratings.yearly_ratings(usable))


def business_monthly_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean stars of every business in every month, keyed by ``month_index``.

    ``month_index`` is year * 12 + month, so December 2014 (24180) sits next
    to January 2015 (24181).  Columns: ``business_id, month_index, rating,
    reviews``; an empty month has no row.
    """
    ws = Workspace(spark, base_dir, "business_monthly_ratings", out_dir)
    usable = reviews.usable_reviews(ws.inputs.reviews())
    return ws.table("monthly_ratings", ratings.monthly_ratings(usable))


def review_rating_context(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per usable review, its business's ratings in the adjacent years and months."""
    ws = Workspace(spark, base_dir, "review_rating_context", out_dir)
    usable = ws.table("usable_reviews", reviews.usable_reviews(ws.inputs.reviews()))
    return ratings.review_rating_context(usable)


def review_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of unusable review rows with the first reason that applies.

    Writes the usable reviews and the quarantine (``review_id, ingested_at,
    reason``) from one classification pass, as the ``status=usable`` and
    ``status=quarantine`` partitions of one table, so together they hold every
    distinct row exactly once.  Returns the quarantine.
    """
    ws = Workspace(spark, base_dir, "review_validation", out_dir)
    classified = reviews.classify_versions(ws.inputs.reviews()).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("usable")).otherwise(F.lit("quarantine"))
    )
    # one pass, one write: the two tables are the two partitions of the checked reviews
    ws.table("checked_reviews", classified, partition_by=["status"])
    # the declared schema holds when either partition, or both, have no rows
    checked = spark.read.schema(classified.schema).parquet(ws.path("checked_reviews"))
    return checked.where(F.col("status") == "quarantine").select("review_id", "ingested_at", "reason")


def usable_reviews_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The usable rows written by :func:`review_validation` into ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/checked_reviews/status=usable").drop("reason")


def current_reviews(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The review table with each review in its latest delivered version.

    No validation: nulls and malformed dates are kept as delivered.  The
    incremental form that merges arriving batches is
    :func:`sway.streaming.current.start_upsert_stream`.
    """
    ws = Workspace(spark, base_dir, "current_reviews", out_dir)
    return ws.table("current_reviews", reviews.latest_versions(ws.inputs.reviews()))


def reviewer_cohorts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every reviewer with ``cohort`` ('elite' or 'normal') and ``elite_years``."""
    ws = Workspace(spark, base_dir, "reviewer_cohorts", out_dir)
    return cohorts.reviewer_cohorts(ws.inputs.reviewers())


def checkin_line_count(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of lines of the raw check-in file; every line counts, nothing is parsed."""
    ws = Workspace(spark, base_dir, "checkin_line_count", out_dir)
    return line_count(ws.inputs.lines("checkin_lines"))


def business_checkin_hours(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """When each business is visited: check-ins per weekday and hour.

    Repeated lines count once.  Writes the lines that are no check-ins as a quarantine table.
    """
    ws = Workspace(spark, base_dir, "business_checkin_hours", out_dir)
    parsed = parse_checkins(ws.inputs.lines("checkin_lines"))
    ws.table("quarantine", parsed.where(F.col("business_id").isNull()).select("value"))
    return checkin_hours(parsed)


def business_rating_drift(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per business and year: yearly mean, previous year's mean and the drift between them."""
    ws = Workspace(spark, base_dir, "business_rating_drift", out_dir)
    yearly = ws.table("yearly_ratings",
                      ratings.yearly_ratings(reviews.usable_reviews(ws.inputs.reviews())))
    return ratings.rating_drift(yearly)
