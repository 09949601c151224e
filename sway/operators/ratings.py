"""Mean business ratings per period and the ratings around each review.

Ratings are averaged over all usable reviews of a business in a calendar
year or month, whoever wrote them.  The aggregation is partial on the map
side, so a business holding a large share of all reviews costs one partial
row per map task, not a hot reducer.

The neighbouring periods are looked up on the ratings table itself: it
holds at most one row per business and period, so a window partitioned by
business is bounded by the number of periods (a few hundred months), never
by the number of reviews.  A range frame of exactly one period respects
gaps: a business without reviews in 2014 has no "previous year" for 2015.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sway.functions.dates import period, period_name
from sway.operators.skew import HOT_KEY_ROWS, salted_join

BUSINESS = "business_id"


def period_ratings(usable: DataFrame, grain: str) -> DataFrame:
    """``business_id, <period>, rating, reviews`` for every non-empty period.

    ``grain`` is ``'year'`` (period column ``year``) or ``'month'`` (period
    column ``month_index`` = year * 12 + month).
    """
    p = period_name(grain)
    return usable.groupBy(F.col(BUSINESS), period("date", grain).alias(p)).agg(
        F.avg(F.col("stars").cast("double")).alias("rating"),
        F.count(F.lit(1)).alias("reviews"),
    )


def yearly_ratings(usable: DataFrame) -> DataFrame:
    return period_ratings(usable, "year")


def monthly_ratings(usable: DataFrame) -> DataFrame:
    return period_ratings(usable, "month")


def rating_context(ratings: DataFrame, grain: str) -> DataFrame:
    """Ratings with the business's mean in the exact previous and next period.

    Columns: ``business_id, <period>, rating, [reviews,] prev_rating,
    next_rating``; a missing neighbour period gives null.
    """
    p = period_name(grain)
    w = Window.partitionBy(BUSINESS).orderBy(F.col(p))
    counts = ["reviews"] if "reviews" in ratings.columns else []
    return ratings.select(
        BUSINESS,
        p,
        "rating",
        *counts,
        F.first("rating").over(w.rangeBetween(-1, -1)).alias("prev_rating"),
        F.first("rating").over(w.rangeBetween(1, 1)).alias("next_rating"),
    )


def period_lookup(reviews: DataFrame, ratings: DataFrame, grain: str, offset: int,
                  name: str) -> DataFrame:
    """Attach the rating of period ``<period> + offset`` as column ``name``.

    For ratings that do not come from the same reviews (a hand-off file, say)
    the review's own period may have no row, so this is a left equi-join on
    the shifted period rather than a window.
    """
    p = period_name(grain)
    shifted = ratings.select(
        F.col(BUSINESS), (F.col(p) - F.lit(offset)).alias(p), F.col("rating").alias(name)
    )
    return reviews.join(shifted, [BUSINESS, p], "left")


def delivered_context(usable: DataFrame, ratings: DataFrame, grain: str) -> DataFrame:
    """:func:`rating_context` from ratings that don't come from the reviews themselves.

    ``ratings`` (``business_id, <period>, rating``) may lack the periods that hold reviews: each period of
    ``usable`` gets its neighbours' ratings all the same.  A period delivered more than once has its mean.
    """
    p = period_name(grain)
    once = ratings.groupBy(BUSINESS, p).agg(F.avg("rating").alias("rating"))
    periods = usable.groupBy(BUSINESS, period("date", grain).alias(p)).agg(F.count(F.lit(1)).alias("reviews"))
    return period_lookup(period_lookup(periods, once, grain, -1, "prev_rating"), once, grain, 1, "next_rating")


def review_rating_context(usable: DataFrame, rows_per_task: int = HOT_KEY_ROWS) -> DataFrame:
    """Per usable review: the business's ratings in the adjacent years and months.

    The yearly context is folded into the monthly one first (both are small
    tables keyed by business and period), so the reviews are joined once;
    months with more than ``rows_per_task`` reviews are split over salts.
    """
    yearly = rating_context(yearly_ratings(usable), "year").select(
        BUSINESS,
        "year",
        F.col("prev_rating").alias("prev_year_rating"),
        F.col("next_rating").alias("next_year_rating"),
    )
    monthly = rating_context(monthly_ratings(usable), "month").select(
        BUSINESS,
        "month_index",
        "reviews",
        F.col("prev_rating").alias("prev_month_rating"),
        F.col("next_rating").alias("next_month_rating"),
    )
    months = monthly.withColumn(
        "year", F.floor((F.col("month_index") - 1) / 12).cast("int")
    ).join(yearly, [BUSINESS, "year"], "inner")
    reviews = usable.select(
        "review_id",
        BUSINESS,
        period("date", "year").alias("year"),
        period("date", "month").alias("month_index"),
    )
    joined = salted_join(reviews, months.drop("year"), [BUSINESS, "month_index"], "reviews",
                         "review_id", rows_per_task)
    return joined.select(
        "review_id",
        BUSINESS,
        "year",
        "month_index",
        "prev_year_rating",
        "next_year_rating",
        "prev_month_rating",
        "next_month_rating",
    )


def rating_drift(yearly: DataFrame) -> DataFrame:
    """Per business and year: the yearly mean, the previous year's and their difference.

    ``drift`` is null when the business has no reviews in the previous
    calendar year.  This is the movement the influence scores react to.
    """
    w = Window.partitionBy(BUSINESS).orderBy(F.col("year"))
    previous = F.first("rating").over(w.rangeBetween(-1, -1))
    return yearly.select(
        BUSINESS,
        "year",
        "rating",
        previous.alias("previous_rating"),
        (F.col("rating") - previous).alias("drift"),
        "reviews",
    )
