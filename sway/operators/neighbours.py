"""Neighbour influence: a review against the k reviews on either side of it.

For every review of a business, ordered by date and then ``review_id``, the
*earlier* mean is over the last k reviews with a strictly earlier date and
the *later* mean over the first k reviews with a strictly later date.
Reviews on the same day never count for each other, so every review of a
(business, day) shares its two means.

Plan shape, built to survive a business holding a third of all reviews:

1. per (business, day) keep the first k and the last k reviews by
   ``review_id``.  ``row_number() <= k`` plans as a partial group limit
   before the shuffle, so a crowded day ships at most k rows per map task;
2. collapse each day into two sorted arrays of at most k stars;
3. slide a window over the *days* of each business.  A business has at
   most one row per calendar day, so its window partition is bounded by the
   calendar, not by its number of reviews.  The k days before a day hold at
   least k earlier reviews when they exist, so the last k of their
   concatenated tails are exactly the earlier neighbours (and symmetrically
   for the later ones);
4. join the day means back to the reviews on (business, day), splitting
   crowded days over several tasks (:mod:`sway.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sway.functions.scoring import neighbour_hit
from sway.operators.skew import HOT_KEY_ROWS, salted_join

DAY = ["business_id", "date"]


def day_counts(usable: DataFrame) -> DataFrame:
    """Usable reviews per (business, day), a partial aggregate."""
    return usable.groupBy(*DAY).agg(F.count(F.lit(1)).alias("reviews"))


def _day_edges(usable: DataFrame, k: int) -> DataFrame:
    """Per (business, day): the first k and last k stars in review_id order."""
    rows = usable.select("business_id", "date", "review_id", "stars")
    first_k = Window.partitionBy(*DAY).orderBy(F.col("review_id").asc())
    last_k = Window.partitionBy(*DAY).orderBy(F.col("review_id").desc())
    pair = F.struct(F.col("review_id"), F.col("stars").cast("double").alias("stars"))
    head = (
        rows.withColumn("_rn", F.row_number().over(first_k))
        .where(F.col("_rn") <= k)
        .groupBy(*DAY)
        .agg(F.sort_array(F.collect_list(pair)).alias("head"))
    )
    tail = (
        rows.withColumn("_rn", F.row_number().over(last_k))
        .where(F.col("_rn") <= k)
        .groupBy(*DAY)
        .agg(F.sort_array(F.collect_list(pair)).alias("tail"))
    )
    return head.join(tail, DAY, "inner").join(day_counts(usable), DAY, "inner").select(
        *DAY,
        "reviews",
        F.transform("head", lambda s: s["stars"]).alias("head"),
        F.transform("tail", lambda s: s["stars"]).alias("tail"),
    )


def _mean(arr) -> F.Column:
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def day_neighbour_means(usable: DataFrame, k: int = 10) -> DataFrame:
    """Per (business, day): ``reviews`` that day and ``earlier_mean, earlier_count,
    later_mean, later_count``."""
    days = _day_edges(usable, k)
    w = Window.partitionBy("business_id").orderBy(F.col("date").asc())
    before_pool = F.flatten(F.collect_list("tail").over(w.rowsBetween(-k, -1)))
    after_pool = F.flatten(F.collect_list("head").over(w.rowsBetween(1, k)))
    pools = days.select(*DAY, "reviews", before_pool.alias("_before"), after_pool.alias("_after"))
    earlier = F.slice("_before", F.greatest(F.size("_before") - F.lit(k) + 1, F.lit(1)), k)
    later = F.slice("_after", 1, k)
    return pools.select(
        *DAY,
        "reviews",
        _mean(earlier).alias("earlier_mean"),
        F.size(earlier).cast("int").alias("earlier_count"),
        _mean(later).alias("later_mean"),
        F.size(later).cast("int").alias("later_count"),
    )


def neighbour_review_means(usable: DataFrame, k: int = 10, rows_per_task: int = HOT_KEY_ROWS,
                           means: DataFrame | None = None) -> DataFrame:
    """Per usable review: mean and count of its k earlier and k later neighbours.

    ``means`` may hold the table of :func:`day_neighbour_means`, which is read twice.
    """
    means = day_neighbour_means(usable, k) if means is None else means
    reviews = usable.select("review_id", *DAY)
    return salted_join(reviews, means, DAY, "reviews", "review_id", rows_per_task).select(
        "review_id", "business_id", "earlier_mean", "earlier_count", "later_mean", "later_count"
    )


def elite_year_pairs(reviewers: DataFrame) -> DataFrame:
    """``user_id, elite_year``: every four-digit entry of the elite lists, once."""
    return (
        reviewers.select("user_id", F.explode("elite").alias("elite_year"))
        .where(F.col("elite_year").rlike("^[0-9]{4}$"))
        .distinct()
    )


def active_elite_reviews(usable: DataFrame, reviewers: DataFrame,
                         rows_per_task: int = HOT_KEY_ROWS) -> DataFrame:
    """Usable reviews written in a year listed in their author's elite list.

    The elite lists are exploded into (user, year) pairs, so the test is an
    equi-join on author and year: a prolific author's reviews spread over
    their elite years instead of meeting in one join key.  A partial count
    of reviews per (user, year) tells the join which pairs are hot, and those
    are split over salts like the other review-side joins.
    """
    keys = ["user_id", "elite_year"]
    reviews = usable.select(
        "review_id", "user_id", "business_id", "stars", "date",
        F.year("date").cast("int").alias("year"),
    ).withColumn("elite_year", F.date_format("date", "yyyy"))
    counts = reviews.groupBy(*keys).agg(F.count(F.lit(1)).alias("reviews"))
    pairs = elite_year_pairs(reviewers).join(counts, keys, "inner")
    return salted_join(reviews, pairs, keys, "reviews", "review_id", rows_per_task,
                       counts=counts).select(
        "review_id", "user_id", "business_id", "stars", "date", "year"
    )


def neighbour_review_hits(usable: DataFrame, reviewers: DataFrame, k: int = 10,
                          within: float = 0.1, rows_per_task: int = HOT_KEY_ROWS,
                          means: DataFrame | None = None) -> DataFrame:
    """Per active elite review with both sides: ``before, after`` and ``hit``, its business and date.

    ``means`` may hold the table of :func:`day_neighbour_means`, which is read twice.
    """
    means = day_neighbour_means(usable, k) if means is None else means
    active = active_elite_reviews(usable, reviewers, rows_per_task)
    joined = salted_join(active, means, DAY, "reviews", "review_id", rows_per_task).where(
        (F.col("earlier_count") > 0) & (F.col("later_count") > 0)
    )
    return joined.select(
        "review_id",
        "user_id",
        "stars",
        F.col("earlier_mean").alias("before"),
        F.col("later_mean").alias("after"),
        neighbour_hit("stars", "earlier_mean", "later_mean", within).alias("hit"),
        *DAY,
    )


def user_hit_rate(hits: DataFrame) -> DataFrame:
    """``user_id, influence, scored_reviews``: share of a reviewer's hits."""
    return hits.groupBy("user_id").agg(
        F.avg(F.col("hit").cast("double")).alias("influence"),
        F.count(F.lit(1)).alias("scored_reviews"),
    )
