"""Influence of reviewers: how closely a business's rating follows their reviews.

A review is *scored* when its business has a mean rating in the period
before and the period after the review's own period (the own period is
never consulted).  A reviewer's influence is the mean score of their scored
reviews.

Plan shape.  Scores are computed for every usable review with one join of
the reviews to the small per-period context table, averaged per reviewer
with a partial aggregate, and only then restricted to a cohort.  The cohort
join is therefore between two tables with one row per reviewer: no review is
shuffled by author, and a prolific author is one row like any other.

Direction.  ``direction='as_coded'`` takes the monthly "before" from the
*next* month and "after" from the *previous* one, the definition existing
monthly influence files were computed with; ``direction='chronological'``
uses previous then next.  Yearly scores are chronological in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sway.functions import scoring
from sway.functions.buckets import label5
from sway.functions.dates import period, period_name
from sway.functions.profile import cohort as cohort_of
from sway.operators import cohorts as cohort_ops
from sway.operators.neighbours import elite_year_pairs
from sway.operators.ratings import delivered_context, period_ratings, rating_context
from sway.operators.skew import HOT_KEY_ROWS, salted_join

BILLION = 1e9
SCORE_COLUMNS = ["review_id", "user_id", "stars", "before", "after", "trend", "closeness", "score"]
DIRECTIONS = ("as_coded", "chronological")


def _before_after(grain: str, direction: str) -> tuple[str, str]:
    if direction not in DIRECTIONS:
        raise ValueError(f"unknown direction {direction!r}; use one of {DIRECTIONS}")
    if grain == "month" and direction == "as_coded":
        return "next_rating", "prev_rating"
    return "prev_rating", "next_rating"


def score_reviews(usable: DataFrame, grain: str = "year", direction: str = "as_coded",
                  ratings: DataFrame | None = None, rows_per_task: int = HOT_KEY_ROWS) -> DataFrame:
    """Per-review scores: the :data:`SCORE_COLUMNS`, ``business_id`` and the review's own period.

    ``before`` and ``after`` are the neighbouring means as the rules see them,
    rounded to 32-bit floats.  ``ratings`` defaults to the period ratings of
    ``usable`` itself; ratings without ``reviews`` counts are taken as delivered
    from elsewhere, and may lack a review's own period.  Periods with more than
    ``rows_per_task`` reviews are split over several tasks.
    """
    p = period_name(grain)
    if ratings is None:
        ratings = period_ratings(usable, grain)
    own = "reviews" in ratings.columns
    context = rating_context(ratings, grain) if own else delivered_context(usable, ratings, grain)
    before_col, after_col = _before_after(grain, direction)
    reviews = usable.select(
        "review_id", "user_id", "business_id", "stars", period("date", grain).alias(p)
    )
    neighbours = context.select("business_id", p, "reviews", F.col(before_col).alias("before"),
                                F.col(after_col).alias("after"))
    joined = salted_join(reviews, neighbours, ["business_id", p], "reviews", "review_id", rows_per_task, hashed=True).where(
        F.col("before").isNotNull() & F.col("after").isNotNull())
    trend = scoring.trend("stars", "before", "after")
    closeness = scoring.closeness("stars", "after")
    return joined.select(
        "review_id",
        "user_id",
        "stars",
        scoring.as_float32("before").alias("before"),
        scoring.as_float32("after").alias("after"),
        trend.alias("trend"),
        closeness.alias("closeness"),
        scoring.review_score(trend, closeness).alias("score"),
        "business_id",
        p,
    )


def billionths(score_col: str = "score") -> F.Column:
    """Sum of scores in billionths, which doesn't depend on their order."""
    return F.sum(F.round(F.col(score_col) * BILLION).cast("long"))


def user_influence(scored: DataFrame, score_col: str = "score") -> DataFrame:
    """``user_id, influence, scored_reviews``: mean score per reviewer.

    Scores are added up as billionths, so the mean doesn't depend on their order and three scores of 0.7 have
    a mean of exactly 0.7.
    """
    return scored.groupBy("user_id").agg(
        (billionths(score_col) / (F.count(score_col) * F.lit(BILLION))).alias("influence"),
        F.count(F.lit(1)).alias("scored_reviews"),
    )


def cohort_influence(usable: DataFrame, reviewers: DataFrame, cohort: str = "elite",
                     grain: str = "year", direction: str = "as_coded",
                     cap: int | None = None, ratings: DataFrame | None = None) -> DataFrame:
    """Influence of every member of a cohort that has at least one scored review.

    A capped cohort is small, so its reviews are picked out before they are joined to the ratings, which
    still come from all reviews.
    """
    members = cohort_ops.cohort_members(reviewers, cohort, cap)
    if cap is not None:
        ratings = period_ratings(usable, grain) if ratings is None else ratings
        return user_influence(score_reviews(usable.join(members, "user_id", "left_semi"), grain, direction, ratings))
    per_user = user_influence(score_reviews(usable, grain, direction, ratings))
    return per_user.join(members, "user_id", "left_semi")


def cohort_review_scores(usable: DataFrame, reviewers: DataFrame, cohort: str = "elite",
                         grain: str = "year", direction: str = "as_coded",
                         cap: int | None = None, ratings: DataFrame | None = None) -> DataFrame:
    """The per-review scores behind :func:`cohort_influence`, for audit; prolific authors are split over tasks."""
    scored = score_reviews(usable, grain, direction, ratings)
    members = cohort_ops.cohort_members(reviewers, cohort, cap)
    written = usable.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
    return salted_join(scored, members, ["user_id"], "reviews", "review_id", counts=written).select(*SCORE_COLUMNS)


def cohort_summary(influence: DataFrame, name: str) -> DataFrame:
    """One row: ``cohort, users, mean_influence, scored_reviews``.

    The mean is unweighted over reviewers; it is null for an empty cohort.
    """
    return influence.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("influence").alias("mean_influence"),
        F.coalesce(F.sum("scored_reviews"), F.lit(0)).cast("long").alias("scored_reviews"),
    ).select(F.lit(name).alias("cohort"), "users", "mean_influence", "scored_reviews")


def influential_users(influence: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Reviewers whose influence is at least ``threshold`` (inclusive)."""
    return influence.where(F.col("influence") >= F.lit(float(threshold))).select(
        "user_id", "influence"
    )


def author_activity(usable: DataFrame, reviewers: DataFrame, active: DataFrame,
                    yearly_ratings: DataFrame | None = None) -> DataFrame:
    """Per reviewer: cohort, usable reviews, active elite reviews, scored yearly reviews.

    Every count is a partial aggregate per reviewer; the per-reviewer tables
    are then joined to the profiles, so a prolific author is one row in every
    join.  Reviewers without reviews get zeros.
    """
    written = usable.groupBy("user_id").agg(F.count(F.lit(1)).alias("usable_reviews"))
    elite_year = active.groupBy("user_id").agg(F.count(F.lit(1)).alias("active_elite_reviews"))
    scored = user_influence(score_reviews(usable, "year", ratings=yearly_ratings)).select(
        "user_id", F.col("scored_reviews").alias("scored_yearly_reviews")
    )
    profiles = reviewers.select("user_id", cohort_of("elite").alias("cohort"))
    joined = (
        profiles.join(written, "user_id", "left")
        .join(elite_year, "user_id", "left")
        .join(scored, "user_id", "left")
    )
    return joined.select(
        "user_id",
        "cohort",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("usable_reviews", "active_elite_reviews", "scored_yearly_reviews")],
    )


def cohort_scores_by_year(usable: DataFrame, reviewers: DataFrame,
                          yearly_ratings: DataFrame | None = None) -> DataFrame:
    """Per cohort and review year: reviewers, scored reviews and their mean yearly score.

    Scores are first summed per (reviewer, year), a partial aggregate, and
    only those rows meet the profiles, so a prolific reviewer contributes one
    row per year to the join.  Authors without a profile are left out.
    """
    scored = score_reviews(usable, "year", ratings=yearly_ratings)
    per_user_year = scored.groupBy("user_id", "year").agg(
        F.sum("score").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    profiles = reviewers.select("user_id", cohort_of("elite").alias("cohort"))
    return (
        per_user_year.join(profiles, "user_id", "inner")
        .groupBy("cohort", "year")
        .agg(
            F.count(F.lit(1)).alias("reviewers"),
            F.sum("_n").alias("scored_reviews"),
            (F.sum("_sum") / F.sum("_n")).alias("mean_score"),
        )
    )


def elite_year_effect(usable: DataFrame, reviewers: DataFrame,
                      yearly_ratings: DataFrame | None = None) -> DataFrame:
    """Per elite reviewer: mean yearly score in elite years against other years.

    Scores are summed per reviewer and year before they meet the elite years.  Columns: ``user_id, elite_year_reviews, elite_year_score, other_year_reviews,
    other_year_score``; a mean over no reviews is null.
    """
    scored = score_reviews(usable, "year", ratings=yearly_ratings)
    years = scored.groupBy("user_id", "year").agg(billionths().alias("_sum"), F.count(F.lit(1)).alias("_n"))
    elite_years = elite_year_pairs(reviewers).select("user_id", F.col("elite_year").cast("int").alias("year"), F.lit(True).alias("_elite"))
    flagged = years.join(elite_years, ["user_id", "year"], "left")

    def within(flag: F.Column, name: str) -> list[F.Column]:
        reviews = F.sum(F.when(flag, F.col("_n")).otherwise(0))
        total = F.sum(F.when(flag, F.col("_sum")))
        return [reviews.alias(f"{name}_reviews"), F.try_divide(total, reviews * F.lit(BILLION)).alias(f"{name}_score")]

    per_user = flagged.groupBy("user_id").agg(
        *within(F.col("_elite").isNotNull(), "elite_year"), *within(F.col("_elite").isNull(), "other_year"))
    members = cohort_ops.cohort_members(reviewers, "elite")
    return per_user.join(members, "user_id", "left_semi").select(
        "user_id", "elite_year_reviews", "elite_year_score", "other_year_reviews", "other_year_score"
    )


def influence_calibration(loaded: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Loaded elite influence against recomputed influence, per five-class label.

    Columns: ``label, users, mean_loaded, mean_recomputed``, over reviewers
    present in both; loaded scores above 1 have no label and are left out.
    A reviewer with several loaded scores of a label counts once, with their mean.
    """
    scores = loaded.where(F.col("id_field") == "eliteID").select(
        "user_id", F.col("influence").alias("loaded"), label5("influence").alias("label")
    ).where(F.col("label").isNotNull()).groupBy("user_id", "label").agg(F.avg("loaded").alias("loaded"))
    both = scores.join(recomputed.select("user_id", F.col("influence").alias("recomputed")),
                       "user_id", "inner")
    return both.groupBy("label").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("loaded").alias("mean_loaded"),
        F.avg("recomputed").alias("mean_recomputed"),
    )


def business_influence_exposure(usable: DataFrame, reviewers: DataFrame, elite_influence: DataFrame,
                                rows_per_task: int = HOT_KEY_ROWS) -> DataFrame:
    """Per business and year: how much of its reviewing comes from elite reviewers.

    Columns: ``business_id, year, reviews, elite_reviews, elite_share,
    elite_authors, mean_elite_influence`` (the mean yearly influence of the
    year's distinct elite authors that have one; null when none has).
    Reviews are first counted per (business, year, author), a partial
    aggregate; the author join then splits prolific authors over salts.
    """
    per_author = usable.groupBy(
        "business_id", F.year("date").cast("int").alias("year"), "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    rows_per_user = per_author.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    profiles = (
        reviewers.select("user_id", (cohort_of("elite") == F.lit("elite")).alias("is_elite"))
        .join(elite_influence.select("user_id", "influence"), "user_id", "left")
        .join(rows_per_user, "user_id", "inner")
    )
    joined = salted_join(per_author, profiles, ["user_id"], "rows", "business_id", rows_per_task,
                         how="left")
    elite = F.coalesce(F.col("is_elite"), F.lit(False))
    return joined.groupBy("business_id", "year").agg(
        F.sum("n").alias("reviews"),
        F.sum(F.when(elite, F.col("n")).otherwise(0)).alias("elite_reviews"),
        F.sum(elite.cast("long")).alias("elite_authors"),
        F.avg(F.when(elite, F.col("influence"))).alias("mean_elite_influence"),
    ).select(
        "business_id", "year", "reviews", "elite_reviews",
        (F.col("elite_reviews") / F.col("reviews")).alias("elite_share"),
        "elite_authors", "mean_elite_influence",
    )
