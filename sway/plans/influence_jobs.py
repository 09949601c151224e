"""Influence jobs: elite and never-elite reviewers against yearly or monthly means.

Every job follows the study's stages: usable reviews, period ratings (written
as the ratings table), per-review scores against the neighbouring periods,
mean score per reviewer restricted to a cohort (written as the influence
table keyed by ``user_id``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sway.operators import comparisons, friends, ratings, reviews
from sway.operators import influence as inf
from sway.operators.cohorts import NORMAL_COHORT_CAP
from sway.operators.neighbours import active_elite_reviews
from sway.plans.workspace import Workspace
from sway.sources.handoff import read_ratings_handoff
from sway.sources.influence_file import load_influence, write_influence_json

log = logging.getLogger(__name__)


def _stage_inputs(ws: Workspace, grain: str) -> tuple[DataFrame, DataFrame]:
    usable = ws.table("usable_reviews", reviews.usable_reviews(ws.inputs.reviews()))
    name = "yearly_ratings" if grain == "year" else "monthly_ratings"
    period_ratings = ws.table(name, ratings.period_ratings(usable, grain))
    return usable, period_ratings


def influence_job(spark: SparkSession, base_dir: str, out_dir: str | None, job: str,
                  cohort: str, grain: str, direction: str = "as_coded",
                  cap: int | None = None, report: bool = False) -> DataFrame:
    """Run one influence study and return ``user_id, influence, scored_reviews``."""
    ws = Workspace(spark, base_dir, job, out_dir)
    usable, period_ratings = _stage_inputs(ws, grain)
    result = ws.table(
        "influence",
        inf.cohort_influence(usable, ws.inputs.reviewers(), cohort, grain, direction, cap,
                             ratings=period_ratings),
    )
    if report:
        summary = ws.table("cohort_summary", inf.cohort_summary(result, cohort))
        row = summary.first()
        log.info("%s: %s reviewers, mean influence %s", job, row["users"], row["mean_influence"])
    return result


def elite_yearly_influence(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship: influence of every elite reviewer against yearly business means.

    A review counts when its business has a mean for the year before and the
    year after the review's year.  Writes the yearly ratings, the influence
    table and a one-row cohort summary (size and mean influence).
    """
    return influence_job(spark, base_dir, out_dir, "elite_yearly_influence", "elite", "year",
                         report=True)


def elite_monthly_influence(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elite influence against monthly means in the as-coded direction.

    "Before" is the next month and "after" the previous month: the definition
    existing monthly influence files were computed with, kept so that new
    results compare with them.  :func:`elite_monthly_influence_chronological`
    uses previous then next month.
    """
    return influence_job(spark, base_dir, out_dir, "elite_monthly_influence", "elite", "month",
                         "as_coded")


def elite_monthly_influence_chronological(spark: SparkSession, base_dir: str,
                                          out_dir: str | None = None) -> DataFrame:
    """Elite influence against monthly means: before = previous month, after = next."""
    return influence_job(spark, base_dir, out_dir, "elite_monthly_influence_chronological",
                         "elite", "month", "chronological")


def normal_yearly_influence(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Never-elite comparison group, yearly, capped at the 47,343 smallest user ids."""
    return influence_job(spark, base_dir, out_dir, "normal_yearly_influence", "normal", "year",
                         cap=NORMAL_COHORT_CAP)


def normal_yearly_influence_uncapped(spark: SparkSession, base_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """Yearly influence of every never-elite reviewer, without a cohort cap."""
    return influence_job(spark, base_dir, out_dir, "normal_yearly_influence_uncapped", "normal",
                         "year")


def normal_monthly_influence(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Never-elite monthly influence, as-coded direction, capped cohort."""
    return influence_job(spark, base_dir, out_dir, "normal_monthly_influence", "normal", "month",
                         "as_coded", cap=NORMAL_COHORT_CAP)


def normal_monthly_influence_chronological(spark: SparkSession, base_dir: str,
                                           out_dir: str | None = None) -> DataFrame:
    """Never-elite monthly influence, previous then next month, capped cohort."""
    return influence_job(spark, base_dir, out_dir, "normal_monthly_influence_chronological",
                         "normal", "month", "chronological", cap=NORMAL_COHORT_CAP)


def _scores_job(spark, base_dir, out_dir, job, grain, direction) -> DataFrame:
    ws = Workspace(spark, base_dir, job, out_dir)
    usable, period_ratings = _stage_inputs(ws, grain)
    return inf.cohort_review_scores(usable, ws.inputs.reviewers(), "elite", grain, direction,
                                    ratings=period_ratings)


def elite_review_scores_yearly(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-review scores behind the flagship elite yearly influence, for audit."""
    return _scores_job(spark, base_dir, out_dir, "elite_review_scores_yearly", "year", "as_coded")


def elite_review_scores_monthly(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-review scores behind elite monthly influence, as-coded direction."""
    return _scores_job(spark, base_dir, out_dir, "elite_review_scores_monthly", "month",
                       "as_coded")


def cohort_mean_influence(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The study's comparison: size and mean yearly influence of both cohorts.

    Two rows, ``elite`` and ``normal`` (capped as in
    :func:`normal_yearly_influence`): ``users, mean_influence,
    scored_reviews``.  Both cohorts share one usable-review table and one
    yearly ratings table.
    """
    ws = Workspace(spark, base_dir, "cohort_mean_influence", out_dir)
    usable, yearly = _stage_inputs(ws, "year")
    reviewers = ws.inputs.reviewers()
    elite = ws.table("elite_influence",
                     inf.cohort_influence(usable, reviewers, "elite", "year", ratings=yearly))
    normal = ws.table("normal_influence",
                      inf.cohort_influence(usable, reviewers, "normal", "year",
                                           cap=NORMAL_COHORT_CAP, ratings=yearly))
    return inf.cohort_summary(elite, "elite").unionByName(inf.cohort_summary(normal, "normal"))


def influential_elite_users(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            threshold: float = 0.7) -> DataFrame:
    """Elite reviewers whose yearly influence is at least ``threshold`` (0.7)."""
    influence = elite_yearly_influence(spark, base_dir, out_dir)
    return inf.influential_users(influence, threshold)


def review_author_activity(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per reviewer: cohort, usable reviews, active elite reviews and scored yearly reviews.

    Explains cohort differences in influence: how much each reviewer writes,
    how much of it falls in their elite years, and how much of it can be
    scored against neighbouring years.
    """
    ws = Workspace(spark, base_dir, "review_author_activity", out_dir)
    usable, yearly = _stage_inputs(ws, "year")
    users = ws.inputs.reviewers()
    return inf.author_activity(usable, users, active_elite_reviews(usable, users), yearly)


def cohort_influence_by_year(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean yearly score of elite and never-elite reviews per review year.

    Shows whether the elite reviewers' advantage in influence changes over
    time.  Columns: ``cohort, year, reviewers, scored_reviews, mean_score``.
    """
    ws = Workspace(spark, base_dir, "cohort_influence_by_year", out_dir)
    usable, yearly = _stage_inputs(ws, "year")
    return inf.cohort_scores_by_year(usable, ws.inputs.reviewers(), yearly)


def elite_year_effect(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per elite reviewer: mean yearly score of reviews in elite years against other years.

    Separates the status from the person: does an elite reviewer's influence
    differ in the years they actually held the status?
    """
    ws = Workspace(spark, base_dir, "elite_year_effect", out_dir)
    usable, yearly = _stage_inputs(ws, "year")
    users = ws.inputs.reviewers()
    return inf.elite_year_effect(usable, users, yearly)


def influence_score_calibration(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The influence hand-off file's elite scores against the recomputed yearly influence.

    Per five-class label of the loaded score: how many reviewers have both,
    and the mean loaded and recomputed influence.  Checks that a delivered
    hand-off file agrees with the review data it should come from.
    """
    ws = Workspace(spark, base_dir, "influence_score_calibration", out_dir)
    usable, yearly = _stage_inputs(ws, "year")
    recomputed = ws.table(
        "influence", inf.cohort_influence(usable, ws.inputs.reviewers(), "elite", "year", ratings=yearly))
    loaded = load_influence(ws.inputs.lines("influence_lines"))
    return inf.influence_calibration(loaded, recomputed)


def business_influence_exposure(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per business and year: elite share of its reviews and its elite authors' influence.

    Finds the businesses whose ratings the study says are led by elite
    reviewers.  Writes the elite yearly influence it uses.
    """
    ws = Workspace(spark, base_dir, "business_influence_exposure", out_dir)
    usable, yearly = _stage_inputs(ws, "year")
    reviewers = ws.inputs.reviewers()
    elite = ws.table("elite_influence",
                     inf.cohort_influence(usable, reviewers, "elite", "year", ratings=yearly))
    return inf.business_influence_exposure(usable, reviewers, elite)


# Grain of the cohort comparison: period and direction.
GRAINS = {
    "yearly": ("year", "chronological"),
    "monthly_as_coded": ("month", "as_coded"),
    "monthly_chronological": ("month", "chronological"),
}


def full_cohort_comparison(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elite against never-elite influence over every reviewer, yearly and monthly, without a cohort cap.

    Writes the influence of every reviewer, keyed by ``user_id`` and ``grain``.
    """
    ws = Workspace(spark, base_dir, "full_cohort_comparison", out_dir)
    usable = ws.table("usable_reviews", reviews.usable_reviews(ws.inputs.reviews()))
    means = {grain: ws.table(f"{grain}_ratings", ratings.period_ratings(usable, grain)) for grain in ("year", "month")}
    every = None
    for name, (grain, direction) in GRAINS.items():
        part = inf.user_influence(inf.score_reviews(usable, grain, direction, means[grain])).withColumn("grain", F.lit(name))
        every = part if every is None else every.unionByName(part)
    known = ws.table("influence", comparisons.with_cohort(every, ws.inputs.reviewers()))
    return comparisons.cohort_grains(known, list(GRAINS))


def influence_persistence(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether influence in one year carries over to the next, per cohort; predicting it from a profile presumes so."""
    ws = Workspace(spark, base_dir, "influence_persistence", out_dir)
    usable, yearly = _stage_inputs(ws, "year")
    return comparisons.influence_persistence(inf.score_reviews(usable, ratings=yearly), ws.inputs.reviewers())


def influence_against_peers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether businesses follow a reviewer more than the others who rated them in the same year."""
    ws = Workspace(spark, base_dir, "influence_against_peers", out_dir)
    usable, yearly = _stage_inputs(ws, "year")
    scored = ws.table("review_scores", inf.score_reviews(usable, ratings=yearly))
    return comparisons.influence_against_peers(scored, ws.inputs.reviewers())


def rating_path_around_reviews(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far a business's rating lies from a review in the twelve months before and after it, per cohort."""
    ws = Workspace(spark, base_dir, "rating_path_around_reviews", out_dir)
    usable, monthly = _stage_inputs(ws, "month")
    return comparisons.rating_path(usable, monthly, ws.inputs.reviewers())


def influence_from_delivered_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elite yearly influence against a delivered ratings file, ``yearly_ratings.txt`` in the folder of the exports.

    Reviews are scored whether or not the file has a rating for their own year.  Writes the influence hand-off file.
    """
    ws = Workspace(spark, base_dir, "influence_from_delivered_ratings", out_dir)
    usable = ws.table("usable_reviews", reviews.usable_reviews(ws.inputs.reviews()))
    delivered = read_ratings_handoff(spark, ws.inputs.path("yearly_ratings", "txt"), "year")
    result = ws.table("influence", inf.cohort_influence(usable, ws.inputs.reviewers(), "elite", "year", ratings=delivered))
    write_influence_json(result, ws.path("influence_lines.txt"))
    return result


def friend_rating_agreement(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether friends who review a business after a reviewer rate it closer to them than later reviewers in general."""
    ws = Workspace(spark, base_dir, "friend_rating_agreement", out_dir)
    usable = ws.table("usable_reviews", reviews.usable_reviews(ws.inputs.reviews()))
    return ws.table("friend_agreement", friends.friend_rating_agreement(usable, ws.inputs.reviewers()))
