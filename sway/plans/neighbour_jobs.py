"""Neighbour influence jobs: active elite reviews against nearby reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sway.operators import comparisons, neighbours, ratings, reviews
from sway.plans.workspace import Workspace


def _days(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Usable reviews, and the neighbour means of every business day, both written."""
    usable = ws.table("usable_reviews", reviews.usable_reviews(ws.inputs.reviews()))
    return usable, ws.table("day_means", neighbours.day_neighbour_means(usable))


def active_elite_reviews(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usable reviews written in a year their author held elite status."""
    ws = Workspace(spark, base_dir, "active_elite_reviews", out_dir)
    usable = reviews.usable_reviews(ws.inputs.reviews())
    return neighbours.active_elite_reviews(usable, ws.inputs.reviewers())


def neighbour_review_means(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every usable review, means of up to ten earlier and ten later reviews."""
    ws = Workspace(spark, base_dir, "neighbour_review_means", out_dir)
    usable, means = _days(ws)
    return neighbours.neighbour_review_means(usable, means=means)


def neighbour_review_hits(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per active elite review: the nearby means and whether it counts as a hit."""
    ws = Workspace(spark, base_dir, "neighbour_review_hits", out_dir)
    usable, means = _days(ws)
    return neighbours.neighbour_review_hits(usable, ws.inputs.reviewers(), means=means).drop(*neighbours.DAY)


def neighbour_influence(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hit rate of each active elite reviewer against the ten reviews on either side.

    Writes the per-review hits and the influence table keyed by ``user_id``.
    """
    ws = Workspace(spark, base_dir, "neighbour_influence", out_dir)
    usable, means = _days(ws)
    hits = ws.table("review_hits", neighbours.neighbour_review_hits(usable, ws.inputs.reviewers(), means=means))
    return ws.table("influence", neighbours.user_hit_rate(hits))


def monthly_neighbour_influence(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hit rate of active elite reviews against the adjacent months, beside that against the ten nearest reviews.

    Shows on the same reviews how much the choice of neighbourhood matters.  Writes the influence table.
    """
    ws = Workspace(spark, base_dir, "monthly_neighbour_influence", out_dir)
    usable, means = _days(ws)
    hits = neighbours.neighbour_review_hits(usable, ws.inputs.reviewers(), means=means)
    return ws.table("influence", comparisons.monthly_neighbour_influence(hits, ratings.monthly_ratings(usable)))
