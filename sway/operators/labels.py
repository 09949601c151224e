"""Summaries of loaded influence scores: label classes, histograms, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sway.functions import buckets
from sway.functions.profile import cohort

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def label_classes(influence: DataFrame) -> DataFrame:
    """Each loaded score with its five-, eight- and two-class labels."""
    x = F.col("influence")
    return influence.select(
        "user_id",
        "id_field",
        "influence",
        buckets.label5(x).alias("label5"),
        buckets.label8(x).alias("label8"),
        buckets.label2(x).alias("label2"),
    )


def class_histogram(influence: DataFrame) -> DataFrame:
    """Scores per ``id_field`` and five-class label (scores above 1 excluded)."""
    return (
        influence.where(F.col("influence") <= 1.0)
        .groupBy("id_field", buckets.label5("influence").alias("label"))
        .agg(F.count(F.lit(1)).alias("scores"))
    )


def influence_quantiles(influence: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the scores per ``id_field``.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial on the map side; its rank error is ``1 / accuracy`` of the group
    size and every returned value occurs in the data.
    """
    qs = [float(q) for q in quantiles]
    per_field = influence.groupBy("id_field").agg(
        F.percentile_approx("influence", qs, accuracy).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("v"))
    return per_field.select("id_field", F.explode(pairs).alias("_p")).select(
        "id_field", F.col("_p.q").alias("q"), F.col("_p.v").alias("influence")
    )


def labelled_reviewers(reviewers: DataFrame, influence: DataFrame) -> DataFrame:
    """``user_id, cohort, influence`` per reviewer and distinct loaded score."""
    scores = influence.select("user_id", "influence").distinct()
    return scores.join(reviewers.select("user_id", "elite"), "user_id", "inner").select(
        "user_id", cohort("elite").alias("cohort"), "influence"
    )
