"""Jobs over the influence hand-off file: loading, labels and feature sets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sway.operators import comparisons, features, labels, ratings, reviews
from sway.plans.workspace import Workspace
from sway.sources import handoff, influence_file, libsvm

log = logging.getLogger(__name__)


def _loaded(ws: Workspace) -> DataFrame:
    return influence_file.load_influence(ws.inputs.lines("influence_lines"))


def influence_file_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct valid ``(user_id, id_field, influence)`` of the hand-off file.

    Invalid lines and trailers are written to a quarantine table with their
    text and the reason they were rejected.
    """
    ws = Workspace(spark, base_dir, "influence_file_load", out_dir)
    lines = ws.inputs.lines("influence_lines")
    ws.table("quarantine", influence_file.influence_quarantine(lines))
    return ws.table("influence", influence_file.load_influence(lines))


def labelled_reviewers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviewer profiles with their loaded influence scores and cohort."""
    ws = Workspace(spark, base_dir, "labelled_reviewers", out_dir)
    return labels.labelled_reviewers(ws.inputs.reviewers(), _loaded(ws))


def influence_label_classes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each loaded score with the five-, eight- and two-class labels."""
    ws = Workspace(spark, base_dir, "influence_label_classes", out_dir)
    return labels.label_classes(_loaded(ws))


def influence_class_histogram(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many loaded scores fall in each five-class label, per id field."""
    ws = Workspace(spark, base_dir, "influence_class_histogram", out_dir)
    return labels.class_histogram(_loaded(ws))


def influence_quantiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximate deciles and quartiles of loaded influence per id field."""
    ws = Workspace(spark, base_dir, "influence_quantiles", out_dir)
    return labels.influence_quantiles(_loaded(ws))


def influence_feature_correlation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which profile features go with delivered influence, per id field, before any model is fitted."""
    ws = Workspace(spark, base_dir, "influence_feature_correlation", out_dir)
    columns = features.base19_columns()
    profiles = _loaded(ws).where("influence != -1").join(ws.inputs.reviewers(), "user_id")
    return comparisons.feature_correlations(
        profiles.select("id_field", "influence", *[columns[f].alias(f) for f in features.BASE19]), features.BASE19)


def feature_set(spark: SparkSession, base_dir: str, preset: str, out_dir: str | None = None) -> DataFrame:
    """Build one feature preset, write it and its LIBSVM training file.

    The LIBSVM file holds every row whose features are all present, with
    every index written, zeros included.  Returns the named-column table.
    """
    ws = Workspace(spark, base_dir, preset, out_dir)
    spec = features.PRESETS[preset]
    table = ws.table(
        "features", features.labelled_features(ws.inputs.reviewers(), _loaded(ws), spec)
    )
    libsvm.write_libsvm(table, ws.path("training.libsvm"), list(spec.order))
    return table


def features_votes3(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cool, funny and useful votes per review; five-class label of elite scores."""
    return feature_set(spark, base_dir, "features_votes3", out_dir)


def features_votes3_label2(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Votes per review with a binary label (influence at least one half)."""
    return feature_set(spark, base_dir, "features_votes3_label2", out_dir)


def features_base19_raw(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nineteen profile features with the raw elite influence as regression label."""
    return feature_set(spark, base_dir, "features_base19_raw", out_dir)


def features_base19_label5(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nineteen profile features with the five-class elite label."""
    return feature_set(spark, base_dir, "features_base19_label5", out_dir)


def features_base19_label8(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nineteen profile features of never-elite reviewers, eight-class label."""
    return feature_set(spark, base_dir, "features_base19_label8", out_dir)


def features_ratio19(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nineteen features with compliments and votes per review, five classes."""
    return feature_set(spark, base_dir, "features_ratio19", out_dir)


def features_bin10(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nineteen features, ratios in ten coarse bins, five classes."""
    return feature_set(spark, base_dir, "features_bin10", out_dir)


def features_bin21(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nineteen features, ratios in twenty-one fine bins, five classes."""
    return feature_set(spark, base_dir, "features_bin21", out_dir)


def features_no_compliments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The regression set without the eleven compliment counts."""
    return feature_set(spark, base_dir, "features_no_compliments", out_dir)


def features_with_join_year(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The regression set plus the sign-up year as a twentieth feature."""
    return feature_set(spark, base_dir, "features_with_join_year", out_dir)


def training_set_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 19-feature regression set as LIBSVM and read it back at width 19."""
    table = features_base19_raw(spark, base_dir, out_dir)
    ws = Workspace(spark, base_dir, "training_set_round_trip", out_dir)
    path = ws.path("round_trip.libsvm")
    libsvm.write_libsvm(table, path, features.BASE19)
    return libsvm.read_libsvm(spark, path, len(features.BASE19))


def ratings_handoff_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write yearly ratings as the quoted hand-off file and read them back."""
    ws = Workspace(spark, base_dir, "ratings_handoff_round_trip", out_dir)
    yearly = ratings.yearly_ratings(reviews.usable_reviews(ws.inputs.reviews()))
    path = ws.path("yearly_ratings.jsonl")
    handoff.write_ratings_handoff(yearly, path, "year")
    return handoff.read_ratings_handoff(spark, path, "year")
