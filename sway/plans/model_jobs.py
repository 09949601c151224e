"""Model jobs: load the training file, split it, fit, compare and score.

The training file is LIBSVM text with the raw influence as label and the 19
profile features.  Classifiers predict the five- or eight-class label of
that influence; regressors predict the influence itself.  Every split is a
seeded hash of the row, so it is the same on any cluster and partitioning.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sway.functions import buckets
from sway.models import classifiers as clf
from sway.models import regressors as reg
from sway.models.fitting import fit_side_by_side
from sway.models.metrics import classification_metrics, rmse
from sway.models.split import assign_parts, train_test_split
from sway.operators import features, ratings, reviews
from sway.operators.influence import score_reviews, user_influence
from sway.plans.workspace import Workspace
from sway.session import shared_dir
from sway.sources import influence_file, libsvm

log = logging.getLogger(__name__)

SPLIT_KEY = ["label", "features"]


def report_path(spark: SparkSession) -> str:
    """The experiment report table shared by all runs of the comparison jobs."""
    return os.path.join(shared_dir(spark), "sway", "experiment_report")


def append_report(spark: SparkSession, rows: DataFrame, job: str) -> None:
    """Append comparison rows, tagged with the job and time, to the report table.

    Models have different metrics, so a row holds them as a map from name to text.
    """
    metrics = F.create_map(*[x for c in rows.columns for x in (F.lit(c), F.col(c).cast("string"))])
    tagged = rows.select(F.lit(job).alias("job"), F.current_timestamp().alias("run_at"), metrics.alias("metrics"))
    tagged.write.mode("append").parquet(report_path(spark))


def side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Columns of two single-row aggregates in one row (joined on a constant key)."""
    key = "_single_row"
    return left.withColumn(key, F.lit(1)).join(right.withColumn(key, F.lit(1)), key).drop(key)


def training_rows(ws: Workspace) -> DataFrame:
    """Valid lines of the training file as ``label, features`` (array of 19)."""
    return libsvm.load_training_lines(ws.inputs.lines("training_lines"))


def class_rows(rows: DataFrame, classes: int = 5) -> DataFrame:
    """Rows labelled with the influence class; labels above 1 are dropped.

    Files are split before this step, so that every job on a file holds out the same lines.
    """
    edges = buckets.LABEL5_EDGES if classes == 5 else buckets.LABEL8_EDGES
    return rows.withColumn("label", buckets.class_label("label", edges).cast("double")).where(F.col("label").isNotNull())


def _split_vectors(rows: DataFrame, key=SPLIT_KEY) -> tuple[DataFrame, DataFrame]:
    train, test = train_test_split(rows, key_cols=key)
    return libsvm.with_vector(train), libsvm.with_vector(test)


def training_file_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid training lines as ``label`` and dense 19-wide ``features``.

    Writes a small table counting the skipped lines by reason.
    """
    ws = Workspace(spark, base_dir, "training_file_load", out_dir)
    parsed = libsvm.parse_training_lines(ws.inputs.lines("training_lines"))
    skipped = ws.table(
        "skipped_lines",
        parsed.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("lines")),
    )
    total = skipped.agg(F.sum("lines")).first()[0] or 0
    log.info("training_file_load: skipped %d invalid lines", total)
    return parsed.where(F.col("reason").isNull()).select("label", "features")


def training_holdout_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid training line with ``part`` 'train' (60 %) or 'test' (40 %), seed 1234."""
    ws = Workspace(spark, base_dir, "training_holdout_split", out_dir)
    return assign_parts(training_rows(ws), key_cols=SPLIT_KEY)


def _holdout(spark, base_dir, out_dir, job):
    """The five-class split, written once so that every optimizer pass reads a table."""
    ws = Workspace(spark, base_dir, job, out_dir)
    parts = ws.table("split", class_rows(assign_parts(training_rows(ws), key_cols=SPLIT_KEY), 5))
    train = libsvm.with_vector(parts.where(F.col("part") == "train").drop("part"))
    test = libsvm.with_vector(parts.where(F.col("part") == "test").drop("part"))
    return ws, (train.persist(StorageLevel.MEMORY_AND_DISK), test)


def _holdout_result(spark: SparkSession, base_dir: str, out_dir: str | None, job: str,
                    estimator, summarise) -> DataFrame:
    """Fit on the cached train part, summarise the test predictions, release the cache.

    Every holdout result is small (one row, or one row per class pair), so it
    is computed while the split is cached and returned as a local table.
    """
    ws, (train, test) = _holdout(spark, base_dir, out_dir, job)
    try:
        pred = estimator.fit(train).transform(test)
        return clf.materialise(spark, summarise(train, pred))
    finally:
        train.unpersist()


def mlp_classifier_holdout(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out accuracy of a 19-5-4-5 perceptron after 100 iterations."""

    def summarise(train, pred):
        m = classification_metrics(pred)
        return side_by_side(m, train.agg(F.count(F.lit(1)).alias("train_rows"))).select(
            "accuracy", "test_error", "train_rows", "test_rows"
        )

    return _holdout_result(spark, base_dir, out_dir, "mlp_classifier_holdout",
                           clf.mlp([19, 5, 4, 5], max_iter=100), summarise)


def mlp_holdout_confusion_matrix(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Confusion matrix of the held-out 19-5-4-5 perceptron: ``class, prediction, n``."""
    return _holdout_result(spark, base_dir, out_dir, "mlp_holdout_confusion_matrix",
                           clf.mlp([19, 5, 4, 5], max_iter=100),
                           lambda train, pred: clf.holdout_confusion(pred))


def one_vs_rest_holdout(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out metrics of one-vs-rest logistic regression on the five classes."""
    return _holdout_result(
        spark, base_dir, out_dir, "one_vs_rest_holdout", clf.one_vs_rest(100),
        lambda train, pred: classification_metrics(pred).select(
            "accuracy", "test_error", "weighted_fpr", "weighted_tpr", "test_rows"),
    )


def _sweep(spark, base_dir, out_dir, job, classes, configs) -> DataFrame:
    ws = Workspace(spark, base_dir, job, out_dir)
    train, test = (libsvm.with_vector(class_rows(part, classes)) for part in train_test_split(training_rows(ws), key_cols=SPLIT_KEY))
    report = clf.compare(spark, train, test, configs)
    append_report(spark, report, job)
    return report


def mlp_iteration_sweep(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A 19-500-5 perceptron at 50, 100, …, 600 iterations and one-vs-rest at 100."""
    configs = [clf.Config("mlp", (19, 500, 5), n) for n in clf.ITERATION_SWEEP]
    configs.append(clf.Config("one_vs_rest", None, 100))
    return _sweep(spark, base_dir, out_dir, "mlp_iteration_sweep", 5, configs)


def mlp_layer_sweep_5class(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Eight perceptron shapes at 200 iterations and one-vs-rest at 50, 100, 200; five classes."""
    configs = [clf.Config("mlp", tuple([19] + h + [5]), 200) for h in clf.HIDDEN_SHAPES_5CLASS]
    configs += [clf.Config("one_vs_rest", None, n) for n in (50, 100, 200)]
    return _sweep(spark, base_dir, out_dir, "mlp_layer_sweep_5class", 5, configs)


def mlp_layer_sweep_8class(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Six perceptron shapes at 200 iterations and one-vs-rest at 50, 100, 150; eight classes."""
    configs = [clf.Config("mlp", tuple([19] + h + [8]), 200) for h in clf.HIDDEN_SHAPES_8CLASS]
    configs += [clf.Config("one_vs_rest", None, n) for n in (50, 100, 150)]
    return _sweep(spark, base_dir, out_dir, "mlp_layer_sweep_8class", 8, configs)


def profile_classification_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """From profiles and loaded influence to a perceptron / one-vs-rest comparison.

    Builds the 19-feature five-class training set, writes it, splits it by a
    seeded hash of ``user_id`` and label, and compares a 19-500-5 perceptron
    with one-vs-rest, both at 100 iterations.
    """
    ws = Workspace(spark, base_dir, "profile_classification_report", out_dir)
    influence = influence_file.load_influence(ws.inputs.lines("influence_lines"))
    table = ws.table(
        "training_set",
        features.labelled_features(ws.inputs.reviewers(), influence, "features_base19_label5")
        .dropna(subset=features.BASE19),
    )
    libsvm.write_libsvm(table, ws.path("training.libsvm"), features.BASE19)
    rows = table.select(
        "user_id", "label", F.array(*[F.col(c) for c in features.BASE19]).alias("features")
    )
    train, test = train_test_split(rows, key_cols=["user_id", "label"])
    configs = [clf.Config("mlp", (19, 500, 5), 100), clf.Config("one_vs_rest", None, 100)]
    report = clf.compare(spark, libsvm.with_vector(train.drop("user_id")),
                         libsvm.with_vector(test.drop("user_id")), configs)
    append_report(spark, report, "profile_classification_report")
    return report


# --- regression -----------------------------------------------------------------------------


def _regression_data(spark, base_dir, out_dir, job):
    ws = Workspace(spark, base_dir, job, out_dir)
    rows = ws.table("training_rows", training_rows(ws))
    data = libsvm.with_vector(rows)
    indexer = reg.index_categoricals(data)
    train, test = _split_vectors(rows)
    return ws, indexer, train, test


def _tree_predictions(spark, base_dir, out_dir, kind, job) -> DataFrame:
    ws, indexer, train, test = _regression_data(spark, base_dir, out_dir, job)
    model = reg.fit_tree(train, indexer, kind)
    return model.transform(test).select(
        "label", vector_to_array("features").alias("features"), "prediction"
    )


def decision_tree_regression(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Depth-5 regression tree on indexed features; held-out ``label, features, prediction``."""
    return _tree_predictions(spark, base_dir, out_dir, "decision_tree", "decision_tree_regression")


def random_forest_regression(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twenty-tree random forest; held-out rows with the mean of the trees' predictions."""
    return _tree_predictions(spark, base_dir, out_dir, "random_forest", "random_forest_regression")


def gbt_regression(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten rounds of gradient-boosted trees with squared loss; held-out predictions."""
    return _tree_predictions(spark, base_dir, out_dir, "gradient_boosted_trees", "gbt_regression")


def regression_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out RMSE of the tree, forest, boosted trees and elastic net: ``model, rmse, test_rows``."""
    ws, indexer, train, test = _regression_data(spark, base_dir, out_dir, "regression_report")
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        estimators = {kind: reg.tree_pipeline(indexer, kind) for kind in reg.TREE_MODELS} | {"linear": reg.elastic_net()}
        models = zip(estimators, fit_side_by_side([*estimators.values()], train))
        scored = reduce(DataFrame.unionByName, [m.transform(test).select(F.lit(name).alias("model"), "label", "prediction") for name, m in models])
        report = ws.table("report", rmse(scored, keys=["model"]))
    finally:
        train.unpersist()
        test.unpersist()
    append_report(spark, report, "regression_report")
    return report


def elastic_net_regression(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The elastic-net model: intercept, coefficients, training summary and test RMSE."""
    ws, _, train, test = _regression_data(spark, base_dir, out_dir, "elastic_net_regression")
    model = reg.fit_elastic_net(train)
    summary = reg.linear_summary(spark, model)
    test_rmse = rmse(model.transform(test)).select(F.col("rmse").alias("test_rmse"))
    return side_by_side(summary, test_rmse)


def regression_residuals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Residual of the elastic-net model for every training row."""
    ws, _, train, _ = _regression_data(spark, base_dir, out_dir, "regression_residuals")
    model = reg.fit_elastic_net(train)
    return reg.residuals(model, train)


def tree_rules(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fitted regression tree as a table of nodes."""
    ws, indexer, train, _ = _regression_data(spark, base_dir, out_dir, "tree_rules")
    model = reg.fit_tree(train, indexer, "decision_tree")
    return reg.tree_nodes(spark, model, indexer, ws.out_dir)


def influence_prediction_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted influence of every reviewer whose 19 profile features are all present.

    The model is the random forest of the regression comparison, trained on
    every valid training line; categories unseen in training go to their own
    bucket instead of failing.  Writes the predictions table keyed by ``user_id``.
    """
    ws = Workspace(spark, base_dir, "influence_prediction_scoring", out_dir)
    data = libsvm.with_vector(ws.table("training_rows", training_rows(ws)))
    indexer = reg.index_categoricals(data, handle_invalid="keep")
    model = reg.fit_tree(data, indexer, "random_forest")
    columns = features.base19_columns()
    profiles = ws.inputs.reviewers().select(
        "user_id", *[columns[c].alias(c) for c in features.BASE19]
    ).dropna(subset=features.BASE19)
    vectors = profiles.select(
        "user_id", libsvm.to_vector(F.array(*[F.col(c) for c in features.BASE19])).alias("features")
    )
    predicted = model.transform(vectors).select(
        "user_id", F.col("prediction").alias("predicted_influence")
    )
    return ws.table("predictions", predicted)


def reviewer_influence_estimates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Measured yearly influence of every reviewer who has one, and an estimate from the profile for all.

    The estimates come from a random forest over the 19 profile features, trained on the measured reviewers.  Its RMSE
    on a seeded hold-out of them goes to the report table.  One row per profile: ``user_id, measured_influence``
    (null if no review is scored), ``scored_reviews, estimated_influence`` (null if a feature is missing).  Writes the
    estimates table keyed by ``user_id``.
    """
    ws = Workspace(spark, base_dir, "reviewer_influence_estimates", out_dir)
    usable = ws.table("usable_reviews", reviews.usable_reviews(ws.inputs.reviews()))
    yearly = ws.table("yearly_ratings", ratings.yearly_ratings(usable))
    measured = user_influence(score_reviews(usable, "year", ratings=yearly)).withColumnRenamed("influence", "measured_influence")
    columns = features.base19_columns()
    profiles = ws.inputs.reviewers().select("user_id", *[columns[c].alias(c) for c in features.BASE19]).join(measured, "user_id", "left")
    profiles = ws.table("profiles", profiles.withColumn("scored_reviews", F.coalesce("scored_reviews", F.lit(0).cast("long"))))
    complete = profiles.dropna(subset=features.BASE19)
    vector = libsvm.to_vector(F.array(*[F.col(c) for c in features.BASE19])).alias("features")
    labelled = complete.where("measured_influence IS NOT NULL").select("user_id", F.col("measured_influence").alias("label"), vector)
    kept = ["user_id", "measured_influence", "scored_reviews"]
    if labelled.isEmpty():
        return ws.table("estimates", profiles.select(*kept, F.lit(None).cast("double").alias("estimated_influence")))

    # Distinct values count over all profiles; a missing one is filled by the feature's smallest, which adds none.
    least = profiles.agg(*[F.min(c).alias(c) for c in features.BASE19]).first().asDict()
    indexer = reg.index_categoricals(profiles.fillna(least).select(vector))
    train, test = train_test_split(labelled, key_cols=["user_id"])
    if not train.isEmpty():
        held_out = reg.fit_tree(train, indexer, "random_forest").transform(test)
        append_report(spark, rmse(held_out).select(F.lit("random_forest").alias("model"), "rmse", "test_rows"), "reviewer_influence_estimates")
    model = reg.fit_tree(labelled, indexer, "random_forest")
    estimated = model.transform(complete.select(*kept, vector)).select(*kept, F.col("prediction").alias("estimated_influence"))
    missing = profiles.where(reduce(Column.__or__, [F.col(c).isNull() for c in features.BASE19]))
    return ws.table("estimates", estimated.unionByName(missing.select(*kept, F.lit(None).cast("double").alias("estimated_influence"))))
