"""The whole influence study, stage by stage, as one job.

1. usable reviews, yearly and monthly business ratings;
2. yearly influence of elite reviewers and of the capped never-elite group,
   written as the influence hand-off file (quoted numbers, ``eliteID`` /
   ``normalId`` lines) and loaded back through the tolerant loader;
3. the 19-feature training sets from the loaded influence (raw label for
   regression, five classes for classification), written as LIBSVM;
4. the regressor comparison (tree, forest, boosted trees, elastic net) and the
   classifier comparison (perceptron, one-vs-rest) on seeded hash splits.

Every stage reads the previous stage's written tables.  The result is a
long report: ``stage, name, metric, value``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sway.models import classifiers as clf
from sway.models import regressors as reg
from sway.models.metrics import rmse
from sway.models.split import train_test_split
from sway.operators import features, influence, ratings, reviews
from sway.plans.workspace import Workspace
from sway.sources import influence_file, libsvm

REPORT = "stage string, name string, metric string, value double"


def _long(df: DataFrame, stage: str, name_col: str, metrics: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    return df.select(F.lit(stage).alias("stage"), F.col(name_col).cast("string").alias("name"),
                     F.explode(pairs).alias("_m")).select("stage", "name", "_m.metric", "_m.value")


def influence_study(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ratings, influence, features and model comparisons; return the study report."""
    ws = Workspace(spark, base_dir, "influence_study", out_dir)
    reviewers = ws.inputs.reviewers()

    usable = ws.table("usable_reviews", reviews.usable_reviews(ws.inputs.reviews()))
    yearly = ws.table("yearly_ratings", ratings.yearly_ratings(usable))
    monthly = ws.table("monthly_ratings", ratings.monthly_ratings(usable))

    elite = ws.table("elite_influence",
                     influence.cohort_influence(usable, reviewers, "elite", "year", ratings=yearly))
    normal = ws.table("normal_influence",
                      influence.cohort_influence(usable, reviewers, "normal", "year", ratings=yearly))
    handoff_path = ws.path("influence_lines")
    influence_file.to_influence_lines(elite, "eliteID").unionByName(
        influence_file.to_influence_lines(normal, "normalId")
    ).write.text(handoff_path)
    loaded = ws.table("loaded_influence", influence_file.load_influence(spark.read.text(handoff_path)))

    raw = ws.table("features_base19_raw",
                   features.labelled_features(reviewers, loaded, "features_base19_raw")
                   .dropna(subset=features.BASE19))
    classes = ws.table("features_base19_label5",
                       features.labelled_features(reviewers, loaded, "features_base19_label5")
                       .dropna(subset=features.BASE19))
    libsvm.write_libsvm(raw, ws.path("base19_raw.libsvm"), features.BASE19)
    libsvm.write_libsvm(classes, ws.path("base19_label5.libsvm"), features.BASE19)

    def vectors(table: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = table.select("user_id", "label",
                            F.array(*[F.col(c) for c in features.BASE19]).alias("features"))
        train, test = train_test_split(rows, key_cols=["user_id", "label"])
        return libsvm.with_vector(train.drop("user_id")), libsvm.with_vector(test.drop("user_id"))

    rtrain, rtest = vectors(raw)
    rtrain = rtrain.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        indexer = reg.index_categoricals(libsvm.with_vector(
            raw.select("label", F.array(*[F.col(c) for c in features.BASE19]).alias("features"))),
            handle_invalid="keep")
        scored = None
        for kind in reg.TREE_MODELS:
            part = reg.fit_tree(rtrain, indexer, kind).transform(rtest).select(
                F.lit(kind).alias("model"), "label", "prediction")
            scored = part if scored is None else scored.unionByName(part)
        linear = reg.fit_elastic_net(rtrain).transform(rtest).select(
            F.lit("linear").alias("model"), "label", "prediction")
        regression = ws.table("regression_report", rmse(scored.unionByName(linear), keys=["model"]))
    finally:
        rtrain.unpersist()

    ctrain, ctest = vectors(classes)
    configs = [clf.Config("mlp", (19, 500, 5), 100), clf.Config("one_vs_rest", None, 100)]
    classification = clf.compare(spark, ctrain, ctest, configs).withColumn(
        "name", F.concat_ws(":", "model", F.coalesce("layers", F.lit("")), "max_iter"))

    summary = influence.cohort_summary(elite, "elite").unionByName(
        influence.cohort_summary(normal, "normal"))
    counts = spark.createDataFrame([], REPORT)
    for stage, name, table in [("ratings", "yearly", yearly), ("ratings", "monthly", monthly),
                               ("features", "base19_raw", raw), ("features", "base19_label5", classes)]:
        counts = counts.unionByName(table.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit(stage).alias("stage"), F.lit(name).alias("name"), F.lit("rows").alias("metric"),
            "value"))
    report = (
        counts.unionByName(_long(summary, "influence", "cohort",
                                 ["users", "mean_influence", "scored_reviews"]))
        .unionByName(_long(regression, "regression", "model", ["rmse", "test_rows"]))
        .unionByName(_long(classification, "classification", "name",
                           ["accuracy", "weighted_fpr", "weighted_tpr"]))
    )
    return ws.table("study_report", report)
