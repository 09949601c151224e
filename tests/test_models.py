"""Model jobs: the laws they must satisfy, metrics against Spark's evaluators, planted signals."""

import dataclasses
import math

import pytest
from pyspark.sql import functions as F
from sway.models.split import assign_parts, train_test_split
from sway.plans import model_jobs
from sway.sources import libsvm


@pytest.fixture(scope="module")
def valid_lines(spark, sf01):
    from sway.sources.tables import TableFolder

    return libsvm.load_training_lines(TableFolder(spark, sf01).lines("training_lines")).cache()


def test_training_file_load_keeps_width_and_skips_bad_lines(spark):
    # made-up training lines: sparse, trailing space, blank, nan label, bad index order
    lines = spark.createDataFrame(
        [("0.5 1:2 3:4",), ("0.25 19:1 ",), ("",), ("nan 1:1",), ("0.1 3:1 2:1",), ("0.7",),
         ("0.3 20:1",), ("0.2 1:1 1:2",), ("0.4  1:1",), ("0.6 1",), ("0.3 1:x",)],
        "value string",
    )
    parsed = {r.value: (r.label, r.features, r.reason)
              for r in libsvm.parse_training_lines(lines).collect()}
    assert parsed["0.5 1:2 3:4"][1] == [2.0, 0.0, 4.0] + [0.0] * 16
    assert parsed["0.25 19:1 "][1] == [0.0] * 18 + [1.0]
    assert parsed["0.7"][1] == [0.0] * 19
    assert parsed[""][2] == "blank"
    assert parsed["nan 1:1"][2] == "bad_label"
    assert parsed["0.1 3:1 2:1"][2] == "bad_index"
    assert parsed["0.3 20:1"][2] == "bad_index"
    assert parsed["0.2 1:1 1:2"][2] == "bad_index"
    assert parsed["0.4  1:1"][2] == "bad_pair"
    assert parsed["0.6 1"][2] == "bad_pair"
    assert parsed["0.3 1:x"][2] == "bad_pair"


def test_split_is_repeatable_and_partition_free(spark, valid_lines):
    a = assign_parts(valid_lines, key_cols=["label", "features"])
    b = assign_parts(valid_lines.repartition(5), key_cols=["label", "features"])
    def key(r):
        return (r.label, tuple(r.features), r.part)

    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))
    n = valid_lines.count()
    tests = a.where("part = 'test'").count()
    assert abs(tests - 0.4 * n) <= 3 * math.sqrt(n) + 1


def test_holdout_rows_add_up(spark, sf01, valid_lines):
    row = model_jobs.mlp_classifier_holdout(spark, sf01).first()
    assert row.train_rows + row.test_rows == valid_lines.where("label <= 1").count()
    assert 0.0 <= row.accuracy <= 1.0
    assert row.test_error == pytest.approx(1 - row.accuracy)


def test_confusion_matrix_law(spark, sf01):
    cells = model_jobs.mlp_holdout_confusion_matrix(spark, sf01).collect()
    acc = model_jobs.mlp_classifier_holdout(spark, sf01).first()
    total = sum(c.n for c in cells)
    assert total == acc.test_rows
    assert sum(c.n for c in cells if c["class"] == c.prediction) / total == pytest.approx(acc.accuracy)


def test_tree_predictions_are_leaf_means(spark, sf01, valid_lines):
    pred = model_jobs.decision_tree_regression(spark, sf01)
    train, _ = train_test_split(valid_lines, key_cols=["label", "features"])
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    values = [r.prediction for r in pred.select("prediction").distinct().collect()]
    assert len(values) <= 32
    assert all(lo - 1e-12 <= v <= hi + 1e-12 for v in values)


def test_forest_stays_in_label_range(spark, sf01, valid_lines):
    pred = model_jobs.random_forest_regression(spark, sf01)
    train, _ = train_test_split(valid_lines, key_cols=["label", "features"])
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    got = pred.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo - 1e-12 <= got[0] and got[1] <= hi + 1e-12


def test_elastic_net_laws(spark, sf01, valid_lines):
    row = model_jobs.elastic_net_regression(spark, sf01).first()
    assert len(row.coefficients) == 19
    assert all(c == 0.0 for c in row.coefficients)
    train, _ = train_test_split(valid_lines, key_cols=["label", "features"])
    mean, var = train.agg(F.avg("label"), F.var_pop("label")).first()
    assert row.intercept == pytest.approx(mean, abs=1e-9)
    assert row.r2 == pytest.approx(1 - row.train_rmse ** 2 / var, abs=1e-9)
    residuals = model_jobs.regression_residuals(spark, sf01)
    bad = residuals.where(F.abs(F.col("residual") - (F.col("label") - F.col("prediction"))) > 0)
    assert bad.count() == 0
    rms = residuals.agg(F.sqrt(F.avg(F.col("residual") ** 2))).first()[0]
    assert rms == pytest.approx(row.train_rmse, rel=1e-9)


def test_tree_rules_shape(spark, sf01):
    nodes = {r.node_id: r for r in model_jobs.tree_rules(spark, sf01).collect()}
    assert max(n.depth for n in nodes.values()) <= 5
    roots = [n for n in nodes.values() if n.parent_id is None]
    assert len(roots) == 1 and roots[0].depth == 0
    for n in nodes.values():
        children = [c for c in nodes.values() if c.parent_id == n.node_id]
        if n.is_leaf:
            assert not children and n.feature is None
        else:
            assert len(children) == 2 and sum(c.rows for c in children) == n.rows
            assert 1 <= n.feature <= 19


def test_prediction_scoring_covers_complete_profiles(spark, sf01, valid_lines):
    from sway.operators.features import BASE19, base19_columns
    from sway.sources.tables import TableFolder

    got = model_jobs.influence_prediction_scoring(spark, sf01)
    columns = base19_columns()
    complete = TableFolder(spark, sf01).reviewers().select(
        "user_id", *[columns[c].alias(c) for c in BASE19]).dropna()
    assert got.count() == complete.count() == got.select("user_id").distinct().count()
    lo, hi = valid_lines.agg(F.min("label"), F.max("label")).first()
    p = got.agg(F.min("predicted_influence"), F.max("predicted_influence")).first()
    assert lo - 1e-12 <= p[0] and p[1] <= hi + 1e-12


def test_profile_classification_report_rows(spark, sf01):
    rows = {r.model: r for r in model_jobs.profile_classification_report(spark, sf01).collect()}
    assert set(rows) == {"mlp", "one_vs_rest"}
    assert rows["mlp"].layers == "19,500,5" and rows["one_vs_rest"].layers is None
    for r in rows.values():
        assert r.max_iter == 100 and 0 <= r.accuracy <= 1 and 0 <= r.weighted_fpr <= 1
        assert r.weighted_tpr == pytest.approx(r.accuracy)
        assert r.test_error == pytest.approx(1 - r.accuracy)


def test_study_report_has_every_stage(spark, sf001):
    from sway.plans.study import influence_study

    report = influence_study(spark, sf001).collect()
    stages = {r.stage for r in report}
    assert stages == {"ratings", "influence", "features", "regression", "classification"}
    users = {r.name: r.value for r in report if r.stage == "influence" and r.metric == "users"}
    assert set(users) == {"elite", "normal"}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_reviewer_has_an_estimate_within_the_measured_range(spark, request, folder):
    from sway.operators.features import BASE19, base19_columns
    from sway.plans.influence_jobs import elite_yearly_influence, normal_yearly_influence_uncapped
    from sway.sources.tables import TableFolder

    base = request.getfixturevalue(folder)
    rows = {r.user_id: r for r in model_jobs.reviewer_influence_estimates(spark, base).collect()}
    columns = base19_columns()
    features = {r.user_id: tuple(r)[1:] for r in TableFolder(spark, base).reviewers().select("user_id", *[columns[c].alias(c) for c in BASE19]).collect()}
    assert rows.keys() == features.keys()
    measured = {r.user_id: (r.influence, r.scored_reviews) for job in (elite_yearly_influence, normal_yearly_influence_uncapped) for r in job(spark, base).collect()}
    trained, by_features = [measured[u][0] for u in measured if None not in features[u]], {}
    for user, r in rows.items():
        assert (r.measured_influence, r.scored_reviews) == measured.get(user, (None, 0))
        assert (r.estimated_influence is None) == (None in features[user])
        if r.estimated_influence is not None:
            assert min(trained) - 1e-12 <= r.estimated_influence <= max(trained) + 1e-12
            assert by_features.setdefault(features[user], r.estimated_influence) == r.estimated_influence


def test_no_estimates_without_measured_influence(spark, scratch, sf001):
    for name in ("reviewers", "reviews"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.limit(0) if name == "reviews" else table).write.parquet(f"{scratch}/{name}.parquet")
    rows = model_jobs.reviewer_influence_estimates(spark, scratch).collect()
    assert rows and all(r[1:] == (None, 0, None) for r in rows)


def test_no_step_on_one_pair_parses_its_whole_line_again(spark):
    lines = spark.createDataFrame([("0.5 1:1 2:2",)], "value string")
    plan = libsvm.load_training_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    bodies = plan.split("lambdafunction(")[1:]
    assert bodies
    for body in bodies:
        depth = 1
        for end, c in enumerate(body):
            depth += (c == "(") - (c == ")")
            if depth == 0:
                break
        assert "regexp_replace(" not in body[:end]


def test_training_lines_with_unordered_or_repeated_indices_are_refused(spark):
    lines = spark.createDataFrame([("0.5 1:1 2:2",), ("0.5",), ("0.5 2:1 1:2",), ("0.5 1:1 1:2",), ("0.5 1:1 20:2",), ("0.5 99999999999:1",)], "value string")
    reasons = {r["value"]: r["reason"] for r in libsvm.parse_training_lines(lines).collect()}
    assert [reasons[v] for v in ("0.5 1:1 2:2", "0.5")] == [None, None]
    assert {r for v, r in reasons.items() if v not in ("0.5 1:1 2:2", "0.5")} == {"bad_index"}
