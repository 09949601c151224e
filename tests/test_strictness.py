"""Inputs at the edge of what the readers and rules accept.  All rows are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from sway import session
from sway.models.split import assign_parts
from sway.operators import cohorts, influence
from sway.sources import influence_file, libsvm


def test_influence_lines_hold_one_object_and_a_finite_number(spark):
    good = '{"eliteID":"a","influence":"0.4"}'
    bad = [good + " junk", good + good, good + "," + good, "{'eliteID':'a','influence':'0.4'}", '{"eliteID":"a","influence":"1e999"}']
    lines = spark.createDataFrame([(x,) for x in [good, *bad]], "value string")
    assert influence_file.load_influence(lines).count() == 1
    assert {r.value for r in influence_file.influence_quarantine(lines).collect()} == set(bad)


def test_training_lines_skip_large_indices_and_numbers(spark):
    rows = [("0.5 1:2",), ("0.5 99999999999:1",), ("1e999 1:1",), ("0.5 1:1e999",)]
    parsed = libsvm.parse_training_lines(spark.createDataFrame(rows, "value string"))
    assert {r.value: r.reason for r in parsed.collect()} == {
        "0.5 1:2": None, "0.5 99999999999:1": "bad_index", "1e999 1:1": "bad_label", "0.5 1:1e999": "bad_pair"}


def test_mean_of_equal_scores_is_that_score(spark):
    scored = spark.createDataFrame([("u", 0.7)] * 3, "user_id string, score double")
    assert influence.user_influence(scored).first().influence == 0.7


def test_equal_rows_spread_over_the_parts(spark):
    parts = assign_parts(spark.range(1000).select(F.lit(1.0).alias("label")))
    counts = {r.part: r["count"] for r in parts.groupBy("part").count().collect()}
    assert sum(counts.values()) == 1000 and 300 < counts["test"] < 500


def test_capped_cohort_is_the_smallest_ids_on_all_tasks(spark):
    ids = [f"{i * 7919 % 5000:04d}" for i in range(5000)]
    reviewers = spark.createDataFrame([(i, ["None"]) for i in ids], "user_id string, elite array<string>")
    for cap in (1, 777, 6000):
        assert sorted(r.user_id for r in cohorts.normal_users(reviewers, cap).collect()) == sorted(ids)[:cap]


def test_cluster_without_a_shared_folder_is_an_error():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session())
