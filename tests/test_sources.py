"""Readers and writers: influence lines, LIBSVM and hand-off round trips, quantiles."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sway.operators.lines import checkin_hours, parse_checkins
from sway.operators.features import BASE19
from sway.plans import feature_jobs, review_jobs
from sway.sources import influence_file, libsvm


def test_influence_lines_are_classified(spark):
    # made-up hand-off lines covering every kind of bad line
    lines = spark.createDataFrame(
        [('{"eliteID":"u1","influence":"0.41"}',), ('{"normalId":"u2","influence":0.07}',),
         ('{"normalId":"u3","influence":"NaN"}',), ('{"normalId":"u4","influence":""}',),
         ('{"eliteID":"u5","influ',), ("Average = 0.17",), ('{"eliteID":"","influence":"0.2"}',),
         ('{"eliteID":"u6","influence":"1.5"}',), ('{"eliteID":"u1","influence":"0.41"}',)],
        "value string",
    )
    parsed = {r.value: (r.user_id, r.id_field, r.influence, r.reason)
              for r in influence_file.parse_influence_lines(lines).collect()}
    assert parsed['{"eliteID":"u1","influence":"0.41"}'] == ("u1", "eliteID", 0.41, None)
    assert parsed['{"normalId":"u2","influence":0.07}'] == ("u2", "normalId", 0.07, None)
    assert parsed['{"normalId":"u3","influence":"NaN"}'][3] == "bad_influence"
    assert parsed['{"normalId":"u4","influence":""}'][3] == "bad_influence"
    assert parsed['{"eliteID":"u5","influ'][3] == "not_json_object"
    assert parsed["Average = 0.17"][3] == "not_json_object"
    assert parsed['{"eliteID":"","influence":"0.2"}'][3] == "missing_id"
    assert parsed['{"eliteID":"u6","influence":"1.5"}'][2] == 1.5
    loaded = influence_file.load_influence(lines)
    assert loaded.count() == 3


def test_influence_lines_round_trip(spark, scratch):
    influence = spark.createDataFrame([("a", 0.25), ("b", 1.0)], "user_id string, influence double")
    path = scratch + "/influence"
    influence_file.write_influence_json(influence, path, "normalId")
    back = influence_file.load_influence(spark.read.text(path))
    assert sorted((r.user_id, r.id_field, r.influence) for r in back.collect()) == [
        ("a", "normalId", 0.25), ("b", "normalId", 1.0)]


def test_training_set_round_trip_keeps_trailing_zeros(spark, sf01, odd):
    for folder in (sf01, odd):
        table = feature_jobs.features_base19_raw(spark, folder).dropna()
        written = sorted((r.label, tuple(float(r[c]) for c in BASE19)) for r in table.collect())
        back = feature_jobs.training_set_round_trip(spark, folder)
        got = sorted((r.label, tuple(r.features)) for r in back.collect())
        assert got == written


def test_libsvm_writes_zeros(spark, scratch):
    df = spark.createDataFrame([(1.0, [0.0, 2.0, 0.0])], "label double, features array<double>")
    path = scratch + "/set.libsvm"
    libsvm.write_libsvm(df, path)
    text = [r.value for r in spark.read.text(path).collect()]
    assert text == ["1.0 1:0.0 2:2.0 3:0.0"]
    back = libsvm.read_libsvm(spark, path, 3).first()
    assert back.features == [0.0, 2.0, 0.0]


def test_ratings_handoff_round_trip(spark, sf01, odd):
    for folder in (sf01, odd):
        back = feature_jobs.ratings_handoff_round_trip(spark, folder)
        expected = review_jobs.business_yearly_ratings(spark, folder).drop("reviews")
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_quantiles_are_values_within_rank_band(spark, sf01, odd):
    for folder in (sf01, odd):
        got = feature_jobs.influence_quantiles(spark, folder).collect()
        loaded = feature_jobs.influence_file_load(spark, folder).toPandas()
        for r in got:
            values = loaded[loaded.id_field == r.id_field].influence.sort_values().reset_index(drop=True)
            n = len(values)
            assert r.influence in set(values)
            below = (values < r.influence).sum()
            at_most = (values <= r.influence).sum()
            target = r.q * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def test_checkin_line_count(spark, sf01):
    n = pd.read_parquet(sf01 + "/checkin_lines.parquet").shape[0]
    assert review_jobs.checkin_line_count(spark, sf01).first().lines == n
    empty = spark.createDataFrame([], "value string")
    assert review_jobs.line_count(empty).first().lines == 0


def test_validation_partitions_distinct_rows(spark, odd, scratch):
    quarantine = review_jobs.review_validation(spark, odd, scratch)
    usable = review_jobs.usable_reviews_table(spark, scratch)
    distinct = spark.read.parquet(odd + "/reviews.parquet").select("review_id", "ingested_at").distinct()
    both = quarantine.select("review_id", "ingested_at").unionByName(usable.select("review_id", "ingested_at"))
    assert both.count() == distinct.count()
    assert both.exceptAll(distinct).count() == 0
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "superseded", "missing_user", "missing_business", "missing_stars", "bad_date"}
    assert quarantine.where(F.col("reason") == "superseded").count() > 0


def test_checkin_entries_that_name_no_hour_or_count_are_skipped(spark):
    # made-up lines: a repeat, a second line of b1, odd entries, and lines that are no check-ins
    lines = ['{"business_id":"b1","time":{"Fri-19":2,"Fri-24":1,"Day-3":1,"Mon-0":"4","Tue-5":1.5,"Wed-6":0,"Sun-23":-1}}'] * 2 + [
        ' {"business_id":"b1","time":{"Fri-19":3}} ', '{"business_id":7,"time":{"Fri-1":1}}', '{"business_id":"","time":{"Fri-1":1}}',
        '{"business_id":"b2","time":5}', '{"business_id":"b2","time":{"Fri-1":1}', '{"business_id":"b3","time":{"Fri-1":1}} x', "", "  ", None]
    parsed = parse_checkins(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert [tuple(r) for r in checkin_hours(parsed).collect()] == [("b1", "Fri", 19, 5)]
    assert parsed.where("business_id IS NULL").count() == 7
