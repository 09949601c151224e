"""Streaming jobs on deliveries built by the test: corrections, stale re-deliveries, restarts."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from sway import schemas
from sway.operators import influence, reviews
from sway.streaming import current
from study_rows import reviews_df


def deliveries(spark):
    """Three made-up deliveries of the study's reviews."""
    base = reviews_df(spark)
    late = F.col("ingested_at") + F.expr("INTERVAL 30 DAYS")
    corrected = (base.where("review_id = 'r04'").withColumn("stars", F.lit(5).cast("long"))
                 .withColumn("ingested_at", late))
    moved = (base.where("review_id = 'r09'").withColumn("date", F.lit("2016-07-02"))
             .withColumn("ingested_at", late))
    broken = (base.where("review_id = 'r06'").withColumn("date", F.lit("2016-02-30"))
              .withColumn("ingested_at", late))
    first = base.where("review_id < 'r06'")
    second = base.where("review_id >= 'r06'").unionByName(corrected).unionByName(moved)
    # a stale re-delivery of the old r04, a repeat of r03, and r06 replaced by a bad date
    third = base.where("review_id in ('r03', 'r04')").unionByName(broken)
    return [first, second, third]


def everything(spark):
    parts = deliveries(spark)
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run(spark, folder, start, parts):
    source = os.path.join(folder, "incoming")
    spark.createDataFrame([], schemas.REVIEWS).write.parquet(source)
    query = start(source)
    try:
        for part in parts[:2]:
            part.write.mode("append").parquet(source)
            query.processAllAvailable()
    finally:
        query.stop()
    query = start(source)
    try:
        parts[2].write.mode("append").parquet(source)
        query.processAllAvailable()
    finally:
        query.stop()


def test_upsert_keeps_newest_version(spark, scratch):
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    run(spark, scratch, lambda src: current.start_upsert_stream(spark, src, table, ck), deliveries(spark))
    got = current.current_reviews(spark, table)
    expected = reviews.latest_versions(everything(spark)).select(*schemas.REVIEWS.fieldNames())
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.where("review_id = 'r04'").first().stars == 5


def test_upsert_batch_is_order_free(spark):
    parts = deliveries(spark)
    empty = spark.createDataFrame([], schemas.REVIEWS)
    forward = current.upsert_batch(current.upsert_batch(current.upsert_batch(empty, parts[0]), parts[1]),
                                   parts[2])
    backward = current.upsert_batch(current.upsert_batch(current.upsert_batch(empty, parts[2]), parts[1]),
                                    parts[0])
    assert sorted(forward.collect()) == sorted(backward.collect())
    assert datetime.datetime(2018, 1, 1) < forward.where("review_id = 'r04'").first().ingested_at
