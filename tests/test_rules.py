"""Hand-worked cases for the scoring rules and bucket edges."""

import pytest
from pyspark.sql import functions as F

from sway.functions import buckets, scoring
from sway.functions.dates import month_index, strict_date


def _one(spark, exprs, schema, row):
    return spark.createDataFrame([row], schema).select(*exprs).first()


# (stars, before, after, trend, closeness, score)
SCORING_CASES = [
    (4, 4.0, 4.0, 1, 1.0, 1.0),   # level, stays level
    (4, 4.0, 4.5, 0, 0.4, 0.2),   # level, drifts
    (4, 3.0, 4.5, 1, 0.4, 0.7),   # rises past the review
    (4, 3.0, 3.9, 0, 1.0, 0.5),   # rises, falls short
    (2, 4.0, 1.0, 1, 0.0, 0.5),   # drops past the review
    (2, 4.0, 3.0, 0, 0.0, 0.0),   # drops, falls short
    (4, 4.2, 3.0, 0, 0.0, 0.0),   # 4.2 is within 0.2 of 4 in float, not in double
    (4, 3.8, 5.0, 1, 0.0, 0.5),   # outside the buffer in both widths
]


@pytest.mark.parametrize("stars,before,after,trend,closeness,score", SCORING_CASES)
def test_review_score_branches(spark, stars, before, after, trend, closeness, score):
    t = scoring.trend("s", "b", "a")
    c = scoring.closeness("s", "a")
    row = _one(spark, [t.alias("t"), c.alias("c"), scoring.review_score(t, c).alias("x")],
               "s long, b double, a double", (stars, before, after))
    assert row["t"] == trend
    assert row["c"] == pytest.approx(closeness, abs=1e-6)
    assert row["x"] == pytest.approx(score, abs=1e-6)


def test_missing_neighbour_gives_null_not_one(spark):
    t = scoring.trend("s", "b", "a")
    c = scoring.closeness("s", "a")
    row = _one(spark, [t.alias("t"), c.alias("c")], "s long, b double, a double", (4, 4.0, None))
    assert row["t"] is None and row["c"] is None


# (stars, before, after, hit)
HIT_CASES = [
    (4, 2.5, 13 / 3, 1),     # mean rose past the review
    (3, 3.0, 3.0, 1),        # level with the review
    (1, 3.0, 1.5, 1),        # fell past the review
    (4, 3.0, 3.05, 0),       # the mean barely moved and missed the review
    (4, 4.0, 4.1, 1),        # 4.1 is within 0.1 of 4 once rounded
    (4, 4.0, 3.9, 1),        # 3.9 too, although 4 - 3.9 > 0.1 in doubles
    (4, 4.0, 4.2, 0),
]


@pytest.mark.parametrize("stars,before,after,hit", HIT_CASES)
def test_neighbour_hit(spark, stars, before, after, hit):
    row = _one(spark, [scoring.neighbour_hit("s", "b", "a").alias("h")], "s long, b double, a double",
               (stars, before, after))
    assert row["h"] == hit


@pytest.mark.parametrize(
    "x,l5,l8,l2",
    [(-0.1, 0, 0, 0), (0.0, 0, 0, 0), (0.025, 0, 1, 0), (0.0999, 0, 3, 0), (0.1, 1, 4, 0),
     (0.35, 3, 6, 0), (0.4, 4, 7, 0), (0.5, 4, 7, 1), (1.0, 4, 7, 1), (1.2, None, None, 1)],
)
def test_label_edges(spark, x, l5, l8, l2):
    row = _one(spark, [buckets.label5("x").alias("a"), buckets.label8("x").alias("b"),
                       buckets.label2("x").alias("c")], "x double", (x,))
    assert (row["a"], row["b"], row["c"]) == (l5, l8, l2)


@pytest.mark.parametrize(
    "x,n,b10,b21",
    [(0.0, 10, 0, 0), (1.0, 10, 3, 7), (10.0, 10, 8, 17), (50.0, 10, 9, 18), (2000.0, 10, 9, 20),
     (3.0, 0, 9, 20), (None, 10, None, None), (0.25, 1, 4, 10)],
)
def test_ratio_bins(spark, x, n, b10, b21):
    row = _one(spark, [buckets.bin10("x", "n").alias("a"), buckets.bin21("x", "n").alias("b")],
               "x double, n long", (x, n))
    assert (row["a"], row["b"]) == (b10, b21)


@pytest.mark.parametrize(
    "text,ok",
    [("2015-07-04", True), ("2016-02-29", True), ("2015/07/04", False), ("04-07-2015", False),
     ("20150704", False), ("2014-6-3", False), ("2016-13-01", False), ("2015-02-30", False),
     (" 2015-07-04", False), ("2015-07-04\n", False), ("2015-07-4T", False), ("", False), (None, False)],
)
def test_strict_date(spark, text, ok):
    row = _one(spark, [strict_date("d").alias("d")], "d string", (text,))
    assert (row["d"] is not None) == ok


def test_month_index_is_consecutive_across_years(spark):
    row = spark.createDataFrame([("2014-12-10", "2015-01-15")], "a string, b string").select(
        month_index(F.to_date("a")).alias("a"), month_index(F.to_date("b")).alias("b")
    ).first()
    assert (row["a"], row["b"]) == (24180, 24181)
