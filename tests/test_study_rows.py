"""The influence jobs on a tiny hand-worked study (see study_rows.py)."""

import pytest
from pyspark.sql import functions as F

from sway.operators import cohorts, influence, neighbours, ratings, reviews
from study_rows import reviewers_df, reviews_df


@pytest.fixture(scope="module")
def usable(spark):
    return reviews.usable_reviews(reviews_df(spark)).cache()


@pytest.fixture(scope="module")
def users(spark):
    return reviewers_df(spark).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_yearly_ratings(usable):
    got = {(r.business_id, r.year): r.rating for r in ratings.yearly_ratings(usable).collect()}
    assert got == {("b1", 2014): 2.5, ("b1", 2015): 3.0, ("b1", 2016): 4.5,
                   ("b2", 2013): 3.0, ("b2", 2015): 3.0, ("b2", 2016): 3.0}


def test_elite_yearly(usable, users):
    got = as_dict(influence.cohort_influence(usable, users, "elite", "year"), "user_id", "influence")
    assert got == pytest.approx({"e1": 0.7, "e2": 0.0}, abs=1e-6)


def test_elite_monthly_as_coded_and_chronological(usable, users):
    coded = as_dict(influence.cohort_influence(usable, users, "elite", "month", "as_coded"),
                    "user_id", "influence")
    chrono = as_dict(influence.cohort_influence(usable, users, "elite", "month", "chronological"),
                     "user_id", "influence")
    assert coded == pytest.approx({"e1": 0.0, "e2": 0.0}, abs=1e-6)
    assert chrono == pytest.approx({"e1": 1.0, "e2": 0.0}, abs=1e-6)


def test_normal_yearly_and_monthly(usable, users):
    yearly = as_dict(influence.cohort_influence(usable, users, "normal", "year", cap=47343),
                     "user_id", "influence")
    assert yearly == pytest.approx({"n1": 0.7}, abs=1e-6)
    monthly = influence.cohort_influence(usable, users, "normal", "month", "as_coded", cap=47343)
    assert monthly.count() == 0


def test_cap_takes_smallest_ids_before_joins(usable, users):
    capped = as_dict(influence.cohort_influence(usable, users, "normal", "year", cap=1),
                     "user_id", "influence")
    assert capped == pytest.approx({"n1": 0.7}, abs=1e-6)
    only_n2 = cohorts.normal_users(users, cap=2).collect()
    assert sorted(r.user_id for r in only_n2) == ["n1", "n2"]


def test_summary_and_threshold(usable, users):
    elite = influence.cohort_influence(usable, users, "elite", "year")
    row = influence.cohort_summary(elite, "elite").first()
    assert (row.users, row.scored_reviews) == (2, 2)
    assert row.mean_influence == pytest.approx(0.35, abs=1e-6)
    kept = influence.influential_users(elite, 0.7).collect()
    assert [r.user_id for r in kept] == ["e1"]


def test_neighbour_means(usable):
    got = {r.review_id: (r.earlier_mean, r.later_mean)
           for r in neighbours.neighbour_review_means(usable).collect()}
    assert got["r03"] == pytest.approx((2.5, 13 / 3))
    assert got["r04"] == pytest.approx((2.5, 13 / 3))
    assert got["r09"] == pytest.approx((3.0, 3.0))
    assert got["r01"][0] is None


def test_neighbour_influence(usable, users):
    hits = neighbours.neighbour_review_hits(usable, users)
    got = as_dict(neighbours.user_hit_rate(hits), "user_id", "influence")
    assert got == {"e1": 1.0}


def test_cohorts_partition_reviewers(users):
    rows = cohorts.reviewer_cohorts(users).collect()
    assert len(rows) == users.count() == len({r.user_id for r in rows})
    got = {r.user_id: (r.cohort, r.elite_years) for r in rows}
    assert got["x1"] == ("elite", 0) and got["x2"] == ("elite", 0)
    assert got["n1"] == ("normal", 0) and got["e1"] == ("elite", 1)


def test_corrections_and_repeats(spark, users):
    # a repeat of r03 and a later correction of r04 to five stars (rows made up for the test)
    base = reviews_df(spark)
    repeat = base.where("review_id = 'r03'")
    fixed = base.where("review_id = 'r04'").withColumn("stars", F.lit(5).cast("long")).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY"))
    usable = reviews.usable_reviews(base.unionByName(repeat).unionByName(fixed))
    assert usable.count() == 10
    got = {(r.business_id, r.year): r.rating for r in ratings.yearly_ratings(usable).collect()}
    assert got[("b1", 2015)] == pytest.approx((4 + 5 + 4) / 3)


def test_repartitioning_changes_nothing(spark, users):
    base = reviews_df(spark)
    a = influence.cohort_influence(reviews.usable_reviews(base), users, "elite", "year")
    b = influence.cohort_influence(reviews.usable_reviews(base.repartition(7, "business_id")), users,
                                   "elite", "year")
    assert sorted(a.collect()) == sorted(b.collect())


def test_salted_joins_give_the_same_rows(usable, users):
    # a bound of one review per task makes every period and day hot
    plain = influence.score_reviews(usable, "year")
    salted = influence.score_reviews(usable, "year", rows_per_task=1)
    assert sorted(plain.collect()) == sorted(salted.collect())
    a = neighbours.neighbour_review_means(usable)
    b = neighbours.neighbour_review_means(usable, rows_per_task=1)
    assert sorted(a.collect()) == sorted(b.collect())
    elite = influence.cohort_influence(usable, users, "elite", "year")
    x1 = influence.business_influence_exposure(usable, users, elite)
    x2 = influence.business_influence_exposure(usable, users, elite, rows_per_task=1)
    assert sorted(x1.collect()) == sorted(x2.collect())
    c1 = ratings.review_rating_context(usable)
    c2 = ratings.review_rating_context(usable, rows_per_task=1)
    assert sorted(c1.collect()) == sorted(c2.collect())
    e1 = neighbours.active_elite_reviews(usable, users)
    e2 = neighbours.active_elite_reviews(usable, users, rows_per_task=1)
    assert sorted(e1.collect()) == sorted(e2.collect())
    h1 = neighbours.neighbour_review_hits(usable, users)
    h2 = neighbours.neighbour_review_hits(usable, users, rows_per_task=1)
    assert sorted(h1.collect()) == sorted(h2.collect())


def test_period_lookup_respects_gaps(spark, usable):
    yearly = ratings.yearly_ratings(usable)
    rows = usable.select("review_id", "business_id", F.year("date").alias("year"))
    before = ratings.period_lookup(rows, yearly, "year", -1, "before")
    got = {r.review_id: r.before for r in before.collect()}
    assert got["r03"] == 2.5          # 2014 of b1
    assert got["r09"] is None         # b2 has no 2014: a gap, not the 2013 mean
    assert got["r08"] is None


def test_delivered_ratings_need_no_row_for_a_reviews_own_year(spark):
    usable = reviews.usable_reviews(reviews_df(spark))
    # b1 has no rating for 2015, the year of the scored reviews, and 2014 comes twice
    delivered = spark.createDataFrame([("b1", 2014, 2.0), ("b1", 2014, 3.0), ("b1", 2016, 4.5)],
                                      "business_id string, year int, rating double")
    scored = {r.review_id: (r.before, r.after) for r in influence.score_reviews(usable, "year", ratings=delivered).collect()}
    assert scored == {r: (2.5, 4.5) for r in ("r03", "r04", "r05")}
