"""Plan shape of the influence jobs: pruned scans, no Python, no cartesian product."""

import pytest

from sway.operators import influence, neighbours, reviews
from sway.sources.tables import TableFolder


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf01):
    folder = TableFolder(spark, sf01)
    return folder.reviews(), folder.reviewers()


@pytest.mark.parametrize("grain,direction,cohort", [
    ("year", "as_coded", "elite"), ("month", "as_coded", "elite"),
    ("month", "chronological", "elite"), ("year", "as_coded", "normal"),
])
def test_influence_plan(tables, grain, direction, cohort):
    rv, users = tables
    plan = plan_text(influence.cohort_influence(reviews.usable_reviews(rv), users, cohort, grain,
                                                direction, cap=47343 if cohort == "normal" else None))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "text" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_neighbour_plan_has_no_business_wide_review_window(tables):
    rv, users = tables
    df = neighbours.neighbour_review_hits(reviews.usable_reviews(rv), users)
    plan = plan_text(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "SinglePartition"):
        assert banned not in plan
    # the per-day rows are cut to k per map task before the shuffle
    assert "WindowGroupLimit" in plan or "Partial" in plan


def test_dates_are_read_once_per_review(tables):
    plan = reviews.usable_reviews(tables[0])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
    assert plan.index("RLIKE") > plan.index("Window")  # below the window, so that texts of dates aren't sorted


def test_scored_reviews_are_not_sorted_by_period(spark):
    from study_rows import reviews_df

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "ShuffledHashJoin" in plan_text(influence.score_reviews(reviews.usable_reviews(reviews_df(spark)), "month"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
