"""A tiny study built by the tests: four reviewers, two businesses, eleven reviews.

The rows are made up for the tests.  e1 was elite in 2015 and e2 in 2014;
n1 and n2 were never elite; x1 (empty list) and x2 (null list) count as
elite but have no reviews.
"""

import datetime

from pyspark.sql import Row

from sway import schemas

T0 = datetime.datetime(2018, 1, 1)

# review_id, user_id, business_id, stars, date
REVIEWS = [
    ("r01", "n1", "b1", 2, "2014-03-01"),   # no earlier period
    ("r02", "n2", "b1", 3, "2014-12-10"),   # December next to January
    ("r03", "e1", "b1", 4, "2015-01-15"),   # influential review
    ("r04", "e2", "b1", 1, "2015-01-15"),   # same-day tie; author not elite that year
    ("r05", "n1", "b1", 4, "2015-02-20"),
    ("r06", "n2", "b1", 4, "2016-05-05"),   # no later year
    ("r07", "n1", "b1", 5, "2016-06-06"),   # no later period
    ("r08", "n1", "b2", 3, "2013-07-01"),   # what lag would wrongly pick for r09
    ("r09", "e1", "b2", 3, "2015-07-01"),   # gap in 2014
    ("r10", "n2", "b2", 3, "2016-07-01"),
    ("r11", None, "b1", 1, "2016-08-01"),   # no author: dropped everywhere
]

ELITE = {"e1": ["2015"], "e2": ["2014"], "n1": ["None"], "n2": ["None"], "x1": [], "x2": None}


def reviews_df(spark, extra=()):
    rows = []
    for i, (rid, uid, bid, stars, date) in enumerate(list(REVIEWS) + list(extra)):
        rows.append((rid, uid, bid, stars, date, "text", 0, 0, 0, "review",
                     T0 + datetime.timedelta(minutes=i)))
    return spark.createDataFrame(rows, schemas.REVIEWS)


def reviewers_df(spark):
    rows = []
    for uid, elite in ELITE.items():
        values = dict(user_id=uid, name=uid, review_count=5, member_since="2012-03", useful=10,
                      funny=5, cool=3, fans=1, elite=elite, friends=["None"], average_stars=3.5,
                      type="user")
        values.update({c: 1 for c in schemas.COMPLIMENTS})
        rows.append(Row(**values))
    return spark.createDataFrame(
        [tuple(r[f] for f in schemas.REVIEWERS.fieldNames()) for r in rows], schemas.REVIEWERS
    )
