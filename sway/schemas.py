"""Declared schemas of the review site's exports and of derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven compliment counters of a reviewer profile, in alphabetical order,
# which is also their order in every feature vector.
COMPLIMENTS = [
    "compliment_cool",
    "compliment_cute",
    "compliment_funny",
    "compliment_hot",
    "compliment_list",
    "compliment_more",
    "compliment_note",
    "compliment_photos",
    "compliment_plain",
    "compliment_profile",
    "compliment_writer",
]

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

REVIEWERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("member_since", T.StringType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("fans", T.LongType()),
        T.StructField("elite", T.ArrayType(T.StringType())),
        T.StructField("friends", T.ArrayType(T.StringType())),
        T.StructField("average_stars", T.DoubleType()),
    ]
    + [T.StructField(c, T.LongType()) for c in COMPLIMENTS]
    + [T.StructField("type", T.StringType())]
)

# Raw text files (check-ins, influence hand-off, LIBSVM training file).
LINES = T.StructType([T.StructField("value", T.StringType())])

# Influence hand-off line as written by the influence jobs: numbers quoted.
INFLUENCE_LINE = T.StructType(
    [
        T.StructField("eliteID", T.StringType()),
        T.StructField("normalId", T.StringType()),
        T.StructField("influence", T.StringType()),
    ]
)

# Ratings hand-off line: every field is a quoted string.
RATINGS_LINE = T.StructType(
    [
        T.StructField("bid", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("monthYear", T.StringType()),
        T.StructField("rating", T.StringType()),
    ]
)

# Influence per reviewer, the output of every influence job.
INFLUENCE = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("influence", T.DoubleType()),
        T.StructField("scored_reviews", T.LongType()),
    ]
)
