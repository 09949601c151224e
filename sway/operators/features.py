"""Feature sets: reviewer profiles labelled with their influence.

Every preset joins the loaded influence scores of one id field (``eliteID``
or ``normalId``) to the reviewer profiles on ``user_id``, computes a label
from the influence and a list of named feature columns from the profile,
and keeps one row per reviewer and distinct label.  A preset is a pure
``select`` over that join, so it stays inside whole-stage code generation.

Ratios ``x / review_count`` are null when the count is 0; list lengths count
``"None"`` as one entry and are null for a null list; a null input gives a
null feature.  The binned presets put every ratio of a reviewer with no
reviews in the top bin.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sway.functions import buckets
from sway.functions.profile import join_year, list_length, per_review
from sway.schemas import COMPLIMENTS

# Column names of the 19-feature sets, in vector order.
BASE19 = (
    ["average_stars"]
    + COMPLIMENTS
    + [
        "cool_per_review",
        "elite_count",
        "fans",
        "friends_count",
        "funny_per_review",
        "review_count",
        "useful_per_review",
    ]
)
VOTES3 = ["cool_per_review", "funny_per_review", "useful_per_review"]
NO_COMPLIMENTS = [c for c in BASE19 if c not in COMPLIMENTS]
WITH_JOIN_YEAR = BASE19 + ["join_year"]


def _d(c: Column) -> Column:
    return c.cast("double")


def base19_columns() -> dict[str, Column]:
    """The 19 profile features: counts raw, votes per review, list lengths."""
    cols = {"average_stars": _d(F.col("average_stars"))}
    cols.update({c: _d(F.col(c)) for c in COMPLIMENTS})
    cols.update(
        {
            "cool_per_review": per_review("cool"),
            "elite_count": _d(list_length("elite")),
            "fans": _d(F.col("fans")),
            "friends_count": _d(list_length("friends")),
            "funny_per_review": per_review("funny"),
            "review_count": _d(F.col("review_count")),
            "useful_per_review": per_review("useful"),
        }
    )
    return cols


def ratio19_columns() -> dict[str, Column]:
    """Compliments and votes per review; stars, fans and count raw."""
    cols = base19_columns()
    cols.update({c: per_review(c) for c in COMPLIMENTS})
    return cols


def _binned19(binner: Callable[[str, str], Column], bin_review_count: bool) -> dict[str, Column]:
    def b(name: str) -> Column:
        return _d(binner(name, "review_count"))

    cols = {"average_stars": b("average_stars")}
    cols.update({c: b(c) for c in COMPLIMENTS})
    cols.update(
        {
            "cool_per_review": b("cool"),
            "elite_count": _d(list_length("elite")),
            "fans": b("fans"),
            "friends_count": _d(list_length("friends")),
            "funny_per_review": b("funny"),
            "review_count": b("review_count") if bin_review_count else _d(F.col("review_count")),
            "useful_per_review": b("useful"),
        }
    )
    return cols


def bin10_columns() -> dict[str, Column]:
    """Every ratio in 10 coarse bins; ``review_count`` binned against itself."""
    return _binned19(buckets.bin10, bin_review_count=True)


def bin21_columns() -> dict[str, Column]:
    """Every ratio in 21 fine bins; ``review_count`` raw."""
    return _binned19(buckets.bin21, bin_review_count=False)


def with_join_year_columns() -> dict[str, Column]:
    cols = base19_columns()
    cols["join_year"] = _d(join_year("member_since"))
    return cols


LABELS: dict[str, Callable[[Column], Column]] = {
    # raw influence; only the study's "invalid" marker -1 is dropped
    "raw": lambda x: F.when(x != F.lit(-1.0), x),
    "label5": buckets.label5,
    "label8": buckets.label8,
    "label2": buckets.label2,
}


@dataclass(frozen=True)
class Preset:
    """A feature set: id field, label scheme and feature columns."""

    name: str
    id_field: str
    label: str
    columns: Callable[[], dict[str, Column]]
    order: tuple[str, ...]


PRESETS = {
    p.name: p
    for p in [
        Preset("features_votes3", "eliteID", "label5", base19_columns, tuple(VOTES3)),
        Preset("features_votes3_label2", "eliteID", "label2", base19_columns, tuple(VOTES3)),
        Preset("features_base19_raw", "eliteID", "raw", base19_columns, tuple(BASE19)),
        Preset("features_base19_label5", "eliteID", "label5", base19_columns, tuple(BASE19)),
        Preset("features_base19_label8", "normalId", "label8", base19_columns, tuple(BASE19)),
        Preset("features_ratio19", "eliteID", "label5", ratio19_columns, tuple(BASE19)),
        Preset("features_bin10", "eliteID", "label5", bin10_columns, tuple(BASE19)),
        Preset("features_bin21", "eliteID", "label5", bin21_columns, tuple(BASE19)),
        Preset("features_no_compliments", "eliteID", "raw", base19_columns, tuple(NO_COMPLIMENTS)),
        Preset("features_with_join_year", "eliteID", "raw", with_join_year_columns,
               tuple(WITH_JOIN_YEAR)),
    ]
}


def labelled_features(reviewers: DataFrame, influence: DataFrame, preset: Preset | str) -> DataFrame:
    """``user_id, label, <features>`` for one preset.

    ``influence`` is the loaded hand-off file (``user_id, id_field,
    influence``).  Rows whose label is invalid (null) are dropped.
    """
    if isinstance(preset, str):
        preset = PRESETS[preset]
    scores = influence.where(F.col("id_field") == preset.id_field).select("user_id", "influence")
    columns = preset.columns()
    label = LABELS[preset.label](F.col("influence"))
    joined = scores.join(reviewers, "user_id", "inner")
    rows = joined.select(
        "user_id",
        _d(label).alias("label"),
        *[columns[c].alias(c) for c in preset.order],
    ).where(F.col("label").isNotNull())
    return rows.dropDuplicates(["user_id", "label"])
