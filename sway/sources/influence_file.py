"""The influence hand-off file: one JSON object per line, numbers quoted.

A line looks like ``{"eliteID":"…","influence":"0.412"}`` for an elite
reviewer or ``{"normalId":"…","influence":"0.07"}`` for a never-elite one.
Older files end with a non-JSON ``Average = …`` trailer, and deliveries
contain truncated lines, ``"NaN"`` and empty
values, bare (unquoted) numbers and repeated lines.

A line is *valid* when it is a complete JSON object with a non-empty
``eliteID`` or ``normalId`` and an ``influence`` that is a finite decimal
number, quoted or bare.  Values outside [0, 1] are valid here; the label
schemes decide what to do with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sway import schemas

# A finite decimal number: 0.41, .5, 3, 1e-3 (no NaN, no Infinity).
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

ID_FIELDS = ("eliteID", "normalId")


def parse_number(text) -> F.Column:
    """The double of a finite decimal number written as text; null otherwise."""
    c = F.col(text) if isinstance(text, str) else text
    number = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_object(text: str, schema: StructType) -> F.Column:
    """The fields of a text that is one JSON object and nothing else; null otherwise.

    As the only element of an array, an object can have nothing after it.
    """
    items = F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), ArrayType(schema), {"allowSingleQuotes": "false"})
    whole = F.json_object_keys(text).isNotNull() & (F.size(items) == 1)
    return F.when(whole, F.try_element_at(items, F.lit(1)))


def _non_empty(c):
    return c.isNotNull() & (c != F.lit(""))


def parse_influence_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``user_id, id_field, influence`` and a ``reason``.

    ``reason`` is null for a valid line, else ``'not_json_object'``,
    ``'missing_id'`` or ``'bad_influence'``.
    """
    parsed = lines.select(
        F.col("value"),
        parse_object("value", schemas.INFLUENCE_LINE).alias("_j"),
    )
    elite = F.col("_j.eliteID")
    normal = F.col("_j.normalId")
    raw = F.col("_j.influence")
    id_field = F.when(_non_empty(elite), F.lit("eliteID")).when(_non_empty(normal), F.lit("normalId"))
    user_id = F.when(_non_empty(elite), elite).when(_non_empty(normal), normal)
    reason = (
        F.when(F.col("_j").isNull(), F.lit("not_json_object"))
        .when(id_field.isNull(), F.lit("missing_id"))
        .when(parse_number(raw).isNull(), F.lit("bad_influence"))
    )
    return parsed.select(
        "value",
        F.when(reason.isNull(), user_id).alias("user_id"),
        F.when(reason.isNull(), id_field).alias("id_field"),
        F.when(reason.isNull(), parse_number(raw)).alias("influence"),
        reason.alias("reason"),
    )


def load_influence(lines: DataFrame) -> DataFrame:
    """Distinct valid ``(user_id, id_field, influence)`` of an influence file.

    Exact repeats count once; a reviewer with two different values keeps
    both.  The distinct runs as a partial aggregate, so a line repeated many
    times costs one row per map task.
    """
    return (
        parse_influence_lines(lines)
        .where(F.col("reason").isNull())
        .select("user_id", "id_field", "influence")
        .distinct()
    )


def influence_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid lines and trailers with their text and reason."""
    return parse_influence_lines(lines).where(F.col("reason").isNotNull()).select("value", "reason")


def to_influence_lines(influence: DataFrame, id_field: str = "eliteID") -> DataFrame:
    """Encode ``user_id, influence`` as hand-off lines with quoted numbers."""
    if id_field not in ID_FIELDS:
        raise ValueError(f"id_field must be one of {ID_FIELDS}")
    return influence.select(
        F.to_json(
            F.struct(
                F.col("user_id").alias(id_field),
                F.col("influence").cast("string").alias("influence"),
            )
        ).alias("value")
    )


def read_influence_json(spark, path: str) -> DataFrame:
    """Load a hand-off file written as text lines, skipping trailers and bad lines."""
    return load_influence(spark.read.text(path))


def write_influence_json(influence: DataFrame, path: str, id_field: str = "eliteID") -> None:
    """Write ``user_id, influence`` as JSON lines keyed ``eliteID`` or ``normalId``.

    ``path`` must not exist yet; nothing already there is replaced.
    """
    to_influence_lines(influence, id_field).write.text(path)
