"""Training sets in LIBSVM text form: ``label 1:v 2:v … n:v``.

Parsing is done with column expressions rather than the ``libsvm`` reader so
that dirty lines (blank lines, ``nan`` labels, trailing spaces, omitted zero
features) are classified instead of failing the scan.  Writing uses Spark's
``libsvm`` writer with dense vectors, so every index is written, zeros
included, and a file reads back at its full width.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sway.sources.influence_file import DECIMAL_NUMBER, parse_number

NUM_FEATURES = 19

_NUMBER = DECIMAL_NUMBER.strip("^$")
_PAIR = rf"^[0-9]+:{_NUMBER}$"


def parse_training_lines(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Every line with ``label``, dense ``features`` (array) and a ``reason``.

    A line is valid when, ignoring trailing white space, it is a finite label
    followed by ``index:value`` pairs with indices in 1..``num_features``,
    strictly ascending, and finite values.  Omitted indices are 0.
    ``reason`` is null for a valid line, else ``'blank'``, ``'bad_label'``,
    ``'bad_pair'`` or ``'bad_index'``.
    """
    text = F.regexp_replace(F.col("value"), r"\s+$", "")
    tokens = F.split(text, " ")
    label_text = F.try_element_at(tokens, F.lit(1))
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    staged = lines.select(
        F.col("value"),
        text.alias("_text"),
        label_text.alias("_label"),
        pairs.alias("_pairs"),
    )
    indices = F.transform("_pairs", lambda p: F.try_element_at(F.split(p, ":"), F.lit(1)).try_cast("int"))
    values = F.transform("_pairs", lambda p: parse_number(F.try_element_at(F.split(p, ":"), F.lit(2))))
    staged = staged.select(
        "value", "_text", "_label", "_pairs", indices.alias("_idx"), values.alias("_val")
    )
    pairs_ok = F.forall("_pairs", lambda p: p.rlike(_PAIR)) & F.forall("_val", lambda v: v.isNotNull())
    # An index too large for an integer is null.
    in_range = F.forall("_idx", lambda i: F.coalesce((i >= 1) & (i <= num_features), F.lit(False)))
    # Compared as a whole: a filter on the reason repeats the parsing for each mention of the indices, and for each element in a lambda.
    ascending = F.array_sort(F.array_distinct("_idx")) == F.col("_idx")
    reason = (
        F.when(F.col("_text") == "", F.lit("blank"))
        .when(parse_number("_label").isNull(), F.lit("bad_label"))
        .when(~pairs_ok, F.lit("bad_pair"))
        .when(~(in_range & ascending), F.lit("bad_index"))
    )
    # A column of its own, so that the map is built once and not once per feature.
    checked = staged.select("value", "_label", "_idx", "_val", reason.alias("reason"))
    valid = F.col("reason").isNull()
    mapped = checked.withColumn("_by_index", F.map_from_arrays(F.when(valid, F.col("_idx")), "_val"))
    dense = F.array(*[F.coalesce(F.element_at("_by_index", F.lit(i)), F.lit(0.0)) for i in range(1, num_features + 1)])
    return mapped.select(
        "value",
        F.when(valid, F.col("_label").try_cast("double")).alias("label"),
        F.when(valid, dense).alias("features"),
        "reason",
    )


def load_training_lines(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Valid lines as ``label`` (double) and ``features`` (array of doubles).

    Repeated lines are kept: each is an example.
    """
    return (
        parse_training_lines(lines, num_features)
        .where(F.col("reason").isNull())
        .select("label", "features")
    )


def to_vector(arr) -> F.Column:
    """Dense ML vector of an array of doubles; null stays null.

    The guard matters: the optimizer may evaluate a conversion before a
    filter that would have removed the null rows.
    """
    c = F.col(arr) if isinstance(arr, str) else arr
    return F.when(c.isNotNull(), array_to_vector(c))


def with_vector(df: DataFrame, features: str = "features", out: str = "features") -> DataFrame:
    """Replace an array column of doubles by a dense ML vector."""
    return df.withColumn(out, to_vector(features))


def with_array(df: DataFrame, features: str = "features", out: str = "features") -> DataFrame:
    """Replace an ML vector column by an array of doubles."""
    return df.withColumn(out, vector_to_array(F.col(features)))


def assemble(df: DataFrame, feature_cols: list[str], label: str = "label") -> DataFrame:
    """``label, features`` with a dense vector of ``feature_cols``; rows with a null dropped."""
    complete = df.dropna(subset=[label] + list(feature_cols))
    return complete.select(
        F.col(label).cast("double").alias("label"),
        to_vector(F.array(*[F.col(c).cast("double") for c in feature_cols])).alias("features"),
    )


def write_libsvm(df: DataFrame, path: str, feature_cols: list[str] | None = None,
                 label: str = "label") -> None:
    """Write LIBSVM text: the label, then every index 1..n, zeros included.

    ``df`` holds either a vector/array ``features`` column or the named
    ``feature_cols``; rows with a null label or feature cannot be written and
    are dropped.
    """
    if feature_cols is not None:
        out = assemble(df, feature_cols, label)
    else:
        out = df.dropna(subset=[label, "features"]).select(F.col(label).cast("double").alias("label"),
                                                           "features")
        if dict(out.dtypes)["features"].startswith("array"):
            out = with_vector(out)
    out.write.format("libsvm").save(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int = NUM_FEATURES,
                as_array: bool = True) -> DataFrame:
    """Read LIBSVM text at a fixed width, so trailing zero features are kept."""
    df = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return with_array(df) if as_array else df
