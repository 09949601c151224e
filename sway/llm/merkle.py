"""Merkle manifests: one digest for a whole dataset, and a proof for each of its documents.

Documents are the leaves of one tree per language, and the languages' roots are the leaves of a last tree.  A document's
proof is the list of its siblings on the way to the dataset's root.  Whoever holds the root and a proof can tell whether
the document still reads as it did, without any other document.

Proofs grow by pointer jumping.  Each node starts with the sibling that leads to its parent.  A join with the ancestors
they have reached then doubles the distance and strings together the two lists of siblings, until every leaf has reached its root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sway.llm.storage import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels that one task builds at a time, from 2 to this power neighbouring nodes.
LEVELS = 12
SIBLINGS = "array<struct<left: binary, right: binary>>"
TREE = "tree string, level int, place long, hash binary, siblings " + SIBLINGS


def encoded(value: Column) -> Column:
    """``-`` for null, else the value's length in UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a document's fields."""
    return F.unhex(F.sha2(F.concat(*[encoded(F.col(f)) for f in fields]), 256))


def hexed(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def node_hash(*parts: Column) -> Column:
    """Digest of neighbouring nodes' digests; missing ones are null."""
    return F.unhex(F.sha2(F.concat(*[F.coalesce(hexed(p), F.lit("")) for p in parts]), 256))


def placed(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, and the group's ``size``.

    Rows are sorted over the whole cluster, so that a group of any size is numbered in many tasks.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(tasks, group, *order).sortWithinPartitions(group, *order)
    ranged = written(ranged.withColumn("_row", F.monotonically_increasing_id()), "sorted")
    ranged = ranged.withColumn("_task", F.shiftright("_row", 33))
    runs = ranged.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    runs = runs.select(group, "_task", "_first", F.sum("_rows").over(whole).alias("size"),
                       (F.sum("_rows").over(whole.orderBy("_task")) - F.col("_rows")).alias("_before"))
    runs = runs.withColumnRenamed(group, "_group").withColumnRenamed("_task", "_of")
    same = (F.col("_task") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group"))
    return ranged.join(runs, same).withColumn("place", F.col("_before") + F.col("_row") - F.col("_first")).drop(
        "_row", "_task", "_first", "_before", "_group", "_of")


def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes above each run of neighbours, up to :data:`LEVELS` levels or the tree's root.

    All but the topmost come with their sibling, the topmost with its digest.
    """
    kind = pa.struct([("left", pa.binary()), ("right", pa.binary())])
    for batch in batches:
        for run in batch.to_pylist():
            nodes, places, found, siblings = run["hashes"], [], [], []
            height = min(LEVELS, (run["size"] - 1).bit_length())
            for level in range(height):
                start = run["run"] << LEVELS - level
                places += [(run["level"] + level, start + i) for i in range(len(nodes))]
                other = [nodes[i ^ 1] if i ^ 1 < len(nodes) else None for i in range(len(nodes))]
                siblings += [[{"left": x, "right": None} if i & 1 else {"left": None, "right": x}] for i, x in enumerate(other)]
                nodes = [hashlib.sha256("".join([n.hex() for n in nodes[i:i + 2]]).encode()).digest() for i in range(0, len(nodes), 2)]
            found = [None] * len(places) + nodes
            places.append((run["level"] + height, run["run"] << LEVELS - height))
            levels, at = zip(*places)
            yield pa.record_batch([
                pa.array([run["tree"]] * len(places)), pa.array(levels, pa.int32()), pa.array(at, pa.int64()),
                pa.array(found, pa.binary()), pa.array([*siblings, None], pa.list_(kind))], ["tree", "level", "place", "hash", "siblings"])


def grown(leaves: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """All nodes over ``leaves`` (``tree, place, size, hash``), the ``tree, root, leaves`` of each tree, and the greatest height."""
    level, rows = 0, leaves.withColumn("left", F.col("size")).select("tree", "place", "size", "left", "hash")
    nodes = roots = None
    while True:
        runs = rows.groupBy("tree", F.shiftright("place", LEVELS).alias("run")).agg(
            F.first("size").alias("leaves"), F.first("left").alias("size"),
            F.array_sort(F.collect_list(F.struct("place", "hash")))["hash"].alias("hashes"))
        built = written(runs.select("tree", "run", "size", "hashes", F.lit(level).alias("level")).mapInArrow(climb, TREE), "nodes")
        sizes = runs.groupBy("tree").agg(F.first("leaves").alias("size"), F.first("size").alias("left"))
        tops = written(built.where("hash is not null").select("tree", "place", "hash").join(sizes, "tree"), "tops")
        done = tops.where(F.col("left") <= 1 << LEVELS).select("tree", F.col("hash").alias("root"), F.col("size").alias("leaves"))
        nodes = built if nodes is None else nodes.union(built)
        roots = done if roots is None else roots.union(done)
        level += LEVELS
        rows = tops.where(F.col("left") > 1 << LEVELS).withColumn("left", F.ceil(F.col("left") / (1 << LEVELS)))
        if rows.isEmpty():
            return nodes.where("siblings is not null").drop("hash"), roots, level


def proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``tree, place, siblings`` of ``leaves`` (``tree, place, size, hash``), and ``tree, root, leaves`` of each tree.

    The siblings of a tree's only leaf are null.
    """
    nodes, roots, height = grown(leaves)
    step = 1
    while step < height:
        # Only the nodes that later jumps land on go on.
        low = nodes.where(F.col("level") % (2 * step) == 0)
        high = nodes.where(F.col("level") % (2 * step) == step).select(
            "tree", (F.col("level") - step).alias("level"), F.col("place").alias("_above"), F.col("siblings").alias("_more"))
        # An ancestor of very many nodes is repeated for each run of them, so that no task gets them all.
        spread = max(step - LEVELS, 0)
        first = F.shiftleft("_above", spread)
        high = high.select("tree", "level", F.explode(F.sequence(first, first + (1 << spread) - 1)).alias("_run"), "_more") if spread else high.withColumnRenamed("_above", "_run")
        joined = low.withColumn("_run", F.shiftright("place", step - spread)).join(high, ["tree", "level", "_run"], "left")
        nodes = written(joined.select("tree", "level", "place", F.concat("siblings", F.coalesce("_more", F.array().cast(SIBLINGS))).alias("siblings")), "jumps")
        step *= 2
    return nodes.drop("level"), roots


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: node_hash(s["left"], node, s["right"]))


def identified(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id, copy, leaf`` of every row: ``copy`` numbers the rows of one id from 0 in the order of their digests."""
    leaves = written(docs.select("doc_id", leaf_hash().alias("leaf"), *more), "leaves")
    return placed(leaves, "doc_id", "leaf").withColumnRenamed("place", "copy").drop("size")


def manifest(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, leaf, subroot, root, siblings`` of every row of ``docs``; digests are binary.

    A tree's leaves ascend by ``doc_id``, and trees by ``lang``, nulls first.  Nulls have a digest of their own; other columns
    than :data:`FIELDS` don't count.  Rows that share an id are leaves of their own.  An empty table has no rows.
    """
    leaves = identified(docs, F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"))
    leaves = written(placed(leaves, "tree", "doc_id", "copy").withColumnRenamed("leaf", "hash"), "placed_leaves")
    own, roots = proofs(leaves)
    tops = roots.select(F.lit("").alias("all"), "tree", F.col("root").alias("hash"), "leaves")
    tops = written(placed(tops, "all", "tree"), "placed_roots")
    upper, whole = proofs(tops.select(F.col("all").alias("tree"), "place", "size", "hash"))
    tops = tops.join(upper.select("place", F.col("siblings").alias("_upper")), "place", "left").join(
        F.broadcast(whole.select(F.col("tree").alias("all"), "root")), "all")  # a single row
    # One row for each run of a language's leaves, as the largest language would else meet its row in one task.
    runs = tops.select("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("leaves") - 1, LEVELS))).alias("_run"),
                       F.col("hash").alias("subroot"), "root", "_upper")
    joined = leaves.join(own, ["tree", "place"], "left").withColumn("_run", F.shiftright("place", LEVELS)).join(runs, ["tree", "_run"])
    none = F.array().cast(SIBLINGS)
    return joined.select("doc_id", "copy", F.col("hash").alias("leaf"), "subroot", "root",
                         F.concat(F.coalesce("siblings", none), F.coalesce("_upper", none)).alias("siblings"))


def verify(docs: DataFrame, recorded: DataFrame) -> DataFrame:
    """The rows of a manifest with ``folded_root``, which the present ``docs`` lead to, and ``verified``, whether it's the root.

    A document that is gone has a null there and isn't verified.  Where rows share an id, a change of one can fail the others.
    """
    now = identified(docs).select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), F.col("leaf").alias("_leaf"))
    both = recorded.join(now, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left")
    both = both.withColumn("folded_root", F.when(F.col("_leaf").isNotNull(), folded(F.col("_leaf"), F.col("siblings"))))
    return both.withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root"))).drop("_id", "_copy", "_leaf")


def proof_report(checked: DataFrame) -> DataFrame:
    """Result of :func:`verify` with digests as text and one digest for each proof."""
    proof = F.array_join(F.transform("siblings", lambda s: F.coalesce(hexed(s["left"]), hexed(s["right"]), F.lit(""))), "")
    return checked.select("doc_id", hexed(F.col("leaf")).alias("leaf"), hexed(F.col("subroot")).alias("subroot"), hexed(F.col("root")).alias("root"),
                          F.sha2(proof, 256).alias("proof_sha256"), hexed(F.col("folded_root")).alias("folded_root"), "verified")
