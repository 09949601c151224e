"""Near-deduplication by consistent weighted sampling.

A document is the set of its word shingles, weighted by how often they occur in
it and by how rare they are in the corpus.  Improved consistent weighted
sampling draws shingles so that two documents draw the same one with the
probability of their weighted Jaccard similarity.  Documents that agree on all
samples of a band are candidates, and their similarity is then computed from
their texts.

In each bucket of candidates, all are compared with one: the document that
shares most buckets with others.  That is the original of a family of edited
copies rather than one of the copies, which differ more from each other.
Buckets of any size therefore give no more pairs than they have members.
Members that turn out to differ from theirs then meet all others of their
bucket, in tasks that hold many texts at once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sway.llm.components import connected_components
from sway.llm.encoding import slices
from sway.llm.shingles import shingles, starts_of
from sway.llm.regions import DOCUMENT_WEIGHT, REGION_WEIGHT, compared, in_blocks, in_tasks, region_parts, shared_weights, star
from sway.llm.storage import text_key, written
from sway.operators.skew import salted_join

SIMILARITY = 0.8
BANDS, ROWS = 16, 5
# Shingles are counted in this many bins; those in fewer documents than this share all count as equally rare.
BINS, RARE = 1 << 18, 0.01
DRAWS = 1 << 16


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Weight of the shingles of each bin, from 2 (in every document) to 3 (in less than :data:`RARE` of them).

    The range is narrow so that a large family of near-copies, whose shared shingles are frequent, stays similar.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                _, hashes, _ = shingles(part)
                total += np.bincount((hashes & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS)
        bins = np.flatnonzero(total)
        yield pa.record_batch([pa.array(bins), pa.array(total[bins])], ["bin", "n"])

    documents = docs.count()
    least = RARE * documents
    frequent = docs.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).where(F.col("n") > least)
    weights = np.full(BINS, 3.0, np.float32)
    for row in frequent.collect():  # at most one row per bin
        weights[row["bin"]] = 2 + np.log(max(documents / row["n"], 1.0)) / np.log(1 / RARE)
    return weights


@functools.lru_cache(maxsize=1)
def draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random variables of consistent weighted sampling: two from Gamma(2, 1), the second as a logarithm, and a uniform."""
    random = np.random.default_rng(11)
    return tuple(x.astype(np.float32) for x in (random.gamma(2, 1, DRAWS), np.log(random.gamma(2, 1, DRAWS)), random.random(DRAWS)))


def weighted(texts: Sequence[str | None], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of all shingles, by text and hash."""
    owner, hashes, counts = shingles(texts)
    return owner, hashes, counts * weights[(hashes & np.uint64(BINS - 1)).astype(np.int64)]


def band_keys(texts: Sequence[str | None], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the texts that have words, and their key in each band (columns)."""
    owner, hashes, weight = weighted(texts, weights)
    first = starts_of(owner)
    keys = np.zeros((len(first), BANDS), np.uint64)
    if not len(first):
        return first, keys
    place, log_weight = np.repeat(np.arange(len(first)), np.diff([*first, len(owner)])), np.log(weight).astype(np.float32)
    gamma, log_gamma, uniform = draws()
    for sample in range(BANDS * ROWS):
        factor = np.uint64((0x9E3779B97F4A7C15 * (2 * sample + 1)) & (2**64 - 1) | 1)
        at = (((hashes + np.uint64(sample)) * factor) >> np.uint64(48)).astype(np.int64)
        r, shift = gamma[at], uniform[at]
        level = np.floor(log_weight / r + shift)
        value = log_gamma[at] - r * (level - shift + 1)
        least = np.flatnonzero(value == np.minimum.reduceat(value, first)[place])
        chosen = least[np.concatenate([[True], place[least][1:] != place[least][:-1]])]
        drawn = hashes[chosen] ^ (level[chosen].astype(np.int64).astype(np.uint64) << np.uint64(50))
        keys[:, sample // ROWS] = (keys[:, sample // ROWS] ^ drawn) * np.uint64(0x9DDFEA08EB382D69) + np.uint64(sample)
        keys[:, sample // ROWS] ^= keys[:, sample // ROWS] >> np.uint64(29)
    return owner[first], keys


def buckets(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``node`` and ``bucket`` for each band of every text with words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, at = batch.column("node").to_pylist(), 0
            for part in slices(batch.column("text")):
                texts, keys = band_keys(part, weights)
                yield pa.record_batch([
                    pa.array([names[at + t] for t in texts for _ in range(BANDS)], pa.binary()),
                    pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(texts))),
                    pa.array(keys.astype(np.int64).ravel())], ["node", "band", "key"])
                at += len(part)

    signed = docs.select(text_key(F.col("text")).alias("node"), "text").mapInArrow(sign, "node binary, band int, key long")
    return signed.groupBy("node", "band").agg(F.min("key").alias("key"))


def similarity(left: Sequence[str], right: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    texts = list(dict.fromkeys([*left, *right]))
    owner, hashes, weight = weighted(texts, weights)
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    of = {t: (hashes[a:b], weight[a:b]) for t, a, b in zip(texts, ends, ends[1:])}
    out = np.zeros(len(left))
    for i, (a, b) in enumerate(zip(left, right)):
        (x, u), (y, v) = of[a], of[b]
        at = np.minimum(np.searchsorted(y, x), max(len(y) - 1, 0))
        same = y[at] == x if len(y) else np.zeros(len(x), bool)
        shared = np.minimum(u[same], v[at[same]]).sum()
        out[i] = shared / max(u.sum() + v.sum() - shared, 1e-9)
    return out


def texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the given nodes, from one document each."""
    keyed = docs.select(F.struct("doc_id").alias("_id"), text_key(F.col("text")).alias("node"), "text")
    chosen = keyed.groupBy("node").agg(F.max("_id").alias("_id")).join(nodes, "node", "left_semi")
    return keyed.join(chosen, ["node", "_id"]).groupBy("node").agg(F.first("text").alias("text"))


def verified(texts: DataFrame, pairs: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose ``texts`` (``node``, ``text``) have a similarity of ``least`` or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = similarity(part.column("text_a").to_pylist(), part.column("text_b").to_pylist(), weights)
                yield part.select(["a", "b"]).filter(pa.array(found >= least))

    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def compare_regions(batches: Iterator[pa.RecordBatch], weights: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    """Links that connect the texts of each region's part that are similar to a resident."""
    for group in region_parts(batches):
        owner, hashes, counts = shingles([r["text"] for r in group])
        # A shingle that occurs twice is two: the first one and the second one.
        turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        owner, weight = np.repeat(owner, counts), np.repeat(weights[(hashes & np.uint64(BINS - 1)).astype(np.int64)], counts)
        items, ends = np.repeat(hashes, counts) * np.uint64(1 << 20) + turn.astype(np.uint64), np.searchsorted(owner, np.arange(len(group) + 1))
        at_home = np.flatnonzero([r["resident"] for r in group])
        shared, total = shared_weights(ends, items, at_home, weight), np.bincount(owner, weight, len(group))
        linked = shared >= least * np.maximum(total[:, None] + total[at_home] - shared, 1e-9)
        yield star([r["id"] for r in group], pa.binary(), at_home, linked)


def similar_texts(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``node`` and ``component`` of every text of ``docs`` that is linked to another text."""
    weights = shingle_weights(docs)
    members = written(buckets(docs, weights), "buckets")
    sizes = members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = written(salted_join(members, sizes, ["band", "key"], "size", "node"), "shared_buckets")
    degrees = shared.groupBy("node").agg(F.sum("size").alias("degree"))
    ranked = shared.join(degrees, "node")
    order = F.struct("degree", "node")
    pair = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    first = ranked.groupBy("band", "key").agg(F.max_by("node", order).alias("b"), F.first("size").alias("size"))
    met = salted_join(shared.select(F.col("node").alias("a"), "band", "key"), first, ["band", "key"], "size", "a")
    tried = written(met.where("a != b").select(*pair).distinct(), "pairs")
    texts = written(texts_of(docs, tried.select(F.col("a").alias("node")).union(tried.select("b")).distinct()), "candidate_texts")
    found = written(connected_components(verified(texts, tried, weights, least)), "components")

    def placed(members: DataFrame) -> DataFrame:
        """``members`` with their components so far."""
        return members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))

    # In buckets of several components, those that are apart from the largest-degree member's meet all others.
    split = placed(ranked).groupBy("band", "key").agg(
        F.max_by("component", order).alias("main"), F.min("component").alias("_low"), F.max("component").alias("_high"), F.first("size").alias("size"))
    split = written(split.where("_low != _high").select("band", "key", "main", "size"), "split_buckets")
    left = salted_join(placed(shared.drop("size")), split, ["band", "key"], "size", "node")
    weight = texts.select("node", (F.length("text") / 5 + DOCUMENT_WEIGHT).cast("long").alias("weight"))
    left = written(left.join(weight, "node").select(
        F.xxhash64("band", "key").alias("region"), (F.col("component") != F.col("main")).alias("resident"), F.col("node").alias("id"), "weight"), "unlinked")
    loads = left.where("resident").groupBy("region").agg(F.sum("weight").alias("_load"))
    regions = in_tasks(in_blocks(left.join(loads, "region"), REGION_WEIGHT), REGION_WEIGHT)
    known = texts.select(F.col("node").alias("id"), "text")
    links = written(compared(regions, known, lambda batches: compare_regions(batches, weights, least), "a binary, b binary"), "more_links")
    # The components found so far stand for their links.
    return written(connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links)), "components")


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Class of every document of ``docs`` (``doc_id``, ``text``): ``doc_id, class_id, class_size, kept``.

    Documents are linked if their texts are equal or have a similarity of ``least`` or more, and classes are what links
    connect.  The document with the largest ``doc_id`` names its class and stays; a repeated row of it stays too.  A null
    text counts as empty; texts without words are linked to equal ones only.
    """
    found = written(similar_texts(docs, least), "components")
    rows = docs.select("doc_id", text_key(F.col("text")).alias("node"))
    texts = rows.groupBy("node").agg(F.max("doc_id").alias("_last"), F.count(F.lit(1)).alias("_rows"))
    texts = texts.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = texts.groupBy("component").agg(F.max("_last").alias("class_id"), F.sum("_rows").alias("class_size"))
    named = texts.join(classes, "component").select("node", "_rows", "class_id", "class_size")
    return salted_join(rows, named, ["node"], "_rows", "doc_id").select(
        "doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of :func:`near_duplicate_classes`: that with the largest ``doc_id``.

    Where several texts share that id, one of them stays; repeated rows of it stay too.
    """
    found = written(similar_texts(docs, least), "components")
    texts = docs.select("doc_id", text_key(F.col("text")).alias("node")).groupBy("node").agg(F.max("doc_id").alias("id"), F.count(F.lit(1)).alias("_rows"))
    texts = texts.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = texts.groupBy("component").agg(F.max(F.struct("id", "node")).alias("_kept"), F.sum("_rows").alias("_n")).where("_n > 1")
    kept = texts.join(kept, "component").select(F.col("node").alias("_node"), "_kept")
    joined = docs.join(kept, text_key(docs["text"]) == F.col("_node"), "left")
    stays = F.col("_kept").isNull() | ((F.col("_kept.node") == F.col("_node")) & docs["doc_id"].eqNullSafe(F.col("_kept.id")))
    return joined.where(stays).select(*[docs[c] for c in docs.columns])
