"""Find and collapse stretches of words that repeat themselves.

A run is a stretch of words with a period: each word equals the one a period before it.  All suffixes of a text that begin
with the same words form a class of positions.  Classes are united by falling length of what their suffixes have in
common, as in Kruskal's algorithm.  Two positions that become neighbours in a class, no further apart than the words they
have in common, are the first two turns of a run, and the distance is its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sway.llm.encoding import slices
from sway.llm.shingles import running

# A run has this many words and turns at least, so its first two turns have SEED_WORDS in common.
RUN_WORDS, RUN_TURNS = 6, 4
SEED_WORDS = -(-RUN_WORDS * (RUN_TURNS - 1) // RUN_TURNS)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def dense(keys: np.ndarray) -> np.ndarray:
    """Number of each key in ascending order, from 0, equal ones alike."""
    order = np.argsort(keys, kind="stable")
    found = np.empty(len(keys), np.int64)
    found[order] = np.cumsum(np.concatenate([[0], np.diff(keys[order]) != 0]))
    return found


def suffixes(owner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions in the order of their suffixes, and how many words each has in common with the one before.

    Suffixes end with their text (``owner``); those of different texts have nothing in common.
    """
    n, span = len(codes), 1
    ranks = [dense(owner * (int(codes.max(initial=0)) + 1) + codes)]
    while ranks[-1].max(initial=0) < n - 1:
        later = np.zeros(n, np.int64)
        later[:-span] = np.where(owner[span:] == owner[:-span], ranks[-1][span:] + 1, 0)
        ranks.append(dense(ranks[-1] * (n + 1) + later))
        span *= 2
    order = np.argsort(ranks[-1])
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        inside = (left < n) & (right < n)
        same = np.zeros(len(left), bool)
        same[inside] = ranks[level][left[inside]] == ranks[level][right[inside]]
        step = np.where(same, 1 << level, 0)
        left, right, common = left + step, right + step, common + step
    return order, np.concatenate([[0], common])[:n]


def find_runs(owner: np.ndarray, codes: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of words (``codes``) within a text (``owner``, ascending)."""
    order, common = suffixes(owner, codes)
    links = np.flatnonzero(common >= SEED_WORDS)
    links = links[np.argsort(-common[links], kind="stable")]
    # Equal words before both positions would mean that the run begins earlier; a text's first word has none before it.
    before = np.concatenate([[-1], codes[:-1]])
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    before[first] = -1 - first
    before, classes, found = before.tolist(), {}, []
    for a, b, shared in zip(order[links - 1].tolist(), order[links].tolist(), common[links].tolist()):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        if len(large) == 1:
            classes[large[0]] = large
        for x in small:
            classes[x] = large
            insort(large, x)
        own = {*small}
        for x in small:
            at = bisect_left(large, x)
            for y in large[max(at - 1, 0):at + 2]:
                period = abs(y - x)
                if y not in own and period * (RUN_TURNS - 1) <= shared and period + shared >= RUN_WORDS and before[x] != before[y]:
                    found.append((min(x, y), period + shared, period))
    return sorted(found)


def repeated(owner: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The texts in which some stretch of :data:`SEED_WORDS` words occurs twice: no other has a run."""
    hashes, whole = running(owner, codes.astype(np.uint64) + np.uint64(1), SEED_WORDS)
    keys = np.sort(hashes[whole] ^ (owner[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    twice = keys[1:][keys[1:] == keys[:-1]]
    if not len(twice):
        return np.zeros(0, np.int64)
    mine = hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.unique(owner[whole & (twice[np.minimum(np.searchsorted(twice, mine), len(twice) - 1)] == mine)])


def collapse(texts: list[str | None]) -> pa.StructArray:
    """``words``, ``runs`` and ``collapsed`` text of each text."""
    lists = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.string()))
    owner, flat = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    owner, flat = owner[filled.to_numpy(zero_copy_only=False)].astype(np.int64), flat.filter(filled)
    codes = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    part = np.flatnonzero(np.isin(owner, repeated(owner, codes)))
    found = np.array(find_runs(owner[part], codes[part]) if len(part) else [], np.int64).reshape(-1, 3)
    found[:, 0] = part[found[:, 0]]
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[starts]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat.filter(pa.array(kept))), " ")
    within = np.searchsorted(found[:, 0], starts)
    text_of = owner[found[:, 0]] if len(found) else np.zeros(0, np.int64)
    runs = pa.StructArray.from_arrays([found[:, 0] - starts[text_of], found[:, 1], found[:, 2]], fields=list(RUN))
    return pa.StructArray.from_arrays([pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(within, pa.int32()), runs), collapsed], ["words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of ``words`` of its ``text``, its ``runs`` and the ``collapsed`` text.

    Words are what ASCII white space separates, numbered from 0.  ``runs`` (``start, length, period``) holds every stretch of
    :data:`RUN_WORDS` words or more that repeats a period :data:`RUN_TURNS` times or more, in order; runs can overlap.  Of each
    only the first period stays in ``collapsed``, which joins words by one space.  A null or empty text has no words.
    Columns of these names are replaced.
    """

    @F.arrow_udf("struct<words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([collapse(part) for part in slices(texts)] or [collapse([])])

    rated = docs.drop("words", "runs", "collapsed").withColumn("_found", found("text"))
    return rated.select(*[c for c in rated.columns if c != "_found"], "_found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one (the first among equals), and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    length, period = -F.col("_longest.less"), F.col("_longest.period")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
