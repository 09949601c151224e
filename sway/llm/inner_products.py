"""Exact top-k search by inner product.

Candidates are sorted by length and cut into blocks, so that a block's longest
vector bounds every product with it.  All vectors are rotated to the principal
axes of the corpus, which gathers most of a product in its first few terms; by
Cauchy and Schwarz the rest is at most the product of the remaining lengths.
Only pairs whose bound reaches the query's k-th best product so far are
multiplied in full, in integers.

The longest candidates, a single block, give each query its first k-th best
product, and with it the least length that a better candidate can have.  A
block of queries is then sent only to those blocks of candidates that reach
this length, and each pair of blocks meets in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sway.llm.storage import written

SCALE = 64
BLOCK = 4096
# Share of the corpus's squared length that the first terms of a product hold.
LEADING_SHARE = 0.8
# Products of integers up to here are exact in double precision.
EXACT = 2.0**53
# Classes of lengths for each factor of two.
CLASSES = 16


def finite(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, the components, of vectors that neither are null nor hold a null or non-finite one."""
    known = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(F.col("v").isNotNull())
    return known.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))


def blocks(vectors: DataFrame, keys: list[Column], scale: int = SCALE) -> DataFrame:
    """Vectors in blocks of at most :data:`BLOCK`, in the order of ``keys``.

    A block has its ``ids`` and its ``vectors`` as bytes, their ``width``, and the length of its ``longest``.  Components
    are the whole part of ``scale`` times what they were.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []

        def block() -> pa.RecordBatch:
            width = max(map(len, rows))
            table = np.zeros((len(rows), width))  # a missing component counts as 0
            for at, row in enumerate(rows):
                table[at, :len(row)] = np.floor(row * scale)
            longest = float(np.linalg.norm(table, axis=1).max())
            return pa.record_batch([[np.array(ids, dtype=np.int64).tobytes()], [table.tobytes()], [width], [longest]], ["ids", "vectors", "width", "longest"])

        for batch in batches:
            for vec_id, row in zip(batch.column("vec_id").to_pylist(), batch.column("v")):
                ids.append(vec_id)
                rows.append(row.values.to_numpy())
                if len(rows) == BLOCK:
                    yield block()
                    ids, rows = [], []
        if rows:
            yield block()

    return vectors.repartitionByRange(*keys).sortWithinPartitions(*keys).select("vec_id", "v").mapInArrow(
        gather, "ids binary, vectors binary, width long, longest double")


def unpack(ids: bytes, vectors: bytes, width: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, widened to ``size`` components."""
    names = np.frombuffer(ids, dtype=np.int64)
    table = np.frombuffer(vectors).reshape(len(names), width)
    return names, np.pad(table, ((0, 0), (0, size - width)))


def principal_axes(stored: DataFrame) -> np.ndarray:
    """Orthogonal axes of all stored vectors, those with the largest share of their squared length first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            for row in batch.to_pylist():
                size = max(len(total), row["width"])
                _, table = unpack(row["ids"], row["vectors"], row["width"], size)
                total = np.pad(total, (0, size - len(total))) + table.T @ table
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch([*map(pa.array, at), pa.array(total.ravel())], ["i", "j", "x"])

    cells = stored.mapInArrow(products, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    size = int(cells["i"].max()) + 1 if len(cells) else 0
    gram = np.zeros((size, size))
    gram[cells["i"], cells["j"]] = cells["x"]
    return np.linalg.svd(gram)[0]


def exact_products(queries: np.ndarray, candidates: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Integer inner products of chosen pairs of rows; those beyond 64 bits are cut to the largest such number."""
    left, right = pairs
    if not len(left):
        return np.zeros(0, dtype=np.int64)
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if largest < EXACT:
        parts = range(0, len(left), 1 << 16)
        return np.concatenate([np.einsum("ij,ij->i", queries[left[a:a + (1 << 16)]], candidates[right[a:a + (1 << 16)]]) for a in parts]).astype(np.int64)
    whole = lambda row: [int(x) for x in row]
    bound = (1 << 63) - 1
    return np.array([max(-bound, min(bound, sum(a * b for a, b in zip(whole(queries[i]), whole(candidates[j]))))) for i, j in zip(left, right)], dtype=np.int64)


def rounding(length: np.ndarray, longest: float) -> np.ndarray:
    """What rounding may take from a bound on products of vectors of these lengths."""
    return 1 + 1e-9 * length * longest


def length_class(length: Column) -> Column:
    """Class of a vector's length; longer ones never have a smaller class.  Lengths of integer vectors are 0 or at least 1."""
    return F.floor(CLASSES * F.log2(F.greatest(length, F.lit(0.5)))).cast("int")


def sent_to(begun: DataFrame, stored: DataFrame) -> DataFrame:
    """Pairs of blocks of queries and blocks of candidates that may hold one of the best products.

    Blocks of candidates are dealt to groups, as many as there are blocks in their class of lengths.  A copy of a block
    of queries goes to each group of the classes that its ``shortest`` needed length allows.
    """
    dealt = stored.withColumn("_class", length_class(F.col("longest")))
    # One row for each class, at most 16 for each power of two that a double can hold.
    classes = dealt.groupBy("_class").agg(F.count(F.lit(1)).alias("_groups"))
    dealt = dealt.join(F.broadcast(classes), "_class").withColumn("_group", F.pmod(F.xxhash64("ids"), F.col("_groups"))).drop("_groups")
    reached = begun.join(F.broadcast(classes), F.col("_class") >= length_class(F.col("shortest")))
    copies = reached.withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_groups") - 1))).drop("_groups")
    return copies.join(dealt, ["_class", "_group"]).where(F.col("longest") >= F.col("shortest")).drop("_class", "_group", "shortest")


class Search:
    """Prunes and multiplies one block of queries against one of candidates."""

    def __init__(self, axes: np.ndarray, leading: int, k: int):
        self.axes, self.leading, self.k = axes, leading, k

    def best(self, q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, candidate id and score of each query's k best candidates that reach ``least``."""
        rotated_q, rotated_c = q @ self.axes, c @ self.axes
        head_q, head_c = rotated_q[:, :self.leading], rotated_c[:, :self.leading]
        rest_q, rest_c = (np.linalg.norm(x[:, self.leading:], axis=1) for x in (rotated_q, rotated_c))
        longest = np.linalg.norm(c, axis=1).max(initial=0)
        length = np.linalg.norm(q, axis=1)
        slack = rounding(length, longest)
        open_ = np.flatnonzero(length * longest + slack >= least)
        found = []
        for at in range(0, len(open_), 256):
            rows = open_[at:at + 256]
            bound = head_q[rows] @ head_c.T + rest_q[rows, None] * rest_c + slack[rows, None]
            query, candidate = np.nonzero((bound >= least[rows, None]) & (q_ids[rows, None] != c_ids))
            score = exact_products(q, c, (rows[query], candidate))
            order = np.lexsort((c_ids[candidate], -score, query))
            query, candidate, score = query[order], candidate[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            kept = (rank < self.k) & (score >= least[rows[query]])
            found.append((rows[query[kept]], c_ids[candidate[kept]], score[kept]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; every row is a candidate of all queries but those with its own id.
    Ties go to the smaller ``vec_id``.  Queries have all candidates if there are fewer than ``k``.  Rows without an
    id take no part, a repeated candidate counts as often as it occurs, and a repeated query once.
    """
    whole = finite(vectors.where(F.col("vec_id").isNotNull()))
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    stored = written(blocks(whole, [length.desc(), F.col("vec_id")]), "candidates")
    asked = whole.where(is_query).groupBy("vec_id").agg(F.min("v").alias("v"))
    axes = principal_axes(stored)
    size = len(axes)
    top_ids, top = np.zeros(0, np.int64), np.zeros((0, size))
    for row in stored.orderBy(F.desc("longest"), "ids").limit(1).collect():
        top_ids, top = unpack(row["ids"], row["vectors"], row["width"], size)
    longest = float(np.linalg.norm(top, axis=1).max(initial=0))
    spread = np.cumsum(((top @ axes) ** 2).sum(axis=0))
    search = Search(axes, int(np.searchsorted(spread, LEADING_SHARE * spread.max(initial=0))) + 1, k)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block of queries with the k-th best products among the longest candidates."""
        for batch in batches:
            for row in batch.to_pylist():
                ids, table = unpack(row["ids"], row["vectors"], row["width"], size)
                least = np.full(len(ids), -np.inf)
                query, _, score = search.best(ids, table, top_ids, top, least)
                full = np.bincount(query, minlength=len(ids)) >= k
                last = np.searchsorted(query, np.arange(len(ids)), side="right") - 1
                least[full] = score[last[full]]
                length = np.linalg.norm(table, axis=1)
                # A query of length 0 needs no length at all: its products are all 0.
                needed = (least - rounding(length, longest)) / np.maximum(length, 1)
                yield pa.record_batch([[row["ids"]], [row["vectors"]], [row["width"]], [least.tobytes()], [max(float(needed.min()), 0.0)]],
                                      ["q_ids", "q_vectors", "q_width", "least", "shortest"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {n: batch.column(n)[at].as_py() for n in batch.schema.names}
                q_ids, q = unpack(row["q_ids"], row["q_vectors"], row["q_width"], size)
                c_ids, c = unpack(row["ids"], row["vectors"], row["width"], size)
                query, candidate, score = search.best(q_ids, q, c_ids, c, np.frombuffer(row["least"]))
                yield pa.record_batch([pa.array(q_ids[query]), pa.array(candidate), pa.array(score)], ["query_id", "vec_id", "score"])

    begun = written(blocks(asked, [F.col("vec_id")]).mapInArrow(begin, "q_ids binary, q_vectors binary, q_width long, least binary, shortest double"), "queries")
    met = sent_to(begun, stored).mapInArrow(meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
