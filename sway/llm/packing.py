"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only lengths matter to a packing, and a sequence of ``capacity`` tokens knows
``capacity`` different lengths.  So the corpus is reduced to its histogram of
lengths, whose size doesn't depend on the number of documents.  The packing of
the histogram is a list of patterns, each repeated many times, and every piece
then looks its place up by its length and its number among the pieces of that
length.

The histogram is first shrunk by Martello and Toth's dominance criterion: a
small set of lengths that is at least as good as every other set its largest
member could share a sequence with is fixed for good.  What remains is packed
best-fit, longest first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sway.llm.bpe import encoder
from sway.llm.encoding import ENCODED_CHARACTERS, slices
from sway.llm.storage import written

CAPACITY = 4096
END_OF_TEXT = 1
# Parts in which the pieces of one length are numbered side by side.
PARTS = 4096

Pattern = tuple[int, ...]


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its text's ids and ``end_id``; only one of more than ``capacity`` tokens is cut.
    A null text counts as empty, so that it yields a piece of one token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, width = end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            ids = iter(batch.column("doc_id"))
            for part in slices(batch.column("text"), ENCODED_CHARACTERS):
                rows = []
                for code in encoder(vocabulary).encode(part):
                    doc_id, code = next(ids).as_py(), code + end
                    rows += [(doc_id, at // width, at // 4, len(code[at:at + width]) // 4, zlib.crc32(code[at:at + width])) for at in range(0, len(code), width)]
                kinds = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = zip(*rows) if rows else [[]] * len(kinds)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class Lengths:
    """A multiset of lengths that finds its largest member up to a bound."""

    def __init__(self, counts: dict[int, int]):
        self.counts = Counter({k: n for k, n in counts.items() if n})
        self.sizes = sorted(self.counts)

    def take(self, size: int, n: int = 1) -> None:
        self.counts[size] -= n
        if self.counts[size] == 0:
            self.sizes.remove(size)

    def give(self, size: int, n: int = 1) -> None:
        if self.counts[size] == 0:
            insort(self.sizes, size)
        self.counts[size] += n

    def largest(self, bound: int) -> int:
        """Largest member of at most ``bound``, or 0."""
        at = bisect_right(self.sizes, bound)
        return self.sizes[at - 1] if at else 0

    def smallest(self, n: int) -> int:
        """Sum of the ``n`` smallest members; more than any sequence if there are fewer."""
        total = 0
        for size in self.sizes:
            used = min(n, self.counts[size])
            total, n = total + used * size, n - used
            if n == 0:
                return total
        return 1 << 62


def dominating(free: Lengths, size: int, capacity: int) -> Pattern | None:
    """The set that is at least as good as any other for a member ``size``, already taken out of ``free``."""
    rest = capacity - size
    first = free.largest(rest)
    if not first:
        return (size,)
    if first == rest or free.smallest(2) > rest:
        return size, first
    if free.smallest(3) > rest:  # at most two others fit: no pair may have a larger second member
        free.take(first)
        second = free.largest(rest - first)
        free.give(first)
        if second and free.largest(rest // 2) <= second:
            return size, first, second
    return None


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[Counter[Pattern], dict[int, int]]:
    """Patterns that some best packing contains, with their numbers, and the lengths that are left."""
    free, fixed, changed = Lengths(counts), Counter(), True
    while changed:
        changed = False
        for size in sorted(free.sizes, reverse=True):
            while free.counts[size]:
                free.take(size)
                found = dominating(free, size, capacity)
                free.give(size)
                if found is None:
                    break
                # The set dominates as long as its members last: fewer lengths leave fewer rivals.
                need = Counter(found)
                times = min(free.counts[s] // n for s, n in need.items())
                for s, n in need.items():
                    free.take(s, n * times)
                fixed[found] += times
                changed = True
    return fixed, {s: free.counts[s] for s in free.sizes}


def best_fit(counts: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Best-fit decreasing, with equal sequences handled together."""
    open_: defaultdict[int, Counter[Pattern]] = defaultdict(Counter)
    rooms: list[int] = []

    def put(pattern: Pattern, room: int, n: int) -> None:
        if n:
            if room not in open_:
                insort(rooms, room)
            open_[room][pattern] += n

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                pattern, n = open_[room].popitem()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, pattern, n = capacity, (), left
            each = min(room // size, left)
            full = min(n, left // each)
            put(pattern + (size,) * each, room - size * each, full)
            if pattern:
                put(pattern, room, n - full)
            left -= each * full
    return sum(open_.values(), Counter())


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> Counter[Pattern]:
    """Patterns of lengths, each within ``capacity``, and how many sequences follow them."""
    fixed, left = reduce_by_dominance(counts, capacity)
    return fixed + best_fit(left, capacity)


def places(patterns: Counter[Pattern]) -> np.ndarray:
    """Rows ``length, first number, first sequence, offset``: equal pieces in the same place of equal sequences."""
    rows, given, sequence = [], Counter(), 0
    for pattern, n in patterns.items():
        offset = 0
        for size in pattern:
            rows.append((size, given[size], sequence, offset))
            given[size] += n
            offset += size
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``number``, from 0 within each length, however many pieces share it."""
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_part").count().select(
        "length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    return dealt.withColumn("_within", F.row_number().over(within) - 1).join(starts, ["length", "_part"]).withColumn(
        "number", F.col("_before") + F.col("_within")).drop("_part", "_before", "_within")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """Place of every token of ``docs`` (``doc_id``, ``text``) in training sequences.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  Pieces fill a
    sequence from 0 without gaps.  Repeated rows are packed once each; an empty table gives no rows.
    """
    pieces = written(cut_documents(docs, vocabulary, capacity, end_id), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    table = places(pack_lengths(histogram, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        at = np.searchsorted((table[:, 0] << 48) + table[:, 1], (length << 48) + number, side="right") - 1
        return pa.StructArray.from_arrays([table[at, 2] + number - table[at, 1], table[at, 3]], ["sequence_id", "offset"])

    return numbered(pieces).withColumn("_place", place("length", "number")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset")
