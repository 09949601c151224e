"""Exact similarity join of documents by the Jaccard distance of their word shingles.

The distance is a metric, so pivots can part the documents.  Each document lives in the region of one pivot and visits those
regions in which a partner could live.  Only residents are compared with residents and visitors of their region.

* The first pivots are single shingles.  Two linked documents differ in few shingles, so that they share one among their first
  ones in any order of all shingles; rare ones come first here.  A document lives with the most shared of its first shingles.
* Each document has a sketch: for each of many buckets of shingles, whether it holds an odd number of them.  Two sketches differ
  in no more places than the documents differ in shingles.  Whoever is too far from all others of a region leaves it.
* A region with more residents than a task should hold gets documents as pivots.  Each resident moves to its nearest pivot, and
  by the triangle inequality it needs to visit another only if that is farther by no more than twice the distance of a link.
  Regions are parted again until they are small.  If distances are too alike to part one, it is dealt out in blocks, each of
  which the others visit.

Shingles are 52-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sway.llm.components import connected_components
from sway.llm.encoding import slices
from sway.llm.regions import DOCUMENT_WEIGHT, REGION_WEIGHT, compared, in_blocks, in_tasks, region_parts, shared_weights, star
from sway.llm.shingles import mixed, place_factors, running
from sway.llm.storage import text_key, written
from sway.operators.skew import salted_join

SHINGLE_WORDS = 3
# Documents link if their shared shingles are this many hundredths of all their shingles.
PERCENT = 90
HASH_BITS, SLICE_TEXTS = 52, 1 << 12
# Shingles are counted in this many bins, which order them by how rare they are.
BINS = 1 << 18
# Buckets of the shortest sketches; longer documents have more, at least one for every two shingles.
SKETCH_BITS = 1 << 10
# Each first shingle carries the sketch folded to the shortest length.  Shingles of more documents than this keep them all.
SHINGLE_DOCUMENTS = 2000
# Pivots that part a region at once, and rounds of parting before a region is dealt out in blocks.
PIVOTS, ROUNDS = 16, 2


def shingle_sets(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, by text and hash.

    Words are what ASCII white space separates, with A-Z in lower case.  A text of fewer than :data:`SHINGLE_WORDS` words has
    one shingle of them all.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pa.array([t or "" for t in texts], pa.string())))
    flat, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    ends = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset:flat.offset + len(flat) + 1].astype(np.int64)
    filled = np.flatnonzero(np.diff(ends))
    if not len(filled):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    letters = np.frombuffer(flat.buffers()[2], np.uint8)[ends[0]:ends[-1]].astype(np.uint64) + np.uint64(1)
    starts, lengths = ends[filled] - ends[0], np.diff(ends)[filled]
    factors = place_factors()
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    words = mixed(np.add.reduceat(letters * factors[place & (len(factors) - 1)], starts) + lengths.astype(np.uint64))
    owner = owner[filled].astype(np.int64)
    total, whole = running(owner, words, SHINGLE_WORDS)
    kept = whole | np.concatenate([[True], owner[1:] != owner[:-1]])
    keys = np.sort((owner[kept].astype(np.uint64) << np.uint64(HASH_BITS)) | (total[kept] >> np.uint64(64 - HASH_BITS)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1)


def parts(texts: pa.Array) -> Iterator[list[str | None]]:
    """Slices of a batch of at most :data:`SLICE_TEXTS` texts."""
    for part in slices(texts):
        for at in range(0, len(part), SLICE_TEXTS):
            yield part[at:at + SLICE_TEXTS]


def rarity(docs: DataFrame) -> np.ndarray:
    """For the shingles of each bin, a number that grows with how many documents hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for part in parts(batch.column("text")):
                total += np.bincount((shingle_sets(part)[1] & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS)
        bins = np.flatnonzero(total)
        yield pa.record_batch([pa.array(bins), pa.array(total[bins])], ["bin", "n"])

    levels = np.zeros(BINS, np.uint64)
    for row in docs.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():  # a row per bin
        levels[row["bin"]] = int(64 * np.log2(1 + row["n"]))
    return levels


def signed(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``key`` of the text, ``node`` (key of the set of shingles), ``size`` ``first`` shingles, ``sketch`` and ``brief`` sketch of every document.

    Of two linked documents each has at most ``(100 - percent) %`` of its shingles to itself, so that their first ones meet.
    """
    levels = rarity(docs)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in parts(batch.column("text")):
                owner, hashes = shingle_sets(part)
                ends = np.searchsorted(owner, np.arange(len(part) + 1))
                size = np.diff(ends)
                spread = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes))]), np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes + np.uint64(1 << 60)))])
                node = np.stack([s[ends[1:]] - s[ends[:-1]] for s in spread], axis=1)
                level = levels[(hashes & np.uint64(BINS - 1)).astype(np.int64)]
                order = np.argsort((owner.astype(np.uint64) << np.uint64(52)) | (level << np.uint64(40)) | (hashes >> np.uint64(12)), kind="stable")
                kept = np.arange(len(owner)) - ends[owner] <= size[owner] * (100 - percent) // 100
                first = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)])[ends], pa.int32()), hashes[order][kept].astype(np.int64))
                bits = np.maximum(SKETCH_BITS, 1 << np.ceil(np.log2(np.maximum(size, 2) / 2)).astype(np.int64))
                at_bit = np.concatenate([[0], np.cumsum(bits)])
                odd = np.bincount(at_bit[owner] + (hashes.astype(np.int64) & bits[owner] - 1), minlength=at_bit[-1]) & 1
                packed = np.packbits(odd.astype(bool)).tobytes()
                sketch = [packed[a // 8:b // 8] for a, b in zip(at_bit, at_bit[1:])]
                brief = [np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, SKETCH_BITS // 8), axis=0).tobytes() for x in sketch]
                keys = [pa.array(column, pa.binary()) for column in ([x.tobytes() for x in node], sketch, brief)]
                yield pa.record_batch([*(c.slice(at, len(part)) for c in batch.columns[:2]), keys[0], pa.array(size), first, *keys[1:]], ["doc_id", "key", "node", "size", "first", "sketch", "brief"])
                at += len(part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(F.col("text")).alias("key"), "text").mapInArrow(sign, f"doc_id {kind}, key binary, node binary, size long, first array<long>, sketch binary, brief binary")


def shingle_regions(nodes: DataFrame, percent: int) -> DataFrame:
    """``region, resident, id``: where each of ``nodes`` (``id, size, first, brief``) lives, and which regions it visits."""
    members = nodes.select("id", "size", F.posexplode("first").alias("place", "shingle"))
    # The first shingle that two linked documents share follows others that only one of them has.
    own, other = 100, percent
    shared = members.groupBy("shingle").agg(F.count(F.lit(1)).alias("members"), F.min("place").alias("least"), F.min("size").alias("small"), F.max("size").alias("large"))
    shared = shared.where(f"members > 1 and (members > 2 or 100 * small >= {percent} * large)")
    members = members.join(shared, "shingle").where(f"{own} * place + {other} * least <= {100 - percent} * size")
    members = written(members.select("id", "shingle", "members"), "members")
    # Without this, all who share some passage with a resident would visit: ever more of them as a corpus grows.
    few = F.col("members") <= SHINGLE_DOCUMENTS
    met = members.where(few).withColumns({"region": F.col("shingle"), "part": F.lit(0)})
    met = compared(met, nodes.select("id", "size", "brief"), lambda batches: meet(batches, percent), "id long, shingle long, members long")
    members = written(met.union(members.where(~few)), "met")
    homes = members.groupBy("id").agg(F.max(F.struct("members", "shingle")).alias("home"))
    members = written(members.join(homes, "id"), "housed")
    present = members.select("shingle", F.col("home").alias("_home")).distinct()
    # Of two documents that live apart, one visits the other.
    visits = members.join(present, "shingle").where("home < _home")
    return members.select(F.col("home.shingle").alias("region"), F.lit(True).alias("resident"), "id").union(
        visits.select("_home.shingle", F.lit(False), "id")).distinct()


def meet(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Those rows, sorted by shingle, whose brief sketch and size allow a link to another document with the shingle."""

    def near(rows: pa.Table) -> pa.Table:
        shingle, size = (rows[c].to_numpy() for c in ("shingle", "size"))
        sketch = np.frombuffer(b"".join(rows["brief"].to_pylist()), np.uint64).reshape(len(size), -1)
        one, step, stays = np.arange(len(size)), 1, np.zeros(len(size), bool)
        while len(one := one[one + step < len(size)]) and len(one := one[shingle[one] == shingle[one + step]]):
            other = one + step
            apart = np.bitwise_count(sketch[one] ^ sketch[other]).sum(axis=1, dtype=np.int64)
            close = (100 + percent) * apart <= (100 - percent) * (size[one] + size[other])
            close &= 100 * np.minimum(size[one], size[other]) >= percent * np.maximum(size[one], size[other])
            stays[one[close]] = stays[other[close]] = True
            step += 1
        return rows.select(["id", "shingle", "members"]).filter(pa.array(stays))

    held = None
    for batch in batches:
        held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
        shingle = held["shingle"].to_numpy()
        # The last shingle's documents may go on in the next batch.
        whole = int(np.flatnonzero(shingle == shingle[-1])[0]) if len(shingle) else 0
        yield from near(held.slice(0, whole)).to_batches()
        held = held.slice(whole)
    if held:
        yield from near(held).to_batches()


STAYED = "region long, resident boolean, id long, weight long"


def stay(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Those rows of each region's part whose sketch and size allow a link between a resident and another document."""
    for group in region_parts(batches):
        resident, sizes = np.array([r["resident"] for r in group]), np.array([r["size"] for r in group])
        width, stays = np.array([len(r["sketch"]) for r in group]), np.zeros(len(group), bool)
        for level in np.unique(width):
            # Sizes that can link differ so little that one sketch is twice as long at most: its halves fold into one.
            rows = np.flatnonzero((width == level) | (width == 2 * level))
            sketch = np.frombuffer(b"".join([group[i]["sketch"].ljust(2 * level, b"\0") for i in rows]), np.uint64).reshape(len(rows), 2, -1)
            sketch, size, at_home, own = sketch[:, 0] ^ sketch[:, 1], sizes[rows], np.flatnonzero(resident[rows]), width[rows] == level
            step = max(1, (1 << 22) // (level * len(at_home) + 1))
            for at in range(0, len(rows), step):
                part = slice(at, at + step)
                apart = np.bitwise_count(sketch[part, None] ^ sketch[None, at_home]).sum(axis=2, dtype=np.int64)
                one, other = size[part, None], size[at_home]
                near = ((100 + percent) * apart <= (100 - percent) * (one + other)) & (100 * np.minimum(one, other) >= percent * np.maximum(one, other))
                near &= (np.arange(len(rows))[part, None] != at_home) & (own[part, None] | own[at_home])
                stays[rows[part]] |= near.any(axis=1)
                stays[rows[at_home]] |= near.any(axis=0)
        kept = [r for r, s in zip(group, stays) if s]
        yield pa.record_batch([pa.array([r[c] for r in kept], k) for c, k in (("region", pa.int64()), ("resident", pa.bool_()), ("id", pa.int64()), ("weight", pa.int64()))],
                              ["region", "resident", "id", "weight"])


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray]]:
    """Rows of each region's part in turn, with the ends of their sets and all their shingles."""

    def ready(held: list[list[dict]]) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray]]:
        texts, owners, sets = [r["text"] for group in held for r in group], [], []
        for at in range(0, len(texts), SLICE_TEXTS):
            owner, hashes = shingle_sets(texts[at:at + SLICE_TEXTS])
            owners.append(owner + at)
            sets.append(hashes)
        ends, hashes, at = np.searchsorted(np.concatenate(owners), np.arange(len(texts) + 1)), np.concatenate(sets), 0
        for group in held:
            mine = ends[at:at + len(group) + 1]
            yield group, mine - mine[0], hashes[mine[0]:mine[-1]]
            at += len(group)

    held, size = [], 0
    for group in region_parts(batches):
        held.append(group)
        size += sum(len(r["text"] or "") for r in held[-1])
        if size > 1_000_000:
            yield from ready(held)
            held, size = [], 0
    if held:
        yield from ready(held)


def distances(ends: np.ndarray, hashes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that each set shares with each ``chosen`` one, and those that either has."""
    shared, size = shared_weights(ends, hashes, chosen).astype(np.float64), np.diff(ends)
    return shared, size[:, None] + size[chosen] - shared


def link(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that connect all documents of a region's part that links of residents connect."""
    for group, ends, hashes in grouped(batches):
        at_home = np.flatnonzero([r["resident"] for r in group])
        shared, either = distances(ends, hashes, at_home)
        linked = 100 * shared >= percent * either
        yield star([r["id"] for r in group], pa.int64(), at_home, linked)


def settle(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Move documents to the nearest of their region's pivots, and let them visit those that could hold a partner."""
    for group, ends, hashes in grouped(batches):
        # All parts of a region must agree on the order of its pivots.
        pivots = np.array(sorted(np.flatnonzero([r["pivot"] for r in group]), key=lambda i: group[i]["id"]))
        shared, either = distances(ends, hashes, pivots)
        away = 1 - shared / np.maximum(either, 1)
        nearest = away.argmin(axis=1)
        near = away <= away.min(axis=1, keepdims=True) + 2 * (100 - percent) / 100 + 1e-5
        rows = []
        for i, r in enumerate(group):
            if r["pivot"]:  # it is among the members as well
                continue
            rows += [(r["region"], group[pivots[p]]["id"], r["resident"] and p == nearest[i], r["id"], r["weight"])
                     for p in np.flatnonzero(near[i]) if not r["resident"] or p >= nearest[i]]
        columns = [*zip(*rows)] or [[]] * 5
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()))], ["region", "pivot", "resident", "id", "weight"])


def small_regions(placed: DataFrame, texts: DataFrame, percent: int, limit: int) -> DataFrame:
    """Part the regions of ``placed`` whose residents weigh more than ``limit``."""
    placed, done = written(placed, "regions"), None
    for turn in range(ROUNDS + 1):
        at_home = lambda value: F.when(F.col("resident"), value)
        loads = placed.groupBy("region").agg(
            F.sum(at_home(F.col("weight"))).alias("_load"), F.ceil(F.sum("weight") / limit).cast("int").alias("_parts"),
            F.count(at_home(F.lit(1))).alias("_residents"), F.min(at_home(F.col("id"))).alias("_least"))
        loads = written(loads.where(F.col("_load") > limit), "large_regions")
        if loads.isEmpty():
            break
        small = placed.join(loads, "region", "left_anti")
        done = small if done is None else done.union(small)
        large = placed.join(loads, "region")
        if turn == ROUNDS:
            placed = in_blocks(large, limit)
            break
        # Pivots are drawn by hash, and go to every part of their region.
        drawn = F.pmod(F.xxhash64("id", F.lit(turn)), F.greatest(F.lit(1), F.floor(F.col("_residents") / PIVOTS))) == 0
        pivots = large.where(F.col("resident") & (drawn | (F.col("id") == F.col("_least"))))
        guests = pivots.select("region", "resident", "id", "weight", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("part"), F.lit(True).alias("pivot"))
        members = large.select("region", "resident", "id", "weight", F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int").alias("part"), F.lit(False).alias("pivot"))
        settled = compared(members.union(guests), texts, lambda batches: settle(batches, percent), "region long, pivot long, resident boolean, id long, weight long")
        placed = written(settled.select(F.xxhash64("region", "pivot").alias("region"), "resident", "id", "weight"), "regions")
    return placed if done is None else done.union(placed)


def similar_documents(docs: DataFrame, percent: int = PERCENT, limit: int = REGION_WEIGHT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents link if the shingles they share are at least ``percent`` hundredths of those that either has.  A component is what
    links connect; its smallest ``doc_id`` names it.  A text without words has no shingles and no links, and names itself.
    """
    documents = written(signed(docs, percent), "signed")
    nodes = documents.where("size > 0").groupBy("node").agg(
        F.count(F.lit(1)).alias("rows"), F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "key")).alias("one"), F.first("size").alias("size"), F.first("first").alias("first"), F.first("sketch").alias("sketch"), F.first("brief").alias("brief"))
    nodes = written(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")
    # Smaller sets can only link with equal ones.
    placed = written(shingle_regions(nodes.where(F.col("size") * (100 - percent) >= percent), percent), "placed")
    sketches = nodes.select("id", "size", "sketch", (F.col("size") + DOCUMENT_WEIGHT).alias("weight"))
    placed = in_tasks(placed.withColumn("weight", F.lit(DOCUMENT_WEIGHT)), limit).drop("weight")
    placed = compared(placed, sketches, lambda batches: stay(batches, percent), STAYED)
    placed = written(placed.distinct(), "near")
    needed = placed.select("id").distinct().join(nodes, "id").select("id", F.col("one.doc_id").alias("_doc"), F.col("one.key").alias("_key"))
    found = docs.select("doc_id", "text").join(needed, (text_key(F.col("text")) == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
    texts = written(found.groupBy("id").agg(F.first("text").alias("text")), "texts")
    regions = in_tasks(small_regions(placed, texts, percent, limit), limit)
    links = written(compared(regions, texts, lambda batches: link(batches, percent), "a long, b long"), "similar")
    named = nodes.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    named = named.join(named.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("node", "rows", "component_id")
    full = salted_join(documents.where("size > 0").select("doc_id", "node", "size"), named, ["node"], "rows", "doc_id")
    return full.select("doc_id", F.col("size").alias("n_shingles"), "component_id").union(
        documents.where("size = 0").select("doc_id", "size", "doc_id"))
