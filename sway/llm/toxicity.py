"""Find toxic passages and score documents by them.

Every telling word has a score: the log-odds of its use in toxic against other
documents, under a Dirichlet prior that follows all labelled documents learned
from; every other word costs a little.  A toxic passage is a maximal-scoring
segment of words, and one linear scan finds all of them.  How high segments score in harmless text follows an extreme-value
distribution, which turns a segment's score into its significance; the
significances of a document's passages add up to its own, which labelled
documents calibrate to a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sway.llm.encoding import slices
from sway.llm.folds import held_out
from sway.llm.shingles import mixed, running
from sway.llm.storage import written

WORD = re.compile(r"[^\W\d_]+")
# Inflected words share their beginning; this many letters of it also count as a word of their own.
STEMS = (4, 5)
# Characters of text within which copies are told apart at first.
COUNTED_CHARACTERS = 4_000_000
# Labelled documents learned from, at most: they are chosen by a hash of their ids.
TRAINING_DOCUMENTS = 50_000
# Telling words have at least these log-odds, and this log-likelihood ratio against equal use in both classes.
LEAST_ODDS, LEAST_EVIDENCE = 1.5, 30.0
PRIOR_WORDS = 10_000.0
# Share of telling words expected in a toxic passage: the higher, the more an ordinary word costs.
TELLING_SHARE = 0.2
# Passages are those that fewer than one in twenty harmless texts would hold by chance, in natural-log units.
LEAST_SIGNIFICANCE = 3.0
EULER = 0.5772156649


def terms(word: str) -> set[str]:
    """The word and its stems, as the model counts them."""
    return {word, *[word[:n] + "-" for n in STEMS if len(word) > n]}


@dataclass(frozen=True)
class Model:
    """Word scores, the extreme-value law of harmless text, and the calibration of documents."""

    words: dict[str, float]
    other: float
    decay: float = 1.0
    location: float = 0.0
    intercept: float = 0.0
    slope: float = 1.0
    cache: dict[str, float] = field(default_factory=dict, compare=False, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}}

    def score(self, word: str) -> float:
        """Score of a word: that of its most telling term, or of any word the model doesn't know."""
        found = self.cache.get(word)
        if found is None:
            if len(self.cache) > 300_000:
                self.cache.clear()
            found = self.cache[word] = max((self.words[t] for t in terms(word) if t in self.words), default=self.other)
        return found


def maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as ``start, end, score``, in one pass (Ruzzo and Tompa's algorithm).

    Each has a positive score, none overlap, and no segment gains by being longer or shorter.
    """
    values = np.asarray(scores, dtype=float)
    before = np.concatenate([[0.0], np.cumsum(values)])
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    for at in np.flatnonzero(values > 0):
        start, end, low, high = int(at), int(at) + 1, before[at], before[at + 1]
        while True:
            place = len(found) - 1
            while place >= 0 and found[place][2] >= low:
                place -= 1
            if place < 0 or found[place][3] >= high:
                break
            start, low = found[place][0], found[place][2]
            del found[place:]
        found.append((start, end, low, high))
    return [(start, end, float(high - low)) for start, end, low, high in found]


def significance(model: Model, score: float, words: int) -> float:
    """How many natural-log units a segment's score exceeds what harmless text of this length reaches."""
    return model.decay * (score - model.location) - np.log(max(words, 1))


def passages(text: str | None, model: Model) -> tuple[list[tuple[int, int, float]], float]:
    """Significant toxic passages of a text as ``start, end, significance`` in characters, and their sum.

    A text without any has the significance of its best segment, if it has one, else 0.
    """
    text = (text or "").lower()
    words = WORD.findall(text)
    scores = [model.score(w) for w in words]
    rated = [(a, b, significance(model, s, len(words))) for a, b, s in maximal_segments(scores)]
    toxic = [x for x in rated if x[2] >= LEAST_SIGNIFICANCE]
    if not toxic:
        return [], max([x[2] for x in rated], default=0.0)
    places = [m.span() for m in WORD.finditer(text)]
    return [(places[a][0], places[b - 1][1], s) for a, b, s in toxic], sum(x[2] for x in toxic)


def digest(text: str) -> int:
    """64-bit hash of a text."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest())


def surroundings(texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, and for every use the word's and the text's number and hashes of the words up to it and from it on.

    A use near an edge of its text, with too few words on that side, is told apart by the text.
    """
    found = [WORD.findall((text or "").lower()) for text in texts]
    names = pa.array([word for words in found for word in words], pa.string()).dictionary_encode()
    word, owner = names.indices.to_numpy(), np.repeat(np.arange(len(texts)), [len(words) for words in found])
    hashes = np.array([digest(w) for w in names.dictionary.to_pylist()], np.uint64)[word]
    own = np.array([digest(text or "") for text in texts], np.uint64)[owner]

    def side(step: int) -> np.ndarray:
        near, whole = running(owner[::step], hashes[::step])
        return np.where(whole[::step], near[::step], mixed(near[::step] ^ own)).astype(np.int64)

    return names.dictionary, word, owner, side(-1), side(1)


def local_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each word in different surroundings, in clean and in toxic texts, slice by slice."""
    for batch in batches:
        labels = iter(batch.column("toxic").to_pylist())
        for part in slices(batch.column("text"), COUNTED_CHARACTERS):
            names, word, owner, before, after = surroundings(part)
            toxic = np.array([next(labels) for _ in part], np.int64)[owner]
            sides = []
            for near in (before, after):
                first = np.unique(near & ~1 | toxic, return_index=True)[1]
                sides.append(np.bincount(word[first] * 2 + toxic[first], minlength=2 * len(names)))
            uses = np.minimum(*sides)
            yield pa.record_batch([names, pa.array(uses[::2], pa.int64()), pa.array(uses[1::2], pa.int64())], ["word", "clean", "toxic"])


def telling(counts: DataFrame, clean: float, toxic: float) -> DataFrame:
    """Terms of ``counts`` (``term, clean, toxic``) that toxic texts clearly use more, with their log-odds as ``score``.

    ``clean`` and ``toxic`` are the words of each class.  Evidence grows with the uses, however rare a term is.
    """
    both = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    bad, good = F.col("toxic") + PRIOR_WORDS * both, F.col("clean") + PRIOR_WORDS * both
    odds = F.log(bad / (toxic + PRIOR_WORDS - bad)) - F.log(good / (clean + PRIOR_WORDS - good))
    part = lambda n, total: F.when(n > 0, n * F.log(n / (total * both))).otherwise(0.0)
    evidence = 2 * (part(F.col("clean"), clean) + part(F.col("toxic"), toxic))
    return counts.where("toxic > 0").select("term", odds.alias("score"), evidence.alias("evidence")).where((F.col("score") >= LEAST_ODDS) & (F.col("evidence") >= LEAST_EVIDENCE))


def word_scores(sample: DataFrame) -> Model:
    """Log-odds of all terms of ``sample`` (``text, toxic``); those clearly toxic become the model's words.

    A passage that many documents copy would make all its words look typical of their class.  So equal surroundings
    count once in each class: a word's uses are the different shingles that begin with it, or those that end with it if
    these are fewer.  Copies are first told apart within slices of text only, which needs little more than a row for each
    word; the terms that seem telling then are counted anew over all of the sample.
    """
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("-"))) for n in STEMS]
    local = sample.mapInArrow(local_uses, "word string, clean long, toxic long")
    counts = written(local.select(F.explode(F.array_compact(F.array("word", *stems))).alias("term"), "clean", "toxic").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "word_counts")
    clean, toxic = (float(x or 0) + 1 for x in counts.where("term not like '%-'").agg(F.sum("clean"), F.sum("toxic")).first())
    seeming = {r["term"] for r in telling(counts, clean, toxic).collect()}

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = iter(batch.column("toxic").to_pylist())
            for part in slices(batch.column("text")):
                names, word, owner, before, after = surroundings(part)
                toxic = np.array([next(labels) for _ in part], np.int32)[owner]
                known = {i: terms(name) & seeming for i, name in enumerate(names.to_pylist())}
                at = np.flatnonzero(np.array([bool(known[i]) for i in range(len(names))], bool)[word])
                rows = [(term, i) for i in at.tolist() for term in known[word[i]]]
                at = np.array([i for _, i in rows], np.int64)
                yield pa.record_batch([pa.array([t for t, _ in rows], pa.string()), *(pa.array(x[at]) for x in (toxic, before, after))], ["term", "is_toxic", "before", "after"])

    different = sample.mapInArrow(uses, "term string, is_toxic int, before long, after long").groupBy("term", "is_toxic").agg(
        F.least(F.count_distinct("before"), F.count_distinct("after")).alias("n"))
    of_class = lambda kind: F.sum(F.when(F.col("is_toxic") == kind, F.col("n")).otherwise(0))
    exact = different.groupBy("term").agg(of_class(0).alias("clean"), of_class(1).alias("toxic"))
    return Model({r["term"]: r["score"] for r in telling(exact, clean, toxic).collect()}, float(np.log(1 - TELLING_SHARE)))


def calibrate(sample: DataFrame, model: Model) -> Model:
    """Fit the extreme-value law to the harmless rows of ``sample`` and the probability to all of them."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = WORD.findall((text.as_py() or "").lower())
                rows.append(max([s for _, _, s in maximal_segments([model.score(w) for w in words])], default=0.0) - np.log(max(len(words), 1)))
            yield pa.record_batch([batch.column("toxic"), pa.array(rows, pa.float64())], ["toxic", "top"])

    # Mean and spread of a Gumbel distribution give its two parameters.
    law = sample.mapInArrow(best, "toxic int, top double").where("toxic = 0").agg(F.avg("top"), F.stddev("top")).first()
    spread = max(law[1] or 0.0, 0.5)
    decay = min(1.0, np.pi / (spread * np.sqrt(6)))
    model = replace(model, decay=decay, location=(law[0] or 0.0) - EULER / decay, cache={})

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [round(min(max(passages(t.as_py(), model)[1], -50.0), 50.0), 1) for t in batch.column("text")]
            yield pa.record_batch([batch.column("toxic"), pa.array(found, pa.float64())], ["toxic", "x"])

    bins = sample.mapInArrow(sums, "toxic int, x double").groupBy("x").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).collect()
    x = np.array([[1.0, r["x"]] for r in bins]).reshape(-1, 2)
    n, toxic = (np.array([float(r[k]) for r in bins]) for k in ("n", "toxic"))
    start = weights = np.array([-1.0, 0.5])

    def loss(w: np.ndarray) -> float:
        return float(n @ np.logaddexp(0, x @ w) - toxic @ (x @ w) + (w - start) @ (w - start) / 2)

    for _ in range(50):  # Newton's method, with a light pull towards the start so that separable labels converge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.eye(2), x.T @ (toxic - n * p) - (weights - start))
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
    return replace(model, intercept=float(weights[0]), slope=float(max(weights[1], 1e-3)), cache={})


def learn(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model:
    """Model from the documents that ``labels`` (``doc_id, toxic``) covers and that aren't held out.

    A document labelled more than once is toxic if any label says so.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = written(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"), "toxicity_sample")
    return calibrate(sample, word_scores(sample))


def find_toxic_passages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``passages`` (``start, end, significance``) of its ``text``.

    A null or empty text has no passages and a low score.  Columns of these names are replaced.
    """
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("significance", pa.float64())])))])

    @F.arrow_udf("struct<score: double, passages: array<struct<start: int, end: int, significance: double>>>")
    def rate(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found, total = passages(text.as_py(), model)
            chance = 1 / (1 + np.exp(-np.clip(model.intercept + model.slope * total, -30, 30)))
            rows.append({"score": float(chance), "passages": [{"start": a, "end": b, "significance": float(s)} for a, b, s in found]})
        return pa.array(rows, kind)

    rated = docs.drop("score", "passages").withColumn("_rated", rate("text"))
    return rated.select(*[c for c in rated.columns if c != "_rated"], "_rated.score", "_rated.passages")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out, its score, the prediction and the toxic passages."""
    rated = find_toxic_passages(docs.select("doc_id", "text"), learn(docs, labels))
    return rated.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
