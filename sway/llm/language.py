"""Identify the languages of documents, mixed ones included.

A document is seen as a mixture of languages.  Expectation-maximisation
estimates their shares from the likelihood of its letter trigrams under each
language's profile, and a language is kept only if it raises the likelihood by
more than its penalty.  Profiles are trigram counts in a fixed number of bins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sway.llm.encoding import slices
from sway.llm.folds import held_out

BINS = 1 << 14
# Documents of each language that a profile is learned from, about; profiles hardly change beyond.
DOCUMENTS_PER_LANGUAGE = 3000
ROUNDS = 12
UNDETERMINED = "und"


@functools.lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.uint32)


def trigram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bin and count of every text's letter trigrams; word edges count as a letter."""
    joined = "".join([f" {t.lower()} " if t else "  " for t in texts])
    codes = letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)]
    lengths = np.array([len(t.lower()) + 2 if t else 2 for t in texts], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths)[1:-1]
    inner = np.flatnonzero(codes[1:-1])
    mixed = (codes[inner] * np.uint32(0x9E3779B1)) ^ (codes[inner + 1] * np.uint32(0x85EBCA6B)) ^ (codes[inner + 2] * np.uint32(0xC2B2AE35))
    bins = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(18)
    found, counts = np.unique(owner[inner] * BINS + bins, return_counts=True)
    return found // BINS, found % BINS, counts


@dataclass(frozen=True)
class Profiles:
    """Probability of each bin (rows) in each language (columns)."""

    languages: list[str]
    probability: np.ndarray


def learn_profiles(docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> Profiles:
    """Profiles of the languages in ``lang``, from rows that aren't held out.

    Of each language, about ``documents_per_language`` documents are used, chosen by a hash of their ids.
    """
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").count().withColumn("_share", F.lit(documents_per_language) / F.col("count"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = known.join(F.broadcast(sizes), "lang").where(chance < F.col("_share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = iter(batch.column("lang").to_pylist())
            for part in slices(batch.column("text")):
                owner, bins, counts = trigram_counts(part)
                names = np.array([next(langs) for _ in part], dtype=object)
                for name in set(names):
                    of = (names == name)[owner]
                    totals.setdefault(name, np.zeros(BINS, np.int64))
                    np.add.at(totals[name], bins[of], counts[of])
        for name, counts in totals.items():
            bins = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([name] * len(bins)), pa.array(bins), pa.array(counts[bins])], ["lang", "bin", "n"])

    grams = sample.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    rows = grams.groupBy("lang").agg(F.collect_list(F.struct("bin", "n")).alias("bins")).orderBy("lang").collect()
    table = np.full((BINS, len(rows)), 0.05)
    for column, row in enumerate(rows):
        for at, n in row["bins"]:
            table[at, column] += n
    return Profiles([r["lang"] for r in rows], table / table.sum(axis=0))


def mixture(texts: list[str | None], profiles: Profiles) -> np.ndarray:
    """Share of each language (columns) in each text (rows); a text without letters has none."""
    owner, bins, counts = trigram_counts(texts)
    share = np.zeros((len(texts), len(profiles.languages)))
    if not len(owner) or not profiles.languages:
        return share
    present, first = np.unique(owner, return_index=True)
    place, weight = np.repeat(np.arange(len(present)), np.diff([*first, len(owner)])), counts[:, None]
    likelihood = profiles.probability[bins]
    total = np.add.reduceat(counts, first)[:, None]

    def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shares = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(ROUNDS):
            part = likelihood * shares[place]
            part *= weight / part.sum(axis=1, keepdims=True)
            shares = np.add.reduceat(part, first) / total
        return shares, np.add.reduceat(np.log((likelihood * shares[place]).sum(axis=1)) * counts, first)

    best, value = fit(np.ones((len(present), len(profiles.languages))))
    order = np.argsort(-best, axis=1, kind="stable")
    penalty = 0.5 * np.log(total[:, 0] + 1) + 3
    value = value - penalty * len(profiles.languages)
    # Leave out the smallest share, again and again, as long as no text loses by more than the penalty.
    for size in range(len(profiles.languages) - 1, 0, -1):
        allowed = np.zeros_like(best)
        np.put_along_axis(allowed, order[:, :size], 1.0, axis=1)
        shares, fitted = fit(allowed)
        better = fitted - penalty * size >= value
        best[better], value[better] = shares[better], (fitted - penalty * size)[better]
    share[present] = best
    return share


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (that language's share) and ``shares`` (language to share).

    ``lang_pred`` is ``und``, and its score 0, for a null text and for one without letters.  Columns of these names
    are replaced.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, shares: map<string, double>>")
    def predict(texts: pa.Array) -> pa.Array:
        rows = []
        for part in slices(texts):
            for share in mixture(part, profiles):
                found = {profiles.languages[i]: float(share[i]) for i in np.argsort(-share, kind="stable") if share[i] > 0}
                name, score = next(iter(found.items()), (UNDETERMINED, 0.0))
                rows.append({"lang_pred": name, "score": min(score, 1.0), "shares": [*found.items()]})
        return pa.array(rows, pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("shares", pa.map_(pa.string(), pa.float64()))]))

    found = docs.drop("lang_pred", "score", "shares").withColumn("_found", predict("text"))
    return found.select(*[c for c in found.columns if c != "_found"], "_found.lang_pred", "_found.score", "_found.shares")


def language_predictions(docs: DataFrame) -> DataFrame:
    """Per document: whether it was held out, its main language and that language's share."""
    found = identify(docs.select("doc_id", "text"), learn_profiles(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "shares")
