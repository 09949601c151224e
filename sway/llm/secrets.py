"""Find and mask credentials in versioned texts, scanning every content once per version of the rules.

A ledger on shared storage holds one row per content and rule version: the
content's address (SHA-256) and the spans found in it.  A run scans only the
contents that the ledger lacks for the current rules, appends them, and joins
the spans back to every row that carries the content.  All of it is DataFrame
functions, so no text leaves the JVM.
"""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sway.operators.skew import salted_join

SPANS = "array<struct<start: int, kind: int, end: int>>"
LEDGER = f"blob string, rules string, spans {SPANS}"
MASK = "[secret]"
# Matches of a text whose spans are listed together.
RUN = 256


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost and not overlapping, whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)


def rule_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([astuple(r) for r in rules]).encode()).hexdigest()[:16]


def spans_of(text: Column, number: int, rule: Rule) -> Column:
    """Spans of one rule in code points, end exclusive.

    The parts between the matches and the matches themselves alternate, so their lengths add up to positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.length(item["match"])
        value = F.length(F.regexp_extract(item["match"], rule.pattern, rule.group))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(value >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def listed(matches: Column) -> Column:
        """Spans of all matches.  Appending copies a list, so matches are taken in runs, each with a short list of its own."""

        def run(states: Column, first: Column) -> Column:
            begin = F.struct(F.element_at(states, -1)["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
            return F.array_append(states, F.aggregate(F.slice(matches, first, RUN), begin, step))

        begin = F.array(F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(RUN))
        return F.flatten(F.transform(F.aggregate(firsts, begin, run), lambda s: s["spans"]))

    # As the item of a list, the matches are searched for once and not in every run.
    spans = F.transform(F.array(F.filter(found, lambda x: x["match"].isNotNull())), listed)[0]
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def all_spans(text: Column, rules: tuple[Rule, ...]) -> Column:
    """Spans of all rules by start, then by the rules' order."""
    return F.array_sort(F.concat(*[spans_of(text, i, r) for i, r in enumerate(rules)]))


def read_ledger(spark: SparkSession, path: str, version: str) -> DataFrame:
    """Contents scanned by this version of the rules; none before the first run."""
    try:
        ledger = spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = spark.createDataFrame([], LEDGER)
    return ledger.where(F.col("rules") == version).select("blob", "spans")


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``blob``, the address of its ``text``, and ``spans``, what the rules find there.

    ``ledger`` is the path of the ledger, which this run extends.  A null text counts as empty.  Columns of ``docs``
    that are called ``blob`` or ``spans`` are replaced.
    """
    spark, version = docs.sparkSession, rule_version(rules)
    text = F.coalesce("text", F.lit(""))
    versions = docs.drop("spans").withColumn("blob", F.sha2(text, 256))
    unseen = versions.select("blob", text.alias("text")).dropDuplicates(["blob"]).join(
        read_ledger(spark, ledger, version), "blob", "left_anti")
    unseen.select("blob", F.lit(version).alias("rules"), all_spans(F.col("text"), rules).alias("spans")).write.mode("append").parquet(ledger)
    counts = versions.groupBy("blob").agg(F.count(F.lit(1)).alias("rows"))
    # Runs at the same time may both have added a content.
    known = read_ledger(spark, ledger, version).dropDuplicates(["blob"])
    return salted_join(versions, known, ["blob"], "rows", "doc_id", counts=counts)


def joined(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """``text`` with every stretch that spans cover replaced by :data:`MASK`."""
    begin = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        # A span that begins within the one before only extends it.
        apart = span["start"] + 1 >= state["at"]
        kept = F.array(F.substring(text, state["at"], span["start"] + 1 - state["at"]), F.lit(MASK))
        return F.struct(
            F.greatest(state["at"], span["end"] + 1).alias("at"),
            F.when(apart, F.concat(state["parts"], kept)).otherwise(state["parts"]).alias("parts"))

    def close(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"], F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, close)).otherwise(text)


def secret_report(docs: DataFrame, ledger: str) -> DataFrame:
    """Per document: numbers of assigned credentials, access keys and long hexadecimal strings, and their spans."""
    spans = F.col("spans")

    def number(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    counts = [number(i).alias(f"n_{r.kind}") for i, r in enumerate(RULES)]
    found = find_secrets(docs.select("doc_id", "text"), ledger).select("doc_id", *counts, joined(spans).alias("spans"))
    return found.select("doc_id", *[f"n_{r.kind}" for r in RULES], F.sha2("spans", 256).alias("base_sha256"), "spans")
