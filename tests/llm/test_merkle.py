"""Merkle manifests against plain Python, on small rows made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sway.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, siblings string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.fixture(scope="module")
def docs(spark):
    """A language of more leaves than one task builds, small ones, nulls, repeated rows and a column with a name used inside."""
    rows = [(i, "s", "big", 5, f"text {i}", "x") for i in range(9000)]
    rows += [(1, "s", "ü", 3, "äöü", None), (2, None, None, None, None, None), (None, "s", "de", 0, "", "y"), (None, "s", "de", 0, "", "y"), (7, "s", "de", 9, "x" * 200_000, "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def recorded(docs):
    return merkle.written(merkle.manifest(docs), "manifest")


def test_root_equals_plain_python(docs, recorded):
    trees = {}
    for r in docs.collect():
        values = [r.doc_id, r.source, r.lang, r.n_chars, r.text]
        leaf = digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
        trees.setdefault((r.lang is not None, (r.lang or "").encode()), []).append((r.doc_id is not None, r.doc_id or 0, leaf))
    want = root_of([root_of([leaf for *_, leaf in sorted(trees[lang])]) for lang in sorted(trees)])
    assert [r.root.hex() for r in recorded.select("root").distinct().collect()] == [want]
    assert recorded.count() == docs.count()


def test_proofs_tell_changed_and_missing_documents(docs, recorded):
    now = docs.where("doc_id is null or doc_id != 5000").withColumn("text", F.when(F.col("doc_id") == 8999, "changed").otherwise(F.col("text")))
    failed = merkle.verify(now, recorded).where("not verified").collect()
    assert {r.doc_id: r.folded_root is None for r in failed} == {5000: True, 8999: False}


def test_a_single_document_is_its_own_root_and_no_documents_have_none(docs):
    only = docs.where("lang is null")
    row = merkle.proof_report(merkle.verify(only, merkle.manifest(only))).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == digest()
    assert merkle.manifest(docs.limit(0)).count() == 0
