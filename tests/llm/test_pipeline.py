"""The stages of the corpus pipeline, each on what the one before kept, on texts made up for these tests."""

import random

import corpus_pipeline
from sway.llm.storage import written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, lang):
    near = prose(2, 300)
    texts = [prose(1), prose(1), near, near + " more", None, "", "12 !?", prose(3) + " token=abcdefgh12", prose(4, 9000)]
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_stages(spark, scratch):
    for lang in ("en", None):  # with and without labels to learn languages from
        docs, kept = documents(spark, lang), []
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = written(stage(spark, docs, scratch), "stage")
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            kept.append({r.doc_id for r in docs.collect()})
        assert kept == [{0, 1, 2, 3, 7, 8}, {1, 2, 3, 7, 8}, {1, 3, 7, 8}, {1, 3, 7, 8}]
        masked = {r.doc_id: r for r in docs.collect()}[7]
        assert masked.text == prose(3) + " [secret]" and masked.n_chars == len(masked.text)


def test_whole_run_packs_every_document_that_stays(spark, scratch):
    documents(spark, "en").write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == {1, 3, 7, 8} and max(r.length for r in pieces) == 4096
