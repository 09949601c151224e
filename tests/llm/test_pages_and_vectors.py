"""Archives and top-k search on small rows made up for these tests."""

import gzip
import io
import random

import numpy as np
from pyspark.sql import functions as F

from sway.llm import inner_products, warc


def test_archive_round_trip(spark, scratch):
    rows = [(1, "http://a\r\nx", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", "é" * 9000), (5, "http://d", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_round_trip(pages, f"{scratch}/archive").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None)}
    assert all(found[i].payload_bytes == len((h or "").encode()) and found[i].payload_digest == warc.digest((h or "").encode()) for i, _, h in rows)
    read = spark.read.format("warc").load(f"{scratch}/archive")
    assert [r.target_uri for r in read.where("record_type = 'response' and target_uri like 'http://c%'").collect()] == ["http://c"]
    headers = spark.read.format("warc").option("payload", "false").load(f"{scratch}/archive").where("record_id = '<urn:page:4>'").first()
    assert headers.payload is None and headers.payload_bytes == 18000


def test_foreign_compressed_archive(spark, scratch):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Type: text/plain\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    with open(f"{scratch}/x.warc.gz", "wb") as f:
        f.write(gzip.compress(record) + gzip.compress(record))
    warc.register(spark)
    assert [bytes(r.payload) for r in spark.read.format("warc").load(scratch).collect()] == [b"hello"] * 2


def test_filters_on_digests_of_foreign_archives(spark, scratch):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:OTHER\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    with open(f"{scratch}/x.warc", "wb") as f:
        f.write(record * 2)
    warc.register(spark)
    archive = spark.read.format("warc").load(scratch)
    assert archive.where(F.col("payload_digest") == warc.digest(b"hello")).count() == 2
    headers = spark.read.format("warc").option("payload", "false").load(scratch)
    assert headers.where("payload_digest = 'sha1:OTHER'").count() == 2


def test_compressed_archives_are_read_once():
    class Forward(io.BytesIO):
        def seek(self, at, whence=0):
            assert whence == 1 and at >= 0 or whence == 0 and at >= self.tell()
            return super().seek(at, whence)

    record = lambda i: warc.record({"WARC-Type": "response" if i % 3 else "revisit", "WARC-Record-ID": i, "Content-Type": "application/http"}, b"text %d" % i * 500)
    reader = warc.WarcReader("", True)
    reader.wanted = [("WARC-Type", lambda kind: kind == "response")]
    packed = Forward(b"".join(gzip.compress(record(i)) for i in range(1000)))
    assert [int(r["record_id"]) for r in reader._records(gzip.GzipFile(fileobj=packed), None)] == [i for i in range(1000) if i % 3]


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK", 50)
    rng = random.Random(6)
    rows = [(i, [rng.choice([0.1, rng.gauss(0, 1 + i % 7)]) for _ in range(8)]) for i in range(400)]
    odd = [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, [9.0] * 8), (1004, [1.0] * 5)]
    found = inner_products.top_products(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 7).collect()
    known = {i: np.floor(64 * np.array(np.float32(v), dtype=float)) for i, v in [*rows, (1004, [1.0] * 5 + [0.0] * 3)]}
    want = []
    for q in range(0, 400, 20):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:7]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert inner_products.top_products(none, F.col("vec_id") % 20 == 0).count() == 0


def test_blocks_of_short_vectors_are_not_sent(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK", 10)
    pairs = []
    sent_to = inner_products.sent_to

    def counted(begun, stored):
        sent = sent_to(begun, stored)
        pairs.append((begun.count() * stored.count(), sent.count(), sent.agg(F.min("longest")).first()[0]))
        return sent

    monkeypatch.setattr(inner_products, "sent_to", counted)
    rng = random.Random(8)
    # A tenth of the vectors are long, and all point much the same way, so the others reach no query's best products.
    rows = [(i, [rng.uniform(0.8, 1) * (50 if i % 10 == 0 else 0.5) for _ in range(4)]) for i in range(600)]
    found = inner_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 3).collect()
    assert len(found) == 90 and all(r.vec_id % 10 == 0 for r in found)
    (possible, sent, shortest), = pairs
    assert sent < possible / 4 and shortest > 64
