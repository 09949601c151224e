"""Periodic runs against their definition, on small texts made up for these tests."""

import hashlib
import random
import re

from sway.llm import runs


def brute(words):
    """Every stretch with a smallest period that no neighbouring word extends, by trying all periods."""
    found = set()
    for period in range(1, len(words) // runs.RUN_TURNS + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            smaller = any(all(words[i] == words[i - q] for i in range(start + q, end)) for q in range(1, period))
            if end - start >= max(runs.RUN_WORDS, runs.RUN_TURNS * period) and not smaller:
                found.add((start, end - start, period))
            start = max(end - period, start) + 1
    return sorted(found)


def collapsed(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join([w for i, w in enumerate(words) if i not in gone])


def texts():
    rng = random.Random(1)
    out = [None, "", " \n\t", "one", "a " * 5, "a " * 6, "a b " * 4 + "a", "x\x0b" * 7 + "\x1c \xa0 " * 9, "ab c " * 30_000]
    for _ in range(400):
        words = rng.choices("ab" if rng.random() < 0.5 else "abcd", k=rng.randint(0, 14))
        for _ in range(rng.randint(0, 3)):
            piece = rng.choices("abc", k=rng.randint(1, 5))
            words += piece * rng.randint(2, 7) + piece[:rng.randint(0, 5)] + rng.choices("abcd", k=rng.randint(0, 3))
        out.append(rng.choice([" ", "\n", "  "]).join(words))
    return out


def test_runs_equal_their_definition():
    rows = runs.collapse(texts()).to_pylist()
    assert len(rows) == len(texts())
    for text, row in zip(texts(), rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        got = [(r["start"], r["length"], r["period"]) for r in row["runs"]]
        if len(words) < 1000:
            assert got == brute(words), text
        else:
            assert got == [(0, len(words), 2)]
        assert row["words"] == len(words) and row["collapsed"] == collapsed(words, got)


def test_report_keeps_every_row_and_replaces_columns(spark):
    docs = spark.createDataFrame([(1, "u v w " * 5, "x"), (1, "u v w " * 5, "x"), (None, None, None), (3, "plain", "y")], "doc_id long, text string, runs string")
    rows = sorted(runs.run_report(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [(0, None, None, None, None)] + [(1, 0, 15, 3, 5000)] * 2 + [(0, None, None, None, None)]
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,15,3\n").hexdigest() and rows[1].collapsed_sha256 == hashlib.sha256(b"u v w").hexdigest()
    assert rows[0].collapsed_sha256 == rows[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert runs.collapse_runs(docs).columns == ["doc_id", "text", "words", "runs", "collapsed"]
    assert runs.run_report(docs.limit(0)).count() == 0
