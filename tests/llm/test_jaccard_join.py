"""The similarity join against all pairs, on texts made up for these tests."""

import random
import re

import pytest

from sway.llm import jaccard_join

SCHEMA = "doc_id long, text string, id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def all_pairs(rows):
    """``(doc_id, size, component)`` of every row."""
    sets, named = [shingles(t) for _, t, _ in rows], [*range(len(rows))]

    def find(i):
        while named[i] != i:
            i = named[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                named[find(i)] = find(j)
    least = {}
    for i, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted([(doc_id, len(sets[i]), least.get(find(i))) for i, (doc_id, *_) in enumerate(rows)], key=repr)


@pytest.fixture(scope="module")
def rows():
    """Families of edited copies at all distances around the threshold, a passage that many share, short and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    passage, texts = " ".join(word() for _ in range(40)), []
    for members, length in ((150, 90), (40, 200), (12, 400), (60, 11)):
        base = [word() for _ in range(length)]
        for _ in range(members):
            copy = base[:]
            for _ in range(rng.randint(0, max(length // 25, 1))):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], [word()], [copy[at], word()]])
            texts.append(" ".join(copy))
    texts += [" ".join([*(word() for _ in range(rng.randint(1, 60))), passage, *(word() for _ in range(20))]) for _ in range(60)]
    texts += [None, None, "", " \n", "one", "ONE", "one two", "two one", "É é İ", "\x1c a b", "a\xa0b c", "x " * 3000, " ".join(word() for _ in range(20_000))]
    out = [(i, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(out)
    return out + [out[0], (out[1][0], "a text of its own under a repeated id", None), (None, texts[0], None), (None, texts[200] + " more", None)]


@pytest.mark.parametrize("limit", [jaccard_join.REGION_WEIGHT, 20_000])
def test_components_equal_those_of_all_pairs(spark, rows, limit):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = jaccard_join.similar_documents(docs, limit=limit).collect()
    assert sorted([tuple(r) for r in got], key=repr) == all_pairs(rows)


def test_no_documents(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
