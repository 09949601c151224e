"""Column rules and window operators against plain-Python versions on random inputs."""

import datetime
import json
import math
import random
import re

import numpy as np
import pytest

from sway.functions import scoring
from sway.functions.dates import strict_date
from sway.operators import neighbours
from sway.sources import libsvm
from sway.sources.influence_file import parse_influence_lines


def py_trend(r, b, a):
    b32, a32, buf = float(np.float32(b)), float(np.float32(a)), float(np.float32(0.2))
    level = [abs(x - r) < buf for x in (b32, a32)]
    return int(level[1] if level[0] else min(b32, a32) <= r <= max(b32, a32))


def py_closeness(r, a):
    gap = float(np.float32(abs(float(np.float32(a)) - r)))
    return float(np.float32(np.clip((0.7 - gap) / 0.5, 0, 1)))


def py_score(t, c):
    return float(np.float32(np.float32(0.5) * np.float32(t) + np.float32(0.5) * np.float32(c)))


def test_scoring_rules_match_python(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        n_b, n_a = rng.randint(1, 12), rng.randint(1, 12)
        b = sum(rng.randint(1, 5) for _ in range(n_b)) / n_b
        a = sum(rng.randint(1, 5) for _ in range(n_a)) / n_a
        rows.append((rng.randint(1, 5), b, a))
    df = spark.createDataFrame(rows, "s long, b double, a double")
    t = scoring.trend("s", "b", "a")
    c = scoring.closeness("s", "a")
    got = df.select("s", "b", "a", t.alias("t"), c.alias("c"),
                    scoring.review_score(t, c).alias("x")).collect()
    for r in got:
        assert r.t == py_trend(r.s, r.b, r.a), r
        assert r.c == pytest.approx(py_closeness(r.s, r.a), abs=1e-7), r
        assert r.x == pytest.approx(py_score(r.t, r.c), abs=1e-7), r


def py_neighbour_means(reviews, k=10):
    """Per review id: (earlier mean, earlier count, later mean, later count)."""
    out = {}
    by_business = {}
    for rid, bid, stars, day in reviews:
        by_business.setdefault(bid, []).append((day, rid, stars))
    for items in by_business.values():
        items.sort()
        for day, rid, _ in items:
            earlier = [s for d, _, s in items if d < day][-k:]
            later = [s for d, _, s in items if d > day][:k]
            out[rid] = (sum(earlier) / len(earlier) if earlier else None, len(earlier),
                        sum(later) / len(later) if later else None, len(later))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_neighbour_means_match_python(spark, seed):
    # made-up reviews: few businesses and days, so ties on the same day are common
    rng = random.Random(seed)
    start = datetime.date(2015, 1, 1)
    reviews = [(f"r{i:04d}", f"b{rng.randint(0, 3)}", rng.randint(1, 5),
                start + datetime.timedelta(days=rng.randint(0, 40))) for i in range(400)]
    df = spark.createDataFrame(reviews, "review_id string, business_id string, stars long, date date")
    expected = py_neighbour_means(reviews)
    for bound in (10**9, 3):
        got = neighbours.neighbour_review_means(df, rows_per_task=bound).collect()
        assert len(got) == len(expected)
        for r in got:
            e = expected[r.review_id]
            assert (r.earlier_count, r.later_count) == (e[1], e[3])
            for value, want in ((r.earlier_mean, e[0]), (r.later_mean, e[2])):
                assert (value is None and want is None) or value == pytest.approx(want, abs=1e-12)


def test_hit_rate_with_k_of_one(spark):
    # made-up reviews of one business on three days; with k = 1 only adjacent days count
    rows = [("a", "u", "b", 3, datetime.date(2015, 1, 1)), ("b", "u", "b", 4, datetime.date(2015, 1, 2)),
            ("c", "u", "b", 5, datetime.date(2015, 1, 3))]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars long, date date")
    got = {r.review_id: (r.earlier_mean, r.later_mean)
           for r in neighbours.neighbour_review_means(df, k=1).collect()}
    assert got == {"a": (None, 4.0), "b": (3.0, 5.0), "c": (4.0, None)}


def test_strict_date_matches_python_calendar(spark):
    # made-up date strings: mostly well-formed shapes with impossible days and months mixed in
    rng = random.Random(11)
    texts = []
    for _ in range(3000):
        y, m, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
        shape = rng.random()
        if shape < 0.8:
            texts.append(f"{y:04d}-{m:02d}-{d:02d}")
        elif shape < 0.9:
            texts.append(f"{y}-{m}-{d}")
        else:
            texts.append(f"{y:04d}/{m:02d}/{d:02d}")
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", strict_date("t").alias("d")).collect()

    def python_date(t):
        parts = t.split("-")
        if len(parts) != 3 or [len(p) for p in parts] != [4, 2, 2] or not all(p.isdigit() for p in parts):
            return None
        try:
            return datetime.date(int(parts[0]), int(parts[1]), int(parts[2]))
        except ValueError:
            return None

    for r in got:
        assert r.d == python_date(r.t), r


def python_influence(line):
    """(user_id, id_field, influence) of a valid hand-off line, else None."""
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for field in ("eliteID", "normalId"):
        uid = obj.get(field)
        if isinstance(uid, str) and uid != "":
            break
    else:
        return None
    raw = obj.get("influence")
    if isinstance(raw, bool) or raw is None:
        return None
    if isinstance(raw, (int, float)):
        value = float(raw)
    elif isinstance(raw, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", raw):
        value = float(raw)
    else:
        return None
    return (uid, field, value) if math.isfinite(value) else None


def test_influence_parser_matches_python_json(spark):
    # made-up hand-off lines in every shape the files contain, plus truncations
    rng = random.Random(5)
    lines = []
    for i in range(1500):
        field = rng.choice(["eliteID", "normalId"])
        uid = rng.choice([f"u{i:05d}", "", f"u{i % 40:05d}"])
        value = rng.choice([f'"{rng.random():.6f}"', f"{rng.random():.6f}", '"NaN"', '""', '"1.5"',
                            "null", '"abc"', "true", f'"{rng.randint(0, 3)}"'])
        line = '{"%s":"%s","influence":%s}' % (field, uid, value)
        shape = rng.random()
        if shape < 0.1:
            line = line[: rng.randint(1, len(line) - 1)]
        elif shape < 0.13:
            line = "Average = 0.17"
        elif shape < 0.16:
            line = '{"influence":"0.4"}'
        lines.append((line,))
    got = parse_influence_lines(spark.createDataFrame(lines, "value string")).collect()
    assert len(got) == len(lines)
    for r in got:
        want = python_influence(r.value)
        have = None if r.reason is not None else (r.user_id, r.id_field, r.influence)
        assert have == want, (r.value, have, want)


NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_training_line(line, width=19):
    """(label, dense features) of a valid LIBSVM line, else None."""
    text = line.rstrip()
    if text == "":
        return None
    tokens = text.split(" ")
    if not NUMBER.fullmatch(tokens[0]):
        return None
    features = [0.0] * width
    last = 0
    for token in tokens[1:]:
        index, sep, value = token.partition(":")
        if not sep or not index.isdigit() or not NUMBER.fullmatch(value):
            return None
        if not last < int(index) <= width:
            return None
        last = int(index)
        features[last - 1] = float(value)
    return float(tokens[0]), features


def test_training_parser_matches_python(spark):
    # made-up LIBSVM lines: omitted features, bad indices and values, blanks, trailing spaces
    rng = random.Random(9)
    lines = []
    for _ in range(1500):
        indices = sorted(rng.sample(range(1, 22), rng.randint(0, 8)))
        if rng.random() < 0.1 and indices:
            indices.append(indices[0])
        pairs = [f"{i}:{rng.choice([str(rng.randint(0, 9)), f'{rng.random():.3f}', 'x', '1e2'])}"
                 for i in indices]
        label = rng.choice([f"{rng.random():.4f}", "nan", "1", "-0.5"])
        line = " ".join([label] + pairs)
        shape = rng.random()
        if shape < 0.05:
            line = ""
        elif shape < 0.1:
            line = line + "  "
        elif shape < 0.13:
            line = line.replace(" ", "  ", 1)
        lines.append((line,))
    got = libsvm.parse_training_lines(spark.createDataFrame(lines, "value string")).collect()
    for r in got:
        want = python_training_line(r.value)
        have = None if r.reason is not None else (r.label, list(r.features))
        assert have == want, (r.value, have, want)
