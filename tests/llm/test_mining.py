"""Collocations, hard negatives and MinHash groups against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from runlens.llm import collocations, hard_negatives, minhash

DOCS = "doc_id long, text string, lang string, row string, band int, words string, f long"  # names used inside
PHRASES = ["New York is big. new york, NEW YORK! New\tYork city hall; new york  city hall",
           "Élan vital and élan vital\nof the of the of", None, "", " .. ", "city hall of new york city hall " * 40]


def plain_collocations(rows, longest, least, top, absorbed):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in phrases.items() for i, j in combinations(range(len(p) + 1), 2)
                 if j - i < len(p) and 100 * a >= absorbed * f[p[i:j]]}
        found = []
        for p, a in phrases.items():
            if p not in inner:
                score, _, left, right = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, n, -score


@pytest.mark.parametrize("longest,least,top,absorbed", [(3, 2, 4, 50), (4, 1, 100, 90), (2, 3, 100, 50)])
def test_collocations_equal_brute_force(spark, longest, least, top, absorbed):
    rows = [(t, lang) for t in PHRASES for lang in ("en", None, "en")]
    docs = spark.createDataFrame([(1, t, lang, "x", 1, "y", 2) for t, lang in rows], DOCS)
    found = collocations.collocations(docs, longest, least, top, absorbed)
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(rows, longest, least, top, absorbed))


def test_collocation_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 987_654_321_012, 987_654_321_013, 999_999_999_999
    score = collocations._exact_score(*(F.lit(n) for n in (a, left, right)))
    assert spark.range(1).select(score).first()[0] == 10 ** 6 * a * a // (left * right)


def plain_negatives(rows, every, positives, negatives, low, high):
    kept = {}
    for i, v, label in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = min(kept.get(i, (str(label), v)), (str(label), v))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in kept.items()}
    for anchor, (label, v) in whole.items():
        if anchor % every:
            continue
        order = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items()
                       if i != anchor and len(w) == len(v))
        for p, i, _ in [o for o in order if o[2] == label][:positives]:
            near = [(j, s) for s, j, other in order if other != label and low * -p <= 100 * -s <= high * -p]
            for rank, (j, s) in enumerate(near[:negatives], 1):
                yield anchor, i, rank, j, -p, -s


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)  # several blocks, and anchors of several blocks
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rows = [(i, [math.sin(i * k) for k in range(1, 5)], i % 3) for i in range(150)]
    rows += [(200 + i, [1.0, 0.5, 0.25, 0.0], i % 2) for i in range(60)]  # one very common vector
    rows += [(5, None, 1), (6, [1.0, None, 0.0, 0.0], 1), (301, [float("nan")] * 4, 1), (302, [float("inf")] * 4, 0),
             (None, [1.0] * 4, 1), (303, [1.0] * 4, None), (304, [1.0] * 3, 1), (305, [1.0] * 3, 0), (306, [], 0),
             (308, [1e20, 0.0, 0.0, 0.0], 1), (310, [0.0] * 4, 0), rows[10], (20, [0.9, 0.1, 0.0, 0.0], 2)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, part int")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    got = {r for r in map(tuple, found.collect()) if max(map(abs, r[4:])) < 2 ** 63 - 1}
    want = {r for r in plain_negatives(rows, 10, 5, 3, 50, 95) if max(map(abs, r[4:])) < 2 ** 63 - 1}
    assert got == want and len(want) > 100
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def phrases(text):
    words = (text or "").encode().lower().split()
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def similarity(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_near_duplicates_equal_brute_force(spark):
    long = [f"w{i * i % 977}" for i in range(300)]
    texts = [" ".join(long[:k] + [f"new{k}"] + long[k + 1:]) for k in range(0, 300, 7)]  # all variants of one text
    texts += [" ".join(long[:150]), " ".join(long).upper(), " ".join(long), None, "", " \n", "one two", "one two", "two one",
              " ".join(f"z{i}" for i in range(30000))]
    docs = spark.createDataFrame([(100 + i, t, "en", "x", 1, "y", 2) for i, t in enumerate(texts)] + [
        (None, "alone here", "en", "x", 1, "y", 2)], DOCS).repartition(3).cache()
    found = {r.doc_id: r for r in minhash.near_duplicates(docs).collect()}
    root = list(range(len(texts)))
    sets = list(map(phrases, texts))
    for i, j in combinations(range(len(texts)), 2):
        if similarity(sets[i], sets[j]) >= 0.8:
            root = [root[i] if r == root[j] else r for r in root]
    for i, r in enumerate(root):
        assert found[100 + i].component_id == 100 + root.index(r)
    assert found[None].component_id is None
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_estimate_the_similarity(spark):
    a = [f"w{i}" for i in range(2000)]
    one, two = " ".join(a), " ".join(a[500:] + [f"v{i}" for i in range(500)])
    prints = [minhash.fingerprint(minhash.shingles(t.encode())) for t in (one, two)]
    row = spark.createDataFrame([tuple(map(bytearray, prints))], "a binary, b binary")
    estimate = row.select(minhash.likeness(F.col("a"), F.col("b"))).first()[0]
    assert abs(estimate - similarity(phrases(one), phrases(two))) < 0.15
