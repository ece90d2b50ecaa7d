"""Operators on texts against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import decontaminate, language, neighbours, packing, secrets, sharding, simhash, token_counts

SCHEMA = "doc_id long, text string, lang string, row string, removed int"  # with names the operators use inside
PROSE = ("The river runs past the old mill and under the stone bridge before it reaches the wide valley. "
         "Every spring the farmers open the gates to water their fields.")
TEXTS = [
    (1, PROSE), (2, PROSE), (2, PROSE), (3, PROSE.replace("old", "new")), (4, None), (5, ""), (None, "Short."),
    (6, "日本語の文章です。Ça va? <|endoftext|> don't  stop\n\n\tİstanbul"), (7, "one two " * 3000), (8, "42 !!"),
    (9, "A line that stands alone.\nThe river runs past the old mill and under the stone bridge before it "
        "reaches the wide valley today.\nokay"),
    (9, "A line that stands alone.\nokay"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in TEXTS], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in TEXTS]
    assert rows(token_counts.count_tokens(docs, path)) == sorted(map(repr, want))
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packing_is_gapless_and_round_trips(docs, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    packed = packing.pack(docs, folder, capacity=256).toPandas()
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 256
    want = []
    for _, text in TEXTS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = packing.pieces_of(len(ids), 256)
        want += [(k, s, n, zlib.crc32(array("I", ids[s:s + n]).tobytes())) for k, (s, n) in enumerate(cuts)]
    assert sorted(packed[["piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(want)
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 256) + 1
    assert packing.pack(empty, folder).count() == 0


def test_best_fit_prefers_the_fullest_bin():
    where, offset, fill = packing.best_fit([5, 7, 3, 5, 10], 10)
    assert sorted(fill) == [10, 10, 10] and where[1] == where[2] and offset[2] == 7


def test_simhash_groups_equal_brute_force(docs, empty):
    prints = [simhash.fingerprint((t or "").encode(), 3) for _, t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, b in combinations(range(len(TEXTS)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    least = {g: min((i for (i, _), h in zip(TEXTS, group) if h == g and i is not None), default=None) for g in group}
    want = [(i, f"{p:016x}", least[g]) for (i, _), p, g in zip(TEXTS, prints, group)]
    assert rows(simhash.near_duplicates(docs)) == sorted(map(repr, want))
    assert simhash.near_duplicates(empty).count() == 0


def test_position_sets_cover_every_guaranteed_match():
    for bits in (3, 4):
        sets = simhash.position_sets(bits)
        assert all(any(set(s) <= set(kept) for s in sets) for kept in combinations(range(8), 8 - bits))


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    near = spark.createDataFrame([(1 << i,) for i in range(40)], "fp long")
    from runlens.operators.components import connected_components

    found = connected_components(simhash.near_links(near, 3)).collect()
    assert len(found) == 40 and {r.component for r in found} == {1}


def test_decontamination_finds_exact_and_loose_phrases(spark, docs, empty):
    passage = "past the old mill and under the stone bridge before it reaches"
    items = spark.createDataFrame([(1, passage.upper()), (2, "okay"), (3, None), (4, "..."), (5, "never seen")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.n_words): {(m.item_id, m.start, m.end) for m in r.matches}
             for r in decontaminate.find_items(docs, items).collect()}
    assert found[1, 29] == {(1, 3, 15)} and found[3, 29] == set() and found[4, 0] == set()
    ninth = {frozenset(m[0] for m in ms) for (doc_id, _), ms in found.items() if doc_id == 9}
    assert ninth == {frozenset({1, 2}), frozenset({2})}
    loose = decontaminate.find_items(docs, spark.createDataFrame([(1, "river runs the past")], items.schema), slop=1)
    assert loose.where("doc_id = 1 and size(matches) = 1").count() == 1
    assert decontaminate.find_items(empty, items).count() == 0


def test_words_in_reverse_order_are_no_phrase(spark):
    texts = spark.createDataFrame([(1, "the cat sat"), (2, "sat cat")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "cat sat")], "item_id long, text string")
    found = {r.doc_id: [tuple(m) for m in r.matches] for r in decontaminate.find_items(texts, items).collect()}
    assert found == {1: [(1, 1, 3)], 2: []}


def test_larger_test_sets_are_searched_in_blocks(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, PROSE[i:]) for i in range(0, 60, 7)], "item_id long, text string")
    count = F.array_sort(F.transform("matches", lambda m: m["item_id"])).alias("items")
    whole = rows(decontaminate.find_items(docs, items).select("doc_id", "n_words", count))
    monkeypatch.setattr(decontaminate, "TEST_WORDS", 40)
    assert rows(decontaminate.find_items(docs, items).select("doc_id", "n_words", count)) == whole


def test_one_index_serves_different_test_sets(spark, docs):
    index = decontaminate.build_index(docs)
    for text in ("the river runs past the old mill", "one two one", "okay", "the mill river"):
        items = spark.createDataFrame([(1, text)], "item_id long, text string")
        phrase = f" {text} ".encode()
        want = sorted((i is not None, i or 0, phrase in b" %s " % b" ".join(decontaminate.words_of((t or "").encode()))) for i, t in TEXTS)
        found = decontaminate.search_all(index, items).collect()
        assert sorted((r.doc_id is not None, r.doc_id or 0, len(r.matches) > 0) for r in found) == want


def test_language_path_is_the_best_of_all():
    rng = np.random.default_rng(5)
    for _ in range(60):
        score = rng.normal(0, 2, (5, 3))

        def value(path):
            return sum(score[i, at] for i, at in enumerate(path)) - 3 * sum(a != b for a, b in zip(path, path[1:]))

        assert value(language.best_path(score, 3)) == pytest.approx(max(map(value, product(range(3), repeat=5))))


def test_languages_of_mixed_and_empty_texts(spark, docs, empty):
    german = "Der Fluss fließt an der alten Mühle vorbei und unter der steinernen Brücke in das weite Tal hinaus. "
    russian = "Река течет мимо старой мельницы и под каменным мостом. "
    train = spark.createDataFrame([(1, PROSE * 3, "en"), (2, german * 5, "de"), (3, russian * 5, "ru")],
                                  "doc_id long, text string, lang string")
    model = language.learn(train)
    mixed = spark.createDataFrame([(1, PROSE + " " + german), (2, "река и мост"), (3, "12 ?"), (4, None)],
                                  "doc_id long, text string")
    found = {r.doc_id: r for r in language.label(mixed, model).collect()}
    assert [s.lang for s in found[1].spans] == ["en", "de"] and found[1].lang_pred == "en"
    assert found[2].lang_pred == "ru" and found[3].lang_pred == found[4].lang_pred == "und"
    nothing = language.learn(empty)
    assert {r.lang_pred for r in language.label(mixed, nothing).collect()} == {None, "und"}
    assert language.label(empty, model).count() == 0


def test_secrets_and_linked_parts(spark, empty):
    # All credentials here are made up for the test.
    bare = "wJalrXUtnFEMIxK7MDENGxbPxRfiCYzEXAMPLEKE"
    texts = [
        (1, "password=token=abcdefgh secret: token: abcdefgh 😀 api_key = 'x12345'"), (2, f"AKIA{'A' * 16} {bare}"),
        (3, f"{bare} alone"), (4, "user_name=bob at https://example.org/login"), (5, None),
        (6, f"https://example.org/a {'.' * 400} {bare}"), (7, "deadbeef" * 3 + " deadbeef"),
    ]
    found = {r.doc_id: [tuple(s) for s in r.spans]
             for r in secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {
        1: [("assign", 0, 23), ("assign", 50, 67)], 2: [("access", 0, 20), ("key", 21, 61)], 3: [], 4: [], 5: [], 6: [],
        7: [("hex", 0, 24)]}
    assert secrets.find_secrets(empty).count() == 0


def test_shards_fit_and_split_only_where_needed(docs, empty, tmp_path):
    found = sharding.shard(docs, max_bytes=400).toPandas()
    sizes = found.groupby("shard").agg(bytes=("n_bytes", "sum"), said=("shard_bytes", "max"), n=("n_bytes", "size"))
    assert len(found) == len(TEXTS) and (sizes.bytes == sizes.said).all()
    assert ((sizes.bytes <= 400) | (sizes.n == 1)).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.shard(empty).count() == 0
    sharding.write_shards(docs, str(tmp_path / "shards"), max_bytes=400)
    written = docs.sparkSession.read.parquet(str(tmp_path / "shards"))
    assert rows(written.select(*docs.columns)) == rows(docs)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 330)]  # equal vectors, a query among them
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0).toPandas()
    ids, x = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    hits = 0
    for query in (0, 100, 200, 300):
        far = np.sqrt(((x - x[query]) ** 2).sum(1))
        want = [i for i in ids[np.lexsort((ids, far))] if i != query][:10]
        got = found[found.query_id == query].sort_values("rank").vec_id.tolist()
        hits += len(set(want) & set(got))
        if query in (0, 300):
            assert got == want
    assert hits >= 36 and set(found.query_id) == {0, 100, 200, 300}
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_hilbert_curve_visits_neighbours_in_turn():
    cells = np.array(list(product(range(8), repeat=3)))
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_word_pattern_of_documents():
    text = "Don't stop-it ÄÖ 7up\x00日本"
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    assert [w.decode() for w in decontaminate.words_of(text.encode())] == pattern.findall(lower)
