"""Small tables, repeated keys and typographic characters; all rows are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runlens.llm import neighbours, sharding, token_counts


@pytest.mark.parametrize("n", [1, 4, 12, 50])
def test_small_tables_are_searched_whole(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 6))
    table = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    far = np.sqrt(((x - x[0]) ** 2).sum(1))
    assert [r.vec_id for r in found] == [int(i) for i in np.lexsort((np.arange(n), far)) if i][:10]


def test_documents_keep_their_shards(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(400)] + [(7, "y" * 40)] * 60 + [(None, "z" * 40)] * 60,
                                 "doc_id long, text string")

    def shards(df):
        return {(r.doc_id, r.shard) for r in sharding.shard(df, max_bytes=1000).where(
            "doc_id is not null and doc_id <> 7").collect()}

    first = shards(docs.repartition(2))
    assert len(first) == 399 and shards(docs.repartition(7, "text")) == first
    found = sharding.shard(docs, max_bytes=1000)
    assert found.count() == 520 and found.where("shard_bytes > 1000").count() == 0  # 2,400 bytes share a key
    parts = found.where("doc_id = 7").select("shard").distinct().collect()
    assert len(parts) > 1 and len({p.shard[:sharding.KEY_BITS] for p in parts}) == 1


def test_typographic_characters_leave_other_words_to_the_shortcut(spark):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.isfile(path):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(5)
    pieces = ["word", "Don't", "don’t", "“quoted”", " ", " ", "\n", "\t", "…", "—", " ", "́", "İ", "ΣΑΣ", "日本語", "42", "<|endoftext|>", "é", "'s"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(500)]
    counts = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    library = Tokenizer.from_file(path)
    assert {r.doc_id: r.n_tokens for r in counts.collect()} == {
        i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
