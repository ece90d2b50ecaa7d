"""Token counts without encoding every text.

Most words of a text are single tokens of the vocabulary. Which vocabulary strings encode
alone as exactly one token is proved once, before the job; matching pre-tokens then count as
one without any merging, and only the remaining pre-tokens are merged.
"""

from __future__ import annotations

import json
import os
import re

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runlens.llm.bpe import WORDS, Chunks, is_plain
from runlens.llm.tables import map_texts, read

CONTEXT = 2048
_SPACES = re.compile(r"[ \t\r\n]+")


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that the tokenizer encodes, standing alone, as exactly one token."""
    strings = {tokenizer.decode([i]).strip().removesuffix("</w>") for i in tokenizer.get_vocab().values()}
    plain = [s for s in sorted(strings) if is_plain(s) and WORDS.fullmatch(s) and s == s.lower()]
    return [s for s, e in zip(plain, tokenizer.encode_batch(plain, add_special_tokens=False)) if len(e.ids) == 1]


def merger(definition: str) -> tiktoken.Encoding:
    """The vocabulary's merges for words that end in a zero byte, which stands for the word end.

    The library spends most of its time on offsets and spellings; for counts the merges suffice.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def spelled(token: str) -> bytes:
        word = token.removesuffix("</w>")
        return bytes(byte[c] for c in word) + b"\0" * (word != token)

    merges = json.loads(definition)["model"]["merges"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
    tokens = [bytes([b]) for b in range(256)] + [bytes([b, 0]) for b in range(256)]
    tokens = dict.fromkeys([*tokens, *(spelled(a) + spelled(b) for a, b in pairs)])
    return tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", special_tokens={},
                             mergeable_ranks={token: rank for rank, token in enumerate(tokens)})


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens of each row's whole text.

    The counts equal the tokenizer's own, without added tokens, truncation or padding. Null
    texts count as empty; rows that share a doc_id each keep their own row. Other columns are
    not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, whole_tokens(Tokenizer.from_str(definition))))  # bounded by the vocabulary

    def rows(texts):
        tokenizer = Tokenizer.from_str(shared.value[0])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        whole = frozenset(shared.value[1])

        merges = merger(shared.value[0])

        def cut(chunk: str) -> int:
            words = WORDS.findall(chunk)
            rest = [w for w in words if w not in whole]
            return len(words) - len(rest) + sum(len(merges.encode_ordinary(w + "\0")) for w in rest)

        def encoded(text: str) -> int:
            return len(tokenizer.encode(text, add_special_tokens=False).ids)

        cost = Chunks(cut)
        for doc_id, raw in texts:
            text = (raw or b"").decode()
            if is_plain(text):
                n = sum(map(cost.__getitem__, text.lower().split()))
            elif "<|" in text:  # special tokens are found before words are
                n = encoded(text)
            else:
                n = sum(cost[chunk.lower()] if is_plain(chunk) else encoded(chunk) for chunk in _SPACES.split(text))
            yield doc_id, len(raw or b""), n

    return map_texts(docs, rows, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2,048 tokens."""
    counts = count_tokens(read(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
