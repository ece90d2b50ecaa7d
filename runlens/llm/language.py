"""Language labels for mixed-language text.

Every word gets a score per language from its character trigrams; the script it is written in
narrows the candidates first. A Viterbi path with a penalty for switching then labels spans, so
that a quotation in another language stands out while a single odd word does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tables import map_texts, read

FEATURES = 1 << 18
_MIX = np.array([961748927, 49979687, 15485863, 32 - 18], np.uint32)  # odd factors and a shift that hash trigrams
DOCS_PER_LANGUAGE = 3000  # labelled documents that the model learns from, about
SWITCH = 12.0  # log-probability that a change of language costs

#: First code points of runs of scripts; letters up to the next entry are of that script.
SCRIPTS = {
    0x0041: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "indic", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "other",
    0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul",
    0xD7B0: "other", 0xF900: "han", 0xFB00: "other", 0x20000: "han",
}
_FIRST = np.array(list(SCRIPTS))
_NAMES = sorted(set(SCRIPTS.values()))
_SCRIPT = np.array([_NAMES.index(s) for s in SCRIPTS.values()])
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """By code point, whether it is a letter; made once per worker."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's start, length and script, and the trigram feature at every character."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    letter = _is_letter().take(points)
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    lower = np.frombuffer(f" {text} ".lower().encode("utf-32-le"), "<u4")
    lower = np.where(letter, lower if len(lower) == len(points) else points, np.uint32(32))
    code = lower[:-2] * _MIX[0] + lower[1:-1] * _MIX[1] + lower[2:] * _MIX[2] >> _MIX[3]
    script = _SCRIPT[np.maximum(np.searchsorted(_FIRST, points[starts], side="right") - 1, 0)]
    return starts - 1, ends - starts, script, code


@dataclass
class Model:
    """Log-probabilities of trigram features by language, and the scripts each language uses."""

    languages: list[str]
    scores: np.ndarray  # feature, language
    uses: np.ndarray  # script, language

    def spans(self, text: str) -> tuple[list[tuple[str, int, int]], np.ndarray, np.ndarray]:
        """Spans (language, start, end) of code points, and the letters and score of each language."""
        starts, lengths, script, code = _words(text)
        n = len(self.languages)
        if not len(starts):
            return [], np.zeros(n), np.zeros(n)
        score = np.add.reduceat(self.scores.take(code, 0), np.stack([starts, starts + lengths], 1).ravel()[:-1])[::2]
        known = self.uses[script]
        score = np.where(known | ~known.any(1, keepdims=True), score, -1e6)  # other scripts are no candidates
        path = best_path(score, SWITCH)
        letters = np.bincount(path, lengths, n)
        cuts = np.flatnonzero(np.diff(path)) + 1
        first, last = np.append(0, cuts), np.append(cuts, len(path)) - 1
        spans = [(self.languages[path[a]], int(starts[a]), int(starts[b] + lengths[b])) for a, b in zip(first, last)]
        return spans, letters, score.sum(0)


def best_path(score: np.ndarray, switch: float) -> np.ndarray:
    """The language of each word that maximises the words' scores less ``switch`` per change."""
    best = int(score.sum(0).argmax())
    gain = np.vstack([np.zeros(score.shape[1]), np.cumsum(score - score[:, [best]], axis=0)])
    if (gain - np.minimum.accumulate(gain)).max() <= switch / 2:  # no stretch is worth a change
        return np.full(len(score), best)
    total, before = [0.0] * score.shape[1], []
    for word in score.tolist():
        before.append(total)
        changed = max(total) - switch
        total = [(t if t > changed else changed) + s for t, s in zip(total, word)]
    at, path = total.index(max(total)), []
    for total in reversed(before):
        path.append(at)
        top = max(total)
        if total[at] < top - switch:
            at = total.index(top)
    return np.array(path[::-1])


def learn(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Model:
    """Fit the model on doc_id, text and lang of labelled documents.

    About ``docs_per_language`` documents of each language are read, chosen by a hash of their
    doc_id; rarer languages are read whole. Only counts of features reach the driver.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r.lang: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Model([], np.zeros((FEATURES, 0)), np.zeros((len(_NAMES), 0), bool))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def rows(texts) -> Iterator[tuple]:
        seen: dict[bytes, np.ndarray] = {}
        for lang, raw in texts:
            _, _, script, code = _words(raw.decode())
            counts = seen.setdefault(lang, np.zeros(FEATURES + len(_NAMES), np.int64))
            np.add.at(counts, code, 1)
            np.add.at(counts, FEATURES + script, 1)
        for lang, counts in seen.items():
            for feature in np.flatnonzero(counts).tolist():
                yield lang.decode(), feature, int(counts[feature])

    counts = map_texts(chosen, rows, "lang string, feature int, n long", ("lang", "text")).groupBy(
        "lang", "feature").agg(F.sum("n").alias("n")).toArrow()  # at most FEATURES rows per language
    languages = sorted(sizes)
    table = np.zeros((FEATURES + len(_NAMES), len(languages)))
    column = np.array([languages.index(x) for x in counts["lang"].to_pylist()], int)
    table[counts["feature"].to_numpy(), column] = counts["n"].to_numpy()
    features, scripts = table[:FEATURES] + 0.5, table[FEATURES:]
    uses = scripts > 0.01 * np.maximum(scripts.sum(0), 1)  # a few quoted words do not make a script a language's own
    return Model(languages, np.log(features / features.sum(0)).astype(np.float32), uses)


def label(docs: DataFrame, model: Model) -> DataFrame:
    """Return doc_id, lang_pred, score and spans (lang, start, end) of each row's whole text.

    ``lang_pred`` is the language with most letters, ``und`` for null texts and texts without a
    letter; ``score`` is its share of the letters times its probability against the others.
    A model without languages gives null to texts with a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES rows

    def rows(texts) -> Iterator[tuple]:
        m = shared.value
        for doc_id, raw in texts:
            text = (raw or b"").decode()
            if not m.languages and any(map(str.isalpha, text)):
                yield doc_id, None, 0.0, []
                continue
            spans, letters, score = m.spans(text)
            if not spans:
                yield doc_id, "und", 0.0, []
                continue
            best = int(letters.argmax())
            odds = float(1 / np.exp(np.clip(score - score[best], -50, 50)).sum())
            confidence = odds if len(spans) == 1 else 1.0
            yield (doc_id, m.languages[best], float(letters[best] / letters.sum()) * confidence,
                   [dict(zip(("lang", "start", "end"), s)) for s in spans])

    return map_texts(docs, rows, "doc_id long, lang_pred string, score double, "
                                 "spans array<struct<lang: string, start: int, end: int>>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter, chosen by doc_id, is never learned from."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn(docs.where(~held_out & F.col("doc_id").isNotNull()).select("doc_id", "text", "lang"))
    return label(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
