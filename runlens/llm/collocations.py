"""Collocations: phrases whose words occur together far more often than apart.

Only the longest windows are counted: each word with the words that follow it in its piece of
text, padded at the end of the piece. Every occurrence of a shorter phrase begins exactly one such
window, so a ROLLUP over the window's columns sums the counts of all shorter phrases, of the words
and of the whole language.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.tables import read, stored

BREAK = b"."
BREAKS = ".,;:!?\n\v\f\r"  # no phrase reaches over one of these
FOLDED = bytes.maketrans((ascii_uppercase + BREAKS).encode(), ascii_lowercase.encode() + BREAK * len(BREAKS))
COUNT = "decimal(15,0)"  # a square of such counts, times a million, is still exact
UNKNOWN = "und"
HELD_WORDS = 4_000_000  # that a task counts together


def _windows(docs: DataFrame, longest: int) -> DataFrame:
    """Each word with its followers in the same piece: lang, head, last and n.

    ``head`` holds the first longest - 1 words, fewer at the end of a piece; ``last`` is the one
    after them, if any. Equal windows are summed before they leave their task.
    """
    def numbering() -> dict[bytes, int]:
        numbers = defaultdict(itertools.count().__next__)
        numbers[BREAK]  # is 0, the end of a piece
        return numbers

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, waiting = numbering(), defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(*batch.columns):
                words = (text.as_py() or b"").translate(FOLDED).replace(BREAK, b" " + BREAK + b" ").split()
                words += [BREAK] * longest
                held[lang.as_py()].append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                waiting += len(words)
                if waiting > HELD_WORDS:
                    yield from sums(held, numbers)
                    numbers, held, waiting = numbering(), defaultdict(list), 0
        yield from sums(held, numbers)

    def sums(held: dict[bytes, list[np.ndarray]], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
        words = pa.array([None, *list(numbers)[1:]], pa.string())
        for lang, found in held.items():
            ids = np.concatenate(found)
            columns = [ids]
            for i in range(1, longest):  # nothing follows the end of a piece
                columns.append(np.where(columns[-1] == 0, 0, np.append(ids[i:], np.zeros(i, np.int64))))
            columns = [c[ids != 0] for c in columns]
            key = columns[0]
            for c in columns[1:]:
                key = np.unique(key, return_inverse=True)[1] * len(words) + c
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            *head, last = (words.take(pa.array(c[first])) for c in columns)
            head = pc.binary_join_element_wise(*head, " ", null_handling="skip")
            table = pa.table([pa.repeat(lang, len(n)), head, last, n], ["lang", "head", "last", "n"])
            yield from table.to_batches(max_chunksize=65536)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "lang string, head string, last string, n long")


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """Return lang, words and f for phrases of up to ``longest`` words that occur ``least`` times or more.

    The phrase without words stands for its language: its f counts all words. Only A-Z change
    their case. Null texts have no words; a null lang becomes ``und``.
    """
    window = [f"w{i}" for i in range(longest)]
    # One shuffle by head serves the counts of whole windows and of their heads.
    counted = _windows(docs, longest).repartition("head", "lang").groupBy("head", "lang", "last").agg(F.sum("n").alias("n"))
    common = F.sum("n").over(Window.partitionBy("head", "lang")) >= least
    # What is too rare counts only towards shorter phrases and travels on without its last word.
    shorter = F.nullif(F.substring_index("head", " ", longest - 2), F.lit(""))
    windows = counted.withColumn("common", common).groupBy(
        "lang", F.when(F.col("common"), F.col("head")).otherwise(shorter).alias("head"),
        F.when(F.col("n") >= least, F.col("last")).alias("last")).agg(F.sum("n").alias("n"))
    words = F.split("head", " ")
    sums = windows.select("lang", "n", *(F.get(words, F.lit(i)).alias(w) for i, w in enumerate(window[:-1])),
                          F.col("last").alias(window[-1])).rollup("lang", *window).agg(
        F.sum("n").alias("f"), F.grouping_id().alias("left_out"))

    # A column that is left out is null like the padding; where the last column that counts is padding,
    # the phrase is a shorter one that has its own row.
    def of_length(n: int) -> Column:
        whole = F.col("left_out") == (1 << (longest - n)) - 1
        return whole & F.col(window[n - 1]).isNotNull() if n else whole

    kept = reduce(Column.__or__, map(of_length, range(longest + 1)))
    return sums.where(kept & ((F.col("f") >= least) | (F.col("left_out") == (1 << longest) - 1))).select(
        "lang", F.array_compact(F.array(*window)).alias("words"), "f")


def _exact_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left right)), in whole numbers of up to 38 digits."""
    a, left, right = (c.cast(COUNT) for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000,
                 absorbed: int = 50) -> DataFrame:
    """Return lang, rank, phrase, a, l, r, n and score of each language's ``top`` collocations.

    A phrase of two words or more with a occurrences is scored at its weakest cut, into parts with l
    and r occurrences. Phrases within a longer one that makes up ``absorbed`` percent of their
    occurrences or more are dropped. n counts the words of the language. Repeated rows count each
    time; an empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrases")
    phrases = counts.where(F.size("words") > 1)
    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.slice("words", F.lit(1), k).alias("head"), F.slice("words", k + 1, F.size("words") - k).alias("tail")))
    cut = phrases.select("lang", "words", F.col("f").alias("a"), F.inline(cuts))
    # Parts occur at least as often as the phrase, so each is among the counts.
    cut = cut.join(counts.toDF("lang", "head", "l"), ["lang", "head"]).join(
        counts.toDF("lang", "tail", "r"), ["lang", "tail"])
    weakest = cut.groupBy("lang", "words").agg(
        F.any_value("a").alias("a"), F.min(F.struct(_exact_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("at"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.slice("words", i, n))))
    around = phrases.where(F.size("words") > 2).select("lang", "f", F.explode(inner).alias("words")).groupBy(
        "lang", "words").agg(F.max("f").alias("longer"))
    found = weakest.join(around, ["lang", "words"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * absorbed, F.lit(True)))

    phrase = F.array_join("words", " ")
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), phrase)
    best = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select(
        "lang", "rank", phrase.alias("phrase"), "a", "at.l", "at.r", "n", "at.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language of the documents."""
    return collocations(read(spark, folder, "documents"))
