"""Mine phrases whose words occur together more often than apart.

Every word is counted once, as the first of the longest window that starts
there: the word and those after it stand in leading columns, padded where the
piece of text ends.  ROLLUP sums these counts over ever shorter prefixes, which
gives the counts of all shorter phrases without listing them one by one.

A phrase is at most as frequent as the words and pairs of words in it.  So
windows also end before a word or pair that is too rare for any phrase sought;
this shortens most of them and changes no count that is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.keyset import key_filter, may_hold
from postpulse.llm.storage import saved
from postpulse.llm.words import BASE, mix, slices, text_bytes, words

BLANKS = b" \t"
PIECE_ENDS = b".,;:!?" + bytes(range(0x0A, 0x0E))
NO_LANGUAGE = "und"
PART = 1 << 21


class Run(NamedTuple):
    """Words of many texts as keys that differ by language, with their places.

    ``goes_on`` marks words that the next one follows within a piece.
    """

    keys: np.ndarray
    row: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray
    goes_on: np.ndarray


def read_words(part: pa.RecordBatch) -> Run:
    texts = pc.ascii_lower(part.column("text"))
    data, _ = text_bytes(texts)
    found = words(texts, BLANKS + PIECE_ENDS)
    row = found.owner()
    keys = mix(found.hashes ^ part.column("lang_key").to_numpy().view(np.uint64)[row])
    goes_on = np.zeros(len(row), bool)
    if len(row):
        ends = np.zeros(256, bool)
        ends[list(PIECE_ENDS)] = True
        before = np.concatenate([[0], np.cumsum(ends[data])])
        goes_on[:-1] = (row[1:] == row[:-1]) & (before[found.begin[1:]] == before[found.end[:-1]])
    return Run(keys, row, found.begin, found.end, data, goes_on)


def pair_keys(run: Run) -> np.ndarray:
    """A key for each word and the one after it; the last one means nothing."""
    return mix(run.keys * np.uint64(BASE) + np.roll(run.keys, -1))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``key``, ``word`` and how often it occurs, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=PART):
                run = read_words(part)
                keys, at, n = np.unique(run.keys, return_index=True, return_counts=True)
                text = run.data.tobytes()
                found = [text[a:b] for a, b in zip(run.begin[at].tolist(), run.end[at].tolist(), strict=True)]
                yield pa.record_batch(
                    {
                        "lang": part.column("lang").take(pa.array(run.row[at])),
                        "key": keys.view(np.int64),
                        "word": pa.array(found, pa.binary()).cast(pa.string()),
                        "n": n,
                    }
                )

    return docs.mapInArrow(count, "lang string, key long, word string, n long").groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def frequent_pairs(docs: DataFrame, frequent_words, least: int) -> DataFrame:
    """Keys (``pair``) of pairs of frequent words that occur ``least`` times side by side."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=PART):
                run = read_words(part)
                known = may_hold(frequent_words.value, run.keys)
                pairs, n = np.unique(pair_keys(run)[run.goes_on & known & np.roll(known, -1)], return_counts=True)
                yield pa.record_batch({"pair": pairs.view(np.int64), "n": n})

    pairs = docs.mapInArrow(count, "pair long, n long")
    return pairs.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("pair")


def longest_windows(docs: DataFrame, frequent_words, pairs, longest: int) -> DataFrame:
    """How often (``n``) each window occurs: a word in ``w1`` and those after it in
    the next columns, zero where the window has ended."""
    columns = [f"w{k + 1}" for k in range(longest)]

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=PART):
                run = read_words(part)
                start = may_hold(frequent_words.value, run.keys)
                goes_on = run.goes_on & start & np.roll(start, -1) & may_hold(pairs.value, pair_keys(run))
                window = [np.where(start, run.keys, 0)]
                inside = start
                for k in range(1, longest):
                    inside = inside & np.roll(goes_on, 1 - k)
                    window.append(np.where(inside, np.roll(run.keys, -k), np.uint64(0)))
                whole = np.zeros(len(run.keys), np.uint64)
                for column in window:
                    whole = mix(whole * np.uint64(BASE) + column)
                _, at, n = np.unique(whole, return_index=True, return_counts=True)
                yield pa.record_batch(
                    {**{c: w[at].view(np.int64) for c, w in zip(columns, window, strict=True)}, "n": n}
                )

    kinds = ", ".join(f"{c} long" for c in columns)
    return docs.mapInArrow(lead, f"{kinds}, n long").where("w1 != 0")


def phrase_counts(windows: DataFrame, longest: int, least: int) -> DataFrame:
    """``phrase`` (an array of word keys) and its count ``a``, ``least`` or more."""
    columns = [f"w{k + 1}" for k in range(longest)]
    summed = windows.rollup(*columns).agg(F.sum("n").alias("a")).where((F.col("a") >= least) & F.col("w1").isNotNull())
    # ROLLUP leaves null what it has summed over; a zero is the padding of a shorter phrase.
    phrase = F.filter(F.array(*columns), lambda w: w.isNotNull())
    return summed.select(phrase.alias("phrase"), "a").where(~F.array_contains("phrase", F.lit(0).cast("long")))


def exact(count: Column | str) -> Column:
    """A count in a type whose products don't overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with ``score``, and ``l`` and ``r``, the counts of
    their two parts at the cut where these are least bound to each other."""
    cut = phrases.where(F.size("phrase") > 1).select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cut = cut.withColumns(
        {"left": F.slice("phrase", F.lit(1), F.col("k")), "right": F.slice("phrase", F.col("k") + 1, F.size("phrase"))}
    )
    cut = cut.join(phrases.select(F.col("phrase").alias("left"), F.col("a").alias("l")), "left")
    cut = cut.join(phrases.select(F.col("phrase").alias("right"), F.col("a").alias("r")), "right")
    whole = cut.withColumns({"up": exact("a") * 2_000_000, "down": exact("l") + exact("r")})
    least = F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r")).alias("least")
    return whole.groupBy("phrase", "a").agg(least).select("phrase", "a", "least.l", "least.r", "least.score")


def without_covered(candidates: DataFrame, covered_percent: int) -> DataFrame:
    """Leave out phrases that mostly occur within one longer candidate."""
    size = F.size("phrase")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("phrase", i, n)),
        )
    )
    longer = candidates.where(size > 2).select(F.explode(inner).alias("phrase"), F.col("a").alias("around"))
    longer = longer.groupBy("phrase").agg(F.max("around").alias("around"))
    mostly = exact("around") * 100 >= exact("a") * covered_percent
    return candidates.join(longer, "phrase", "left").where(~F.coalesce(mostly, F.lit(False))).drop("around")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    Takes ``text`` and ``lang`` (null: ``und``) and returns ``lang``, ``rank``,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts, the
    language's words ``n`` and ``score``, a million if the parts never occur
    apart.  A phrase has 2 to ``longest`` words of one piece of text, without
    marks that end a clause, and occurs at least ``least`` times.  Of all cuts
    in two the lowest score counts.  A phrase goes if a longer one around it has
    ``covered_percent`` of its occurrences.  Ties are ranked by count, then by
    text.  Letter case of A-Z is ignored, null and empty texts have no words,
    repeated rows count each time, and other columns are not read.  Words are
    told apart by 64-bit hashes.
    """
    lang = F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text").where("text is not null")
    counts = saved(word_counts(docs), "word-counts")
    frequent = counts.where(F.col("n") >= least)
    known = key_filter(frequent, "key")
    pairs = saved(frequent_pairs(docs, known, least), "frequent-pairs")
    windows = longest_windows(docs, known, key_filter(pairs, "pair"), longest)
    phrases = saved(phrase_counts(windows, longest, least), "phrase-counts")
    candidates = saved(scored(phrases), "scored-phrases")
    chosen = without_covered(candidates, covered_percent)

    spelt = chosen.select("*", F.posexplode("phrase").alias("place", "key")).join(frequent.select("key", "lang", "word"), "key")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"])
    named = spelt.groupBy("phrase", "a", "l", "r", "score", "lang").agg(F.array_join(in_order, " ").alias("words"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "words")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("words").alias("phrase"), "a", "l", "r", "n", "score"
    )
