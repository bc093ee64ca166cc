"""Language identification by cross-parsing entropy.

A suffix automaton of each language's sample text reads a document as a chain
of phrases, each the longest match anywhere in the sample (Ziv and Merhav).
The language whose sample explains the text in the fewest phrases wins.  The
automata are transition tables, and many stretches of text step through them
together.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.storage import release_memory
from postpulse.llm.words import slices

UNKNOWN = "und"
LETTERS = 60
# Symbols: past the end, no letter, a letter outside the alphabet, then letters.
PAST_END, NO_LETTER, RARE_LETTER = 0, 1, 2
STRETCH = 512
PHRASE_END = 1 << 30


class LanguageModel(NamedTuple):
    """``symbols`` by code point; one transition table and text length per language."""

    languages: list[str]
    symbols: np.ndarray
    width: int
    tables: list[np.ndarray]
    lengths: list[int]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return moves


def phrase_table(moves: list[dict[int, int]], width: int) -> np.ndarray:
    """Next state (times ``width``) by state and symbol; where no move goes on,
    a phrase ends and the next one begins with the symbol."""
    table = np.zeros((len(moves), width), np.int32)
    for symbol, state in moves[0].items():
        table[:, symbol] = state * width
    table |= PHRASE_END
    table[0, PAST_END] = 0
    for state, out in enumerate(moves):
        for symbol, target in out.items():
            table[state, symbol] = target * width
    return table.ravel()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)


def learn_languages(labelled: DataFrame, sample_texts: int = 48, sample_chars: int = 25_000) -> LanguageModel:
    """Learn from a bounded sample of rows with ``doc_id``, ``text`` and ``lang``.

    Per language it takes ``sample_texts`` texts, chosen by a hash of the id
    (more only where several share one), and ``sample_chars`` characters of
    them.  Rows without a language or an id teach nothing.
    """
    known = labelled.where("lang is not null and doc_id is not null").withColumn("place", F.xxhash64("doc_id"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = [r.place for r in known.select("lang", "place").withColumn("n", rank).where(F.col("n") <= sample_texts).collect()]
    texts: dict[str, str] = {}
    for row in known.where(F.col("place").isin(chosen)).select("lang", "place", "text").orderBy("lang", "place", "text").toLocalIterator():
        share = (row.text or "")[: max(1000, 2 * sample_chars // sample_texts)]
        texts[row.lang] = (texts.get(row.lang, "") + "\n" + share)[:sample_chars]
    letters = Counter(c for t in texts.values() for c in t.lower() if c.isalpha())
    symbols = np.full(0x110000, NO_LETTER, np.uint8)
    symbols[[i for i in range(0x110000) if chr(i).isalpha()]] = RARE_LETTER
    for i, (letter, _) in enumerate(sorted(letters.most_common(LETTERS)), RARE_LETTER + 1):
        symbols[ord(letter)] = i
    languages = sorted(texts)
    width = RARE_LETTER + 1 + LETTERS
    samples = [symbols[code_points(texts[x])].tobytes() for x in languages]
    return LanguageModel(
        languages, symbols, width, [phrase_table(suffix_automaton(s), width) for s in samples], [len(s) for s in samples]
    )


def phrase_counts(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text in each language, and each text's letters.

    A text is read in stretches of ``STRETCH`` characters, side by side.
    """
    points = [code_points(t) for t in texts]
    sizes = np.array([len(p) for p in points])
    rows = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(texts)), rows)
    grid = np.zeros(int(rows.sum()) * STRETCH, np.uint8)
    if not len(grid):
        return np.zeros((len(texts), len(model.tables))), np.zeros(len(texts))
    begin = (np.cumsum(rows) - rows) * STRETCH
    flat = model.symbols[np.concatenate(points)]
    grid[np.arange(len(flat)) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)] = flat
    grid = grid.reshape(-1, STRETCH)
    letters = np.bincount(owner, (grid >= RARE_LETTER).sum(1), len(texts))
    steps = np.ascontiguousarray(grid.T)
    counts = np.empty((len(texts), len(model.tables)))
    for k, table in enumerate(model.tables):
        state = np.zeros(len(grid), np.int32)
        phrases = np.zeros(len(grid), np.int32)
        for symbol in steps:
            state = table[state + symbol]
            phrases += state >> 30
            state &= PHRASE_END - 1
        phrases += state > 0
        counts[:, k] = np.bincount(owner, phrases, len(texts))
    return counts, letters


def language_of(model: LanguageModel, text: Column | str, spark) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    The score is how many fewer phrases the winner needs than the next best
    language, as a share of the latter's.  A null text, one without letters,
    or a model that has learnt no language gives ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        names, scores = [], []
        for part in slices(pa.record_batch({"text": texts}), size=1 << 21):
            counts, letters = phrase_counts(known, [t or "" for t in part.column("text").to_pylist()])
            cost = counts * np.log2(np.maximum(known.lengths, 2))
            order = np.sort(cost, axis=1)
            for i, n in enumerate(letters):
                found = n > 0 and len(known.languages) > 0
                names.append(known.languages[int(cost[i].argmin())] if found else UNKNOWN)
                scores.append(1 - order[i, 0] / order[i, 1] if found and order.shape[1] > 1 else float(found))
        release_memory()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)
