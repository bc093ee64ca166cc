"""Pack token streams into sequences of equal length: concatenate and cut.

All documents form one long stream of tokens, cut every ``length`` tokens, so
only the last sequence can have padding.  A first pass tokenises and counts
the tokens before each document within its partition; prefix sums over the
partition totals then give each document's place in the whole stream, and a
second pass cuts it at the window boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.storage import saved, tidy
from postpulse.llm.word_cache import WordCache, blank_separated, evenly_spaced
from postpulse.llm.words import slices

CLAUSE_ENDS = ".,;:!?"


class WordTokens:
    """Token ids, as bytes, of texts and of their words.

    A byte-level tokenizer splits before a blank or line end that a word
    follows, and between a word and the marks after it.  So the ids of a text
    are those of its words, and each word is encoded once, many at a time.
    """

    def __init__(self, tokenizer_json: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        # These letters stand for a blank and a line end.
        self.begins[[i for token, i in vocabulary.items() if token[0] in "\u0120\u010a"]] = True
        self.marks: dict[str, bytes] = {"": b""}
        self.known = WordCache(self.words, room=300_000)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of words that follow a blank, or begin with a line end."""
        bare = {w: core for w in words if (core := w.rstrip(CLAUSE_ENDS)) and core[-1].isalnum() and len(core[1:].split()) < 2}
        cores = [c for c in dict.fromkeys(bare.values()) if c[1:] == c[1:].strip() and c != " "]
        line = "".join(c if c[0] == "\n" else " " + c for c in cores)
        ids = np.array(self.tokenizer.encode(line, add_special_tokens=False).ids, self.kind)
        starts = [*(np.flatnonzero(self.begins[ids]) * self.kind.itemsize).tolist(), ids.nbytes]
        data = ids.tobytes()
        found = {c: data[a:b] for c, a, b in zip(cores, starts[:-1], starts[1:], strict=True)}
        return [
            found[bare[w]] + self.mark(w[len(bare[w]) :]) if bare.get(w) in found else self.encode(w if w[:1] == "\n" else " " + w)
            for w in words
        ]

    def mark(self, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = self.encode(marks)
        return self.marks[marks]

    def of(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        split = [t.replace("\n", " \n").split(" ") if evenly_spaced(t) else blank_separated(t) for t in texts]
        known = self.known.of(w for _, *words in split for w in words)
        return [self.encode(first) + b"".join(map(known.__getitem__, words)) for first, *words in split]


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: bytes) -> WordTokens:
    """Kept for the next task of the same Python worker, with the words it knows."""
    return WordTokens(tokenizer_json)


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int = 0, keep_words: bool = True) -> DataFrame:
    """Token ids of each text and the tokens before it in its partition."""
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_tokens(model.value) if keep_words else WordTokens(model.value)
        end = np.array([end_id], known.kind).tobytes()
        before, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            for piece in slices(batch):
                ids = [x + end for x in known.of([t or "" for t in piece.column("text").to_pylist()])]
                sizes = np.array([len(x) for x in ids], np.int64) // known.kind.itemsize
                ends = before + np.cumsum(sizes)
                before = int(ends[-1])
                yield pa.record_batch(
                    {
                        "doc_id": piece.column("doc_id"),
                        "ids": pa.array(ids, pa.binary()),
                        "tokens": sizes,
                        "before": ends - sizes,
                        "part": np.full(len(ids), part, np.int32),
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary, tokens long, before long, part int"
    )


def pack(
    docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0, keep_words: bool = True
) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.  Every
    text ends with ``end_id``; a null or empty one is that token alone.
    Repeated rows are packed as often as they occur, null ids are kept, other
    columns are not read, and no documents give no pieces.

    With ``keep_words`` a Python worker keeps the words it has encoded, up to
    about 100 MB, for its next task.  That saves time, but not in a job whose
    other steps need the memory.
    """
    streams = saved(tokenised(docs, tokenizer_file, end_id, keep_words), "tokens")
    totals = streams.groupBy("part").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the first pass.
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = streams.join(F.broadcast(bases), "part").select(
        "doc_id", "ids", "tokens", (F.col("base") + F.col("before")).alias("place")
    )

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for from_row in range(0, batch.num_rows, 500):
                piece = batch.slice(from_row, 500)
                tokens, place = (piece.column(c).to_numpy() for c in ("tokens", "place"))
                first = place // length
                count = (place + tokens - 1) // length - first + 1
                row = np.repeat(np.arange(len(tokens)), count)
                window = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                begin = np.maximum(place[row], window * length)
                end = np.minimum((place + tokens)[row], (window + 1) * length)
                start = begin - place[row]
                texts = piece.column("ids").to_pylist()
                ids = [
                    np.frombuffer(texts[r], f"<u{len(texts[r]) // n}")[s : s + k].astype("<u4").tobytes()
                    for r, n, s, k in zip(*(x.tolist() for x in (row, tokens[row], start, end - begin)), strict=True)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": piece.column("doc_id").take(pa.array(row)),
                        "start": start,
                        "length": end - begin,
                        "ids": pa.array(ids, pa.binary()),
                        "doc_tokens": tokens[row],
                        "sequence_id": window,
                        "offset": begin - window * length,
                    }
                )

    return placed.mapInArrow(
        cut,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
