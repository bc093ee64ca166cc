"""Align the tokens of two tokenizers over the same texts.

Both tokenizers say which characters each token covers.  Where every character
is one byte these spans are exact; elsewhere a character can be split among
tokens, which then all claim it whole, so the bytes that the tokens stand for
refine the cuts.  Cuts that both tokenizers make divide a text into groups of
tokens over the same bytes.

Neither vocabulary has tokens that go on past a blank between two words.  So each
word is aligned once, many at a time, and texts are put together from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import saved
from postpulse.llm.word_cache import WordCache, blank_separated
from postpulse.llm.words import slices

BLANK_MARK = "▁"
# Places of a word's tallies in one number.
A_TOKENS, B_TOKENS, GROUPS = 1, 1 << 42, 1 << 84
PART = 1 << 20


# A word's groups as text, each with a ``;`` at its end, its links (an 8-byte key each) and its tallies.
Aligned = tuple[bytes, bytes, int]


def link_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each pair of tokens, ids of B in the upper half."""
    return b.astype(np.int64) << 32 | a


def is_best(links: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which links, in order, have the highest count of their token of B."""
    if not len(links):
        return np.zeros(0, bool)
    first = np.flatnonzero(np.diff(links >> 32, prepend=-1))
    return counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(links))))


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable characters stand for themselves, the others follow from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Two tokenizers with the bytes of all their tokens.

    A is a byte-level one of the ``tokenizers`` library, B one of
    ``sentencepiece`` with byte fallback, which puts a blank before the text.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.processors import ByteLevel

        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.a.post_processor = ByteLevel(trim_offsets=False)
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        names = {i: token for token, i in self.a.get_vocab().items()}
        self.a_bytes = [bytes(letters.get(c, 0x3F) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[1:-1], 16)])
            if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace(BLANK_MARK, " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        # Each id as it is written within a group and at the end of its half.
        sides = [(range(len(self.a_bytes)), "|"), (range(len(self.b_bytes)), ";")]
        self.written = np.array([f"{i}{mark}".encode() for ids, last in sides for i in ids for mark in (",", last)], object)

    def align(self, words: list[str]) -> list[Aligned | None]:
        """The alignment of each word after a blank; none where tokens lose bytes."""
        # Blanks at the ends of a word would run into those between words.
        inner = [w for w in words if w and w == w.strip()]
        plain, other = [w for w in inner if w.isascii()], [w for w in inner if not w.isascii()]
        found = dict(zip(plain + other, self.align_line(plain) + self.align_line(other), strict=True))
        return [found[w] if w in found else self.align_line([w])[0] for w in words]

    def align_line(self, words: list[str]) -> list[Aligned | None]:
        """The same for words that are tokenised together."""
        if not words:
            return []
        line = " ".join(words)
        text = f" {line}".encode()
        encoded = self.a.encode(" " + line, add_special_tokens=False)
        pieces = self.b.encode(line, return_type="offset_mapping", num_threads=1)
        a, b = encoded.ids, pieces["ids"]
        whole = b"".join(map(self.a_bytes.__getitem__, a)) == text == b"".join(map(self.b_bytes.__getitem__, b))
        if not whole:
            if len(words) == 1:
                return [None]
            half = len(words) // 2
            return self.align_line(words[:half]) + self.align_line(words[half:])
        if line.isascii():
            a_ends = np.array([end for _, end in encoded.offsets])
            b_ends = np.array([end for _, end in pieces["offsets"]]) + 1
        else:
            a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        a, b = np.array(a), np.array(b)
        links = link_keys(a[a_last], b[b_last]).tobytes()
        # The groups as text: their tokens of A, then those of B.
        a_shown, b_shown = 2 * a, 2 * (b + len(self.a_bytes))
        a_shown[a_last] += 1
        b_shown[b_last] += 1
        place = np.concatenate([2 * np.searchsorted(a_last, np.arange(len(a))), 2 * np.searchsorted(b_last, np.arange(len(b))) + 1])
        shown = self.written[np.concatenate([a_shown, b_shown])[np.argsort(place, kind="stable")]].tolist()

        upto = np.searchsorted(cuts, np.cumsum([len(w.encode()) + 1 for w in words]), side="right")
        a_upto, b_upto = np.append(0, a_last + 1)[upto], np.append(0, b_last + 1)[upto]
        results, tokens_before, groups_before, a_before = [], 0, 0, 0
        for a_now, tokens, groups in zip(a_upto.tolist(), (a_upto + b_upto).tolist(), upto.tolist(), strict=True):
            n_a, n_tokens, n_groups = a_now - a_before, tokens - tokens_before, groups - groups_before
            results.append(
                (
                    b"".join(shown[tokens_before:tokens]),
                    links[8 * groups_before : 8 * groups],
                    n_a * A_TOKENS + (n_tokens - n_a) * B_TOKENS + n_groups * GROUPS,
                )
            )
            a_before, tokens_before, groups_before = a_now, tokens, groups
        return results


@lru_cache(maxsize=1)
def aligned_words(byte_level: bytes, pieces: bytes) -> WordCache:
    """Kept for the next task of the same Python worker, with the words it knows."""
    return WordCache(TokenPair(byte_level, pieces).align, room=100_000)


def aligned_texts(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """The tokens of each text by both tokenizers, in groups over the same bytes.

    Returns ``doc_id``, ``groups`` (``a1,a2|b1;a3|b2,b3``: the ids of A and B of
    each group), the numbers ``n_a``, ``n_b`` and ``n_groups``, and ``links``: one key
    for each two tokens that end at the same byte.  A text that is null or
    empty, or that a tokenizer doesn't keep byte for byte, has no tokens: zeros
    and an empty text.  Repeated rows and null ids stay, other columns are not
    read.
    """
    byte_level, pieces = Path(byte_level_file).read_bytes(), Path(pieces_file).read_bytes()
    models = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = aligned_words(*models.value)
        none: Aligned = (b"", b"", 0)
        for batch in batches:
            for part in slices(batch, size=PART):
                texts = [blank_separated(t) if t else [] for t in part.column("text").to_pylist()]
                known = cache.of(w for words in texts for w in words)
                groups, links, tallies = [], [], []
                for words in texts:
                    found = [known[w] for w in words]
                    if None in found or not found:
                        found = [none]
                    own, keys, counts = zip(*found, strict=True)
                    groups.append(b"".join(own)[:-1])
                    links.append(b"".join(keys))
                    tallies.append(sum(counts))
                ends = np.cumsum([0, *(len(k) // 8 for k in links)]).astype(np.int32)
                low = B_TOKENS - 1
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "groups": pa.array(groups, pa.binary()).cast(pa.string()),
                        "n_a": pa.array([t & low for t in tallies], pa.int64()),
                        "n_b": pa.array([t // B_TOKENS & low for t in tallies], pa.int64()),
                        "n_groups": pa.array([t // GROUPS for t in tallies], pa.int64()),
                        "links": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(links), np.int64))),
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, groups string, n_a long, n_b long, n_groups long, links array<long>"
    )


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    The count of two tokens is how many links in all texts join them.
    ``count_sum`` adds up the counts of a text's links, and ``n_best`` says how
    many of them have the highest count of their token of B, ties included.
    """
    spark = aligned.sparkSession
    rows = saved(aligned, "aligned-texts")
    counts = rows.select(F.explode("links").alias("link")).groupBy("link").count()
    # Of two tokens that end together one has the last bytes of the other.  So there
    # are at most as many links as the vocabularies have bytes, twice a byte token's.
    table = counts.orderBy("link").toArrow()
    shared = spark.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("link", "count")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = shared.value
        best = is_best(links, counts)
        for batch in batches:
            own = batch.column("links")
            at = np.searchsorted(links, own.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(own.value_lengths().to_numpy(), dtype=np.int64)])
            sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[ends] for x in (best, counts)]
            kept = {c: batch.column(c) for c in batch.schema.names if c != "links"}
            yield pa.record_batch({**kept, "n_links": np.diff(ends), "n_best": np.diff(sums[0]), "count_sum": np.diff(sums[1])})

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "links")
    return rows.mapInArrow(add_up, f"{kept}, n_links long, n_best long, count_sum long")
