"""Find benchmark items in documents, also when some words were changed.

The CGK embedding (Chakraborty, Goldenberg, Koucky) walks through a sequence of
words: at each step it writes the current word, then a random bit of that word
and step decides whether it moves on.  Two sequences a few edits apart soon
walk in step again, so their outputs differ in few places, and samples of
these places (bit-sampling LSH) are often equal.  Windows of documents, sized
like the items, that share a sample with an item are checked by their exact
edit distance in words.  Items too short for such windows are cut into one run
more than they may have edits, so that one run is unchanged and is looked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.keyset import key_filter, may_hold
from postpulse.llm.storage import saved, tidy
from postpulse.llm.words import ASCII_MARKS, BASE, Words, mix, slices, words

# Window lengths; an item uses the longest one that fits into it about twice.
WINDOWS = (8, 16, 32)
# Documents are read at every so many words, items at each word.
STRIDE = 4
# Shorter items are looked for by unchanged runs, those under ``EXACT`` words whole.
SHORTEST, EXACT = 2 * WINDOWS[0] - 1, 7
# Longer items are looked for in pieces of between half as many words and so many.
LONGEST = 4 * WINDOWS[-1] - 1
# Sampled steps by window length: with twelve keys, 98 in 100 items of any length
# with a fifth of their words changed still share one.
STEPS = {8: 5, 16: 5, 32: 6}
# Places of an item in a text that differ less than this are checked as one.
PLACE = 16


class Sample(NamedTuple):
    """Steps of one walk that make a key for windows of one length."""

    walk: int
    window: int
    steps: tuple[int, ...]


def samples(walks: int, tables: int, seed: int = 7) -> list[Sample]:
    """Random steps for ``tables`` keys per walk and window length."""
    draw = np.random.default_rng(seed)
    return [
        Sample(walk, size, tuple(sorted(draw.choice(size, STEPS[size], replace=False).tolist())))
        for walk in range(walks)
        for size in WINDOWS
        for _ in range(tables)
    ]


def walk_keys(hashes: np.ndarray, starts: np.ndarray, chosen: list[Sample]) -> Iterator[tuple[int, np.ndarray]]:
    """Window length and the keys of the windows at ``starts``, for each sample.

    A window of n words is walked for n steps, which never leave it.
    """
    hashes = np.concatenate([hashes, np.zeros(WINDOWS[-1], np.uint64)])
    for walk in sorted({s.walk for s in chosen}):
        own = [s for s in chosen if s.walk == walk]
        keys = [np.full(len(starts), mix(np.array([1000 * k + walk], np.uint64))[0]) for k in range(len(own))]
        coins = mix(hashes ^ np.uint64(walk + 1))
        at = starts.copy()
        for step in range(max(s.steps[-1] for s in own) + 1):
            using = [k for k, s in enumerate(own) if step in s.steps]
            if using:
                word = hashes[at]
                for k in using:
                    keys[k] = keys[k] * np.uint64(BASE) + word
            at += (coins[at] >> np.uint64(step) & np.uint64(1)).astype(np.int64)
        for sample, key in zip(own, keys, strict=True):
            yield sample.window, mix(key)


def run_keys(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Keys of the runs of ``length`` words at ``starts``."""
    hashes = np.concatenate([hashes, np.zeros(length, np.uint64)])
    keys = np.full(len(starts), mix(np.array([10**6 + length], np.uint64))[0])
    for k in range(length):
        keys = keys * np.uint64(BASE) + hashes[starts + k]
    return mix(keys)


def window_length(size: int) -> int:
    """Length of the windows by which an item of ``size`` words is looked for."""
    return max(w for w in WINDOWS if 2 * w <= size + 1)


def run_length(size: int, max_edits: float) -> int:
    """Length of the runs of a short item, one of which no allowed edits touch."""
    edits = int(max_edits * size) if size >= EXACT else 0
    return max(size // (edits + 1), 1)


def text_words(texts: pa.Array) -> Words:
    """Words in lower case without ASCII marks."""
    return words(pc.utf8_lower(texts.cast(pa.large_string())), ASCII_MARKS)


def fewest_edits(item: list[int], text: list[int]) -> int:
    """Smallest edit distance in words between ``item`` and any stretch of ``text``.

    Myers' bit-parallel scheme: one pass over the text, one bit per item word.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, score = full, 0, len(item)
    best = score
    for word in text:
        match = places.get(word, 0)
        level = (((match & rises) + rises) ^ rises) | match | falls
        up, down = falls | (full & ~(level | rises)), rises & level
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | (full & ~(match | falls | up)), up & (match | falls)
    return best


def item_pieces(items: DataFrame) -> DataFrame:
    """Words (64-bit hashes) of each item, long ones in several ``piece``s."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_words(batch.column("text"))
            for row, item_id in enumerate(batch.column("item_id").to_pylist()):
                own = found.hashes[found.first[row] : found.first[row + 1]]
                pieces = [p for p in np.array_split(own, -(-len(own) // LONGEST) or 1) if len(p)]
                yield pa.record_batch(
                    {"item_id": np.full(len(pieces), item_id), "item": pa.array([p.tobytes() for p in pieces], pa.binary())}
                )

    rows = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    return rows.mapInArrow(cut, "item_id long, item binary").withColumn("piece", F.xxhash64("item_id", "item"))


def piece_keys(pieces: DataFrame, chosen: list[Sample], max_edits: float) -> DataFrame:
    """Keys of every window or run of every piece, and its first word there."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, item in zip(*(batch.column(c).to_pylist() for c in ("piece", "item")), strict=True):
                own = np.frombuffer(item, np.uint64)
                if len(own) < SHORTEST:
                    size = run_length(len(own), max_edits)
                    starts = np.arange(0, len(own) - size + 1, size)
                    found = [run_keys(own, starts, size)]
                else:
                    size = window_length(len(own))
                    starts = np.arange(len(own) - size + 1)
                    found = [keys for window, keys in walk_keys(own, starts, chosen) if window == size]
                for keys in found:
                    yield pa.record_batch(
                        {"key": keys.view(np.int64), "piece": np.full(len(starts), piece), "shift": starts.astype(np.int32)}
                    )

    return pieces.mapInArrow(build, "key long, piece long, shift int")


def leaked_texts(docs: DataFrame, items: DataFrame, max_edits: float, walks: int, tables: int) -> DataFrame:
    """Items in the texts of ``docs`` (``text_key``, ``text``); equal texts are read as one."""
    pieces = saved(item_pieces(items), "benchmark-pieces")
    sizes = [r.size for r in pieces.select((F.length("item") / 8).cast("int").alias("size")).distinct().collect()]
    windows = {window_length(n) for n in sizes if n >= SHORTEST}
    runs = sorted({run_length(n, max_edits) for n in sizes if n < SHORTEST})
    chosen = [s for s in samples(walks, tables) if s.window in windows]
    keys = saved(piece_keys(pieces, chosen, max_edits).distinct(), "benchmark-keys")
    members = key_filter(keys.select("key").distinct(), "key")

    @tidy
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = text_words(part.column("text"))
                owner = found.owner()
                every = np.arange(len(owner))
                room = found.first[owner + 1] - every
                some = every[::STRIDE]
                looked = chain(
                    ((some, window, own) for window, own in walk_keys(found.hashes, some, chosen)),
                    ((every, length, run_keys(found.hashes, every, length)) for length in runs),
                )
                for starts, length, own in looked:
                    passed = np.flatnonzero((room[starts] >= length) & may_hold(members.value, own))
                    row = owner[starts[passed]]
                    yield pa.record_batch(
                        {
                            "key": own[passed].view(np.int64),
                            "text_key": part.column("text_key").take(pa.array(row)),
                            "at": starts[passed] - found.first[row],
                        }
                    )

    @tidy
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = text_words(part.column("text"))
                rows = []
                for row, text_key in enumerate(part.column("text_key").to_pylist()):
                    own = found.hashes[found.first[row] : found.first[row + 1]].tolist()
                    for c in part.column("candidates")[row].as_py():
                        item = np.frombuffer(c["item"], np.uint64).tolist()
                        slack, begin = PLACE + len(item) // 4, c["place"] * PLACE
                        near = own[max(begin - slack, 0) : begin + PLACE + len(item) + slack]
                        # Each word of the item that is not near costs an edit.
                        if len(item) - sum(map(set(near).__contains__, item)) <= max_edits * len(item):
                            rows.append((text_key, c["item_id"], len(item), fewest_edits(item, near)))
                kinds = {"text_key": pa.int64(), "item_id": pa.int64(), "item_words": pa.int32(), "edits": pa.int32()}
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], [*kinds])

    hits = docs.mapInArrow(look, "key long, text_key long, at long")
    place = F.floor((F.col("at") - F.col("shift")) / PLACE).alias("place")
    places = saved(hits.join(keys, "key").select("text_key", "piece", place).distinct(), "benchmark-places")
    candidates = (
        places.join(pieces, "piece").groupBy("text_key").agg(F.collect_list(F.struct("item_id", "item", "place")).alias("candidates"))
    )
    # The semi join leaves the texts to check; equal ones become one before they move.
    texts = docs.join(places.select("text_key").distinct(), "text_key", "left_semi")
    texts = texts.groupBy("text_key").agg(F.any_value("text").alias("text"))
    checked = texts.join(candidates, "text_key").select("text_key", "text", "candidates")
    allowed = F.when(F.col("item_words") < EXACT, F.lit(0.0)).otherwise(F.lit(max_edits) * F.col("item_words"))
    return (
        checked.mapInArrow(verify, "text_key long, item_id long, item_words int, edits int")
        .where(F.col("edits") <= allowed)
        .groupBy("text_key", "item_id")
        .agg(F.max("item_words").alias("item_words"), F.min("edits").alias("edits"))
    )


def with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")).where("text is not null")


def benchmark_matches(
    docs: DataFrame, items: DataFrame, max_edits: float = 0.2, walks: int = 4, tables: int = 3
) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that occur in documents (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``item_words`` and ``edits``, the fewest
    words to insert, delete or replace to find the item in the document: at
    most ``max_edits`` of its words.  Letter case and ASCII punctuation count
    for nothing.  Items under seven words match only unchanged, null and empty
    texts match nothing, and items over 127 words match if one of their pieces
    does.  A null ``doc_id`` is kept, an item without id is
    passed over, repeated rows give one result and other columns are not read.
    """
    keyed = with_text_key(docs)
    leaks = saved(leaked_texts(keyed.select("text_key", "text"), items, max_edits, walks, tables), "leaks")
    return keyed.select("doc_id", "text_key").join(leaks, "text_key").distinct().drop("text_key")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, max_edits: float = 0.2, walks: int = 4, tables: int = 3
) -> DataFrame:
    """``docs`` without those in which a benchmark item occurs, as in
    :func:`benchmark_matches`; all columns and repeated rows stay."""
    texts = with_text_key(docs).select("text_key", "text")
    leaks = saved(leaked_texts(texts, items, max_edits, walks, tables).select("text_key").distinct(), "leaks")
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_key"], "left_anti")
