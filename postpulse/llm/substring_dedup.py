"""Remove passages that an earlier document already has.

Every window of ``length`` words has an anchor, the smallest hash among its
short word sequences (winnowing), so equal windows have equal anchors and
neighbouring ones mostly share theirs.  Only windows whose anchor occurs in two
documents are compared, by their hashes.  Repeated windows that follow one
another join up to maximal repeats of at least ``length`` words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.keyset import key_filter, may_hold
from postpulse.llm.storage import saved
from postpulse.llm.words import slices, words

ANCHOR_WORDS = 6


def anchored_windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window: its text, its first word there, its hash and its anchor."""
    found = words(texts)
    owner = found.owner()
    windows = found.windows(length)
    span = min(ANCHOR_WORDS, length)
    anchors = found.windows(span)
    width, reach = 1, length - span + 1
    while width < reach:
        step = min(width, reach - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width += step
    inside = np.flatnonzero(owner[: len(windows)] == owner[length - 1 :]) if len(windows) else np.empty(0, np.int64)
    row = owner[inside]
    return row, inside - found.first[row], windows[inside], anchors[: len(windows)][inside]


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """First words (``at``) of the windows that also start in a document with a
    smaller id, as one array per ``doc_id`` and ``text_key``."""

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, _, _, anchor = anchored_windows(part.column("text"), length)
                new = np.ones(len(row), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                yield pa.record_batch(
                    {"anchor": anchor[new].view(np.int64), "doc_id": part.column("doc_id").take(pa.array(row[new]))}
                )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, at, window, anchor = anchored_windows(part.column("text"), length)
                kept = may_hold(members.value, anchor)
                owner = pa.array(row[kept])
                yield pa.record_batch(
                    {
                        "window": window[kept].view(np.int64),
                        "doc_id": part.column("doc_id").take(owner),
                        "text_key": part.column("text_key").take(owner),
                        "at": at[kept].astype(np.int32),
                    }
                )

    apart = F.col("first") < F.col("last")
    ends = (F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    seeds = docs.select("doc_id", "text").mapInArrow(seed, "anchor long, doc_id long")
    shared = saved(seeds.groupBy("anchor").agg(*ends).where(apart).select("anchor"), "shared-anchors")
    members = key_filter(shared, "anchor")
    windows = docs.mapInArrow(extend, "window long, doc_id long, text_key long, at int")
    repeated = saved(
        windows.select("window", "doc_id").groupBy("window").agg(*ends).where(apart).select("window", "first"), "repeats"
    )
    later = windows.join(repeated, "window").where(F.col("doc_id") > F.col("first"))
    return later.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("at"))


def drop_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Documents without the words that lie in a repeated passage.

    A word goes if one of the windows of ``length`` words around it also starts
    in a document with a smaller ``doc_id``.  Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``repeats`` (first word and length of each maximal repeat)
    and ``kept_text``, the other words joined by blanks.  Words end at ASCII
    white space.  A null text has no words; a document without id is never
    earlier than another and keeps its words; other columns are not read.
    Windows are compared by 64-bit hashes.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    marks = saved(repeated_windows(keyed.where("doc_id is not null"), length), "repeated-windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words_of, removed, repeats, kept = [], [], [], []
                for text, at in zip(part.column("text"), part.column("at"), strict=True):
                    tokens = (text.as_py() or "").encode().split()
                    words_of.append(len(tokens))
                    if not at.is_valid:
                        removed.append(0)
                        repeats.append([])
                        kept.append(b" ".join(tokens).decode())
                        continue
                    starts = np.sort(at.values.to_numpy())
                    cover = np.zeros(len(tokens) + 1, np.int32)
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, starts + length, -1)
                    covered = np.cumsum(cover)[:-1] > 0
                    edge = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                    removed.append(int(covered.sum()))
                    repeats.append([{"start": int(a), "length": int(b - a)} for a, b in edge.reshape(-1, 2)])
                    kept.append(b" ".join([tokens[i] for i in np.flatnonzero(~covered)]).decode())
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_words": pa.array(words_of, pa.int64()),
                        "n_removed": pa.array(removed, pa.int64()),
                        "repeats": pa.array(repeats, pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()}))),
                        "kept_text": pa.array(kept, pa.string()),
                    }
                )

    marks = marks.alias("marks")
    same = (F.col("docs.doc_id") == F.col("marks.doc_id")) & (F.col("docs.text_key") == F.col("marks.text_key"))
    return (
        keyed.alias("docs")
        .join(marks, same, "left")
        .select("docs.doc_id", "docs.text", "marks.at")
        .mapInArrow(
            cut,
            "doc_id long, n_words long, n_removed long, repeats array<struct<start: int, length: int>>, kept_text string",
        )
    )
