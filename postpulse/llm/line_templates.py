"""Drop lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth, as log parsers do: first the number
of tokens, then the leading tokens, then the rest.  Tokens with digits are
variable fields if at least as many words of the line are fixed; other lines
with digits, such as rows of figures, are compared by their exact text.  So that other fields can vary as well, the tokens after the
leading ones fall into ``FIELDS`` interleaved sets, and a line also belongs to
the templates in which one of the sets is a variable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.keyset import key_filter, may_hold
from postpulse.llm.storage import saved, tidy

DIGIT = re.compile(r"\d")
LETTER = re.compile(r"[^\W\d_]")
VARIABLE = "<*>"
LEADING = 2
FIELDS = 4
# A line needs so many tokens for one of its sets to be a variable.
LONG_LINE = 12


def templates(line: str) -> list[int]:
    """Signed 64-bit keys of the templates of a line; none if it is blank."""
    tokens = line.split()
    if not tokens:
        return []
    varied = DIGIT.search(line) is not None
    if varied:
        tokens = [VARIABLE if DIGIT.search(t) else t for t in tokens]
    fixed = [LETTER.search(t) is not None for t in tokens] if varied or len(tokens) >= LONG_LINE else []
    words = sum(fixed)
    least = max((words + tokens.count(VARIABLE)) / 2, 1)
    key = xxhash.xxh3_64_intdigest
    head = f"{len(tokens)} {' '.join(tokens[:LEADING])}"
    rest = tokens[LEADING:]
    if len(tokens) < LONG_LINE:
        found = [key("\n".join([head, *rest]).encode())]
    else:
        parts = [f"{key(' '.join(rest[k::FIELDS]).encode()):x}" for k in range(FIELDS)]
        found = [key("\n".join([head, *parts]).encode())]
        found += [
            key("\n".join([head, *parts[:k], VARIABLE, *parts[k + 1 :]]).encode())
            for k in range(FIELDS)
            if words - sum(fixed[LEADING + k :: FIELDS]) >= least
        ]
    if varied and words < least:
        found = [key(line.encode())]
    return [k - (1 << 64) if k >> 63 else k for k in found]


def recurring_templates(docs: DataFrame, min_documents: int) -> DataFrame:
    """Templates in ``min_documents`` rows or more: ``template`` and the smallest ``first`` id."""

    @tidy
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [
                list({k for line in set((t.as_py() or "").split("\n")) for k in templates(line)}) for t in batch.column("text")
            ]
            counts = np.array([len(k) for k in keys], np.int64)
            yield pa.record_batch(
                {
                    "template": pa.array([k for own in keys for k in own], pa.int64()),
                    "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(keys)), counts))),
                }
            )

    seen = docs.select("doc_id", "text").mapInArrow(collect, "template long, doc_id long")
    return (
        seen.groupBy("template").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
        .where(F.col("documents") >= min_documents)
        .select("template", "first")
    )


def drop_recurring_lines(docs: DataFrame, min_documents: int = 5) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``n_dropped`` lines.

    A line goes if one of its templates occurs in at least ``min_documents``
    documents and a document with a smaller id has it too: the first document
    keeps its line, so no content is lost altogether.  Blank lines stay, null
    texts stay null, rows with a null id count as the last ones, and other
    columns pass unchanged (one named ``n_dropped`` is replaced).
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    recurring = saved(recurring_templates(keyed, min_documents), "recurring-templates")
    members = key_filter(recurring, "template")

    @tidy
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, keys = [], [], []
            for row, text in enumerate(batch.column("text")):
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    for key in templates(line):
                        rows.append(row)
                        lines.append(number)
                        keys.append(key)
            found = np.array(keys, np.int64)
            kept = pa.array(np.flatnonzero(may_hold(members.value, found.view(np.uint64))))
            owner = pa.array(rows, pa.int32()).take(kept)
            yield pa.record_batch(
                {
                    "template": pa.array(found).take(kept),
                    "doc_id": batch.column("doc_id").take(owner),
                    "text_key": batch.column("text_key").take(owner),
                    "line": pa.array(lines, pa.int32()).take(kept),
                }
            )

    lines = keyed.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        locate, "template long, doc_id long, text_key long, line int"
    )
    later = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    dropped = lines.join(recurring, "template").where(later).groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))
    dropped = saved(dropped, "dropped-lines").alias("dropped")

    docs = docs.drop("n_dropped")
    same = F.col("docs.doc_id").cast("long").eqNullSafe(F.col("dropped.doc_id")) & (
        F.xxhash64("docs.text") == F.col("dropped.text_key")
    )
    kept = F.array_join(
        F.filter(F.split("docs.text", "\n"), lambda _, i: ~F.array_contains("dropped.lines", i)), "\n"
    )
    text = F.when(F.col("dropped.lines").isNull(), F.col("docs.text")).otherwise(kept)
    return docs.alias("docs").join(dropped, same, "left").select(
        *[text.alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns],
        F.coalesce(F.array_size("dropped.lines"), F.lit(0)).alias("n_dropped"),
    )
