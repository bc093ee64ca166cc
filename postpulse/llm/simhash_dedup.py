"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds, bit by bit, the majority of the hashes
of its word shingles.  Fingerprints that differ in at most ``max_bits`` bits
are found through structured bit masks (Pagh's covering LSH): every bit gets a
non-zero vector of ``max_bits + 1`` bits, and a mask keeps the bits whose
vector has an odd product with the mask's own vector.  Any ``max_bits``
vectors are all annulled by at least one mask, so each pair within the radius
agrees under some mask: no pair is missed by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.groups import pair_blocks, stars, whole_groups
from postpulse.llm.storage import release_memory, saved, tidy

SHINGLE_SEED = 42
LINK_LIMIT = 1 << 20


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of each shingle of ``words`` words, repeats included.

    A-Z are lower-cased and words end at ASCII white space; a text with fewer
    words is one shingle, one without words has none.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[: len(tokens) - span + 1].tolist(), ends[span - 1 :].tolist(), strict=True)
    return np.array([digest(line[a:b], SHINGLE_SEED) for a, b in pairs], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """Signed 64-bit value whose bits are those set in over half the hashes."""
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text as a long; zero if it is null or has no words."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = pa.array([majority_bits(shingle_hashes(t.as_py() or "", shingle_words)) for t in texts], pa.int64())
        release_memory()
        return found

    return prints(text)


def cover_masks(max_bits: int) -> list[int]:
    """Masks, as signed longs, one of which keeps no bit of any ``max_bits`` chosen ones."""
    vectors = (1 << (max_bits + 1)) - 1
    kept = [
        sum(1 << bit for bit in range(64) if ((bit % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]
    return [m - (1 << 64) if m >> 63 else m for m in kept]


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (distinct, column ``fp``)
    within ``max_bits`` bits of each other, directly or through others."""
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.lit(m).alias("bits")) for i, m in enumerate(cover_masks(max_bits))])
    keyed = prints.select("fp", F.explode(masks).alias("m")).select(
        "fp", "m.mask", F.col("fp").bitwiseAND(F.col("m.bits")).alias("bucket")
    )
    keys = ["mask", "bucket", "low", "high"]

    @tidy
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches, keys):
            values = table.column("fp").to_numpy()
            group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(values))))
            found: list[tuple[np.ndarray, np.ndarray]] = []
            size = 0
            here = np.arange(len(values))
            for shift in range(1, int(np.bincount(group).max())):
                here = here[: np.searchsorted(here, len(values) - shift)]
                here = here[group[here] == group[here + shift]]
                near = here[np.bitwise_count((values[here] ^ values[here + shift]).view(np.uint64)) <= max_bits]
                if len(near):
                    found.append((values[near], values[near + shift]))
                    size += len(near)
                if size > LINK_LIMIT:
                    found = [stars(*map(np.concatenate, zip(*found, strict=True)))]
                    size = 0
            if found:
                a, b = stars(*map(np.concatenate, zip(*found, strict=True)))
                yield pa.record_batch({"a": a, "b": b})

    return pair_blocks(keyed, ["mask", "bucket"], "fp").mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``fp``, ``component_id`` and ``lowest_fp``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``max_bits`` bits apart, and ``lowest_fp`` the smallest
    fingerprint there, which also tells groups without ids apart.  Equal fingerprints are
    handled as one, so copies cost nothing beyond their own row.  Texts that
    are null or have no words share fingerprint zero.  A null id is returned
    but never names a group that has other ids.  Other columns are not read.
    """
    prints = saved(
        docs.select(F.col(id_column).alias("doc_id"), fingerprint(text_column, shingle_words).alias("fp")), "fingerprints"
    )
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = saved(close_fingerprints(distinct.select("fp"), max_bits), "fingerprint-links")
    roots = saved(
        connected_components(links).withColumnRenamed("node", "fp").join(distinct, "fp"), "fingerprint-roots"
    )
    lowest = saved(roots.groupBy("root").agg(F.min("first").alias("lowest"), F.min("fp").alias("lowest_fp")), "lowest-ids")
    moved = saved(roots.join(lowest, "root").select("fp", "lowest", "lowest_fp"), "linked-fingerprints")
    named = saved(
        distinct.join(moved, "fp", "left").select(
            "fp", F.coalesce("lowest", "first").alias("component_id"), F.coalesce("lowest_fp", "fp").alias("lowest_fp")
        ),
        "named-fingerprints",
    )
    return prints.join(named, "fp").select("doc_id", "fp", "component_id", "lowest_fp")
