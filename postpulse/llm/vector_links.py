"""Near-duplicate vectors by product quantisation.

Vectors are scaled to length one and kept in inverted lists, one for each
coarse centre.  A vector's residual from its centre is coded by subspace.  Each
vector searches its own list and those of other centres that a near-duplicate
of it may be closest to.  The vectors that the codes of a list stand for give
approximate cosines; what these can't rule out gets its exact cosine.

The vectors are dealt into a few large parts, and a task searches all lists of
two parts.  So a vector is sent once for each part, however many lists it
searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from postpulse.llm.components import connected_components
from postpulse.llm.groups import pair_blocks, stars, whole_groups
from postpulse.llm.storage import saved

SUBSPACE = 8
CODE_WORDS = 256
LIST_SIZE = 1000
MOST_LISTS = 4096
LEAST_SAMPLE = 16_384
# Vectors are dealt into so many parts, or more if a part would pass the most vectors.
PARTS, MOST_IN_PART = 5, 1 << 17
# Cosines at a time in a search, and exact ones among them.
AT_ONCE, EXACT_AT_ONCE = 1 << 20, 1 << 15
# Bounds the error of single precision in cosines with codes.
ROUNDING = 1e-5


class Index(NamedTuple):
    """Coarse centres, and for each subspace (a slice of components) its code words."""

    centres: np.ndarray
    parts: list[slice]
    words: list[np.ndarray]


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The closest centre of each point."""
    half = (centres**2).sum(1) / 2
    steps = range(0, len(points), max(1, AT_ONCE // len(centres)))
    size = max(1, AT_ONCE // len(centres))
    return np.concatenate([(points[i : i + size] @ centres.T - half).argmax(1) for i in steps])


def k_means(points: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """Centres of ``count`` clusters, or fewer if there are fewer points."""
    centres = points[np.random.default_rng(1).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        own = nearest(points, centres)
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        centres[used] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(points)))[:, None]
    return centres


def build_index(sample: np.ndarray, lists: int) -> Index:
    centres = k_means(sample, lists)
    rest = sample - centres[nearest(sample, centres)]
    parts = [slice(i, i + SUBSPACE) for i in range(0, sample.shape[1], SUBSPACE)]
    return Index(centres, parts, [k_means(rest[:, p], CODE_WORDS) for p in parts])


def lists_to_search(points: np.ndarray, centres: np.ndarray, radius: float, reach: float) -> np.ndarray:
    """Which lists (columns) may hold vectors up to ``radius`` from each point.

    Such a vector is closer to another centre than to the point's own if its
    step towards that centre outweighs the lead of the own one.  Steps in
    random directions have a deviation of ``radius`` / sqrt(dimensions) along
    any line; ``reach`` of these are allowed for.
    """
    far = (centres**2).sum(1) - 2 * points @ centres.T
    own = far.argmin(1)
    apart = np.sqrt(np.maximum((centres**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * centres @ centres.T, 0))
    return far - far[np.arange(len(points)), own][:, None] <= 2 * reach * radius / np.sqrt(points.shape[1]) * apart[own]


def learn_index(distinct: DataFrame) -> Broadcast:
    """An index for each length of vector, fitted on a bounded sample.

    The number of lists follows the number of vectors, up to ``MOST_LISTS``;
    the sample has 16 vectors a list and at least ``LEAST_SAMPLE``.
    """
    count = distinct.count()
    lists = min(max(count // LIST_SIZE, 1), MOST_LISTS)
    rows = distinct.orderBy(F.xxhash64("node")).limit(max(LEAST_SAMPLE, 16 * lists)).select(unit_vector("vector").alias("unit"))
    rows = rows.toArrow()
    sizes = rows.column("unit").combine_chunks().value_lengths().to_numpy()
    found = {}
    for size in np.unique(sizes):
        own = rows.column("unit").filter(pa.array(sizes == size)).combine_chunks()
        found[int(size)] = build_index(own.flatten().to_numpy().reshape(-1, size), lists)
    return distinct.sparkSession.sparkContext.broadcast(found)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def bytes_of(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """Binary values of one length as rows of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(rows, -1)


def coded(distinct: DataFrame, index: Broadcast, radius: float, reach: float) -> DataFrame:
    """``distinct`` with each vector's ``home`` list, the lists it is ``sought`` in (a bit
    for each list), its ``code`` and the ``error`` of that code.  Vectors of a
    length that the index has not seen share one list."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                points = matrix(scaled(own.column("vector")), size)
                centres, parts, words = index.value.get(int(size)) or build_index(np.zeros((1, size)), 1)
                home = nearest(points, centres)
                rest = points - centres[home]
                codes = np.stack([nearest(rest[:, p], w) for p, w in zip(parts, words, strict=True)], 1).astype(np.uint8)
                for k, (part, word) in enumerate(zip(parts, words, strict=True)):
                    rest[:, part] -= word[codes[:, k]]
                search = lists_to_search(points, centres, radius, reach)
                search[np.arange(len(home)), home] = True
                yield pa.record_batch(
                    {
                        **{c: own.column(c) for c in ("node", "copies", "vector")},
                        "size": np.full(len(home), size, np.int32),
                        "home": home.astype(np.int32),
                        "sought": pa.array([bits.tobytes() for bits in np.packbits(search, axis=1)], pa.binary()),
                        "code": pa.array([c.tobytes() for c in codes], pa.binary()),
                        "error": np.linalg.norm(rest, axis=1),
                    }
                )

    kind = distinct.schema["vector"].dataType.simpleString()
    return distinct.select("node", "copies", "vector").mapInArrow(
        code, f"node long, copies long, vector {kind}, size int, home int, sought binary, code binary, error double"
    )


def search_block(rows: pa.Table, index: Index | None, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of a block whose cosine is ``least`` or more, each pair of vectors
    in one block and once."""
    size = rows.column("size")[0].as_py()
    points = matrix(scaled(rows.column("vector").combine_chunks()), size)
    home, part, error = (rows.column(c).to_numpy() for c in ("home", "part", "error"))
    low, high = (rows.column(c)[0].as_py() for c in ("low", "high"))
    centres, _, words = index or build_index(np.zeros((1, size)), 1)
    codes = bytes_of(rows.column("code"), len(home))
    sought = np.ascontiguousarray(bytes_of(rows.column("sought"), len(home)).T)
    seeks = lambda row, searched: sought[searched >> 3, row] & (128 >> (searched & 7)) != 0
    short, error = points.astype(np.float32), error.astype(np.float32)
    everyone = np.arange(len(home))
    for this in np.unique(home):
        seekers, at_home = everyone[seeks(everyone, this)], np.flatnonzero(home == this)
        # Vectors of one part meet in the block of that part alone.
        for mine, other in {(low, high), (high, low)}:
            members, visitors = at_home[part[at_home] == other], seekers[part[seekers] == mine]
            stand_for = centres[this] + np.concatenate([w[codes[members, k]] for k, w in enumerate(words)], axis=1)
            stand_for, enough = stand_for.astype(np.float32).T, np.float32(least - ROUNDING) - error[members]
            step = max(1, AT_ONCE // max(1, len(members)))
            for begin in range(0, len(visitors) if len(members) else 0, step):
                some = visitors[begin : begin + step]
                left, right = np.nonzero(short[some] @ stand_for >= enough)
                left, right = some[left], members[right]
                # Two of one list meet twice here; others may meet in the list that is home to the first.
                once = np.where(home[left] == this, left < right, (this < home[left]) | ~seeks(right, home[left]))
                left, right = left[once], right[once]
                for i in range(0, len(left), EXACT_AT_ONCE):
                    a, b = left[i : i + EXACT_AT_ONCE], right[i : i + EXACT_AT_ONCE]
                    linked = np.einsum("ij,ij->i", points[a], points[b]) >= least
                    yield a[linked], b[linked]


def links_between(rows: DataFrame, index: Broadcast, least: float) -> DataFrame:
    """Links of ``coded`` vectors: rows with ``links`` count what ``a`` is linked to,
    rows with ``b`` join all that is linked within a block."""
    keys = ["size", "low", "high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches, keys):
            for start, stop in zip(first, [*first[1:], table.num_rows], strict=True):
                block = table.slice(start, stop - start)
                node, copies = (block.column(c).to_numpy() for c in ("node", "copies"))
                links = np.zeros(len(node), np.int64)
                a = b = np.empty(0, np.int64)
                new, waiting = [], 0
                for left, right in search_block(block, index.value.get(block.column("size")[0].as_py()), least):
                    np.add.at(links, left, copies[right])
                    np.add.at(links, right, copies[left])
                    new.append((left, right))
                    waiting += len(left)
                    if waiting > len(node):
                        a, b = joined(a, b, new)
                        new, waiting = [], 0
                a, b = joined(a, b, new)
                some = np.flatnonzero(links)
                none = np.zeros(len(a), np.int64)
                yield pa.record_batch(
                    {
                        "a": np.concatenate([node[some], node[a]]),
                        "b": pa.array(np.concatenate([node[some], node[b]])),
                        "links": np.concatenate([links[some], none]),
                    }
                )

    in_part = min(-(-rows.count() // PARTS), MOST_IN_PART)
    return pair_blocks(rows, ["size"], "node", max(in_part, 1)).mapInArrow(search, "a long, b long, links long")


def joined(a: np.ndarray, b: np.ndarray, new: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that join what (a, b) and the ``new`` ones join."""
    return stars(np.concatenate([a, *(left for left, _ in new)]), np.concatenate([b, *(right for _, right in new)]))


def scaled(vectors: pa.Array) -> pa.Array:
    """Vectors in double precision at length one; null for those without direction."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    values = pc.fill_null(vectors.flatten(), np.nan).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    # Scaling by the largest component first keeps squares within range.
    largest = np.zeros(len(sizes))
    np.maximum.at(largest, row, np.abs(values))
    sound = (largest > 0) & np.isfinite(largest)
    with np.errstate(all="ignore"):
        values = values / largest[row]
        values /= np.sqrt(np.bincount(row, values**2, len(sizes)))[row]
    ends = np.concatenate([[0], np.cumsum(np.where(sound, sizes, 0))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[sound[row]]), mask=pa.array(~sound))


unit_vector = F.arrow_udf(scaled, ArrayType(DoubleType()))


def near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.9,
    reach: float = 3.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows found with a cosine of ``least_cosine``
    or more, ``component_id`` is the smallest id reachable over such links and
    ``kept`` marks the rows that bear it.  No link below the limit is
    returned; ``reach`` sets how many lists are searched and so how few links
    are missed.  Vectors that are null, empty, zero, or have null or
    non-finite components link with nothing, nor do vectors of different
    lengths.  Equal vectors are searched for once.  A row with a null id is
    kept with a null component unless it is linked to one that has an id.
    Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    unit = unit_vector("vector")
    rows = rows.withColumn("unit", unit).withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit")))
    distinct = saved(
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")),
        "distinct-vectors",
    )
    index = learn_index(distinct)
    radius = float(np.sqrt(2 - 2 * least_cosine))
    lists = saved(coded(distinct, index, radius, reach), "vector-lists")
    links = saved(links_between(lists, index, least_cosine), "vector-links")
    counts = links.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    first = distinct.select("node", "first")
    roots = saved(connected_components(links.where("links = 0").select("a", "b")).join(first, "node"), "vector-roots")
    lowest = roots.groupBy("root").agg(F.min("first").alias("lowest"))
    named = saved(
        distinct.select("node", "first", "copies")
        .join(counts, "node", "left")
        .join(roots.join(lowest, "root").select("node", "lowest"), "node", "left")
        .select(
            "node",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("lowest", "first").alias("component_id"),
        ),
        "named-vectors",
    )
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
