"""Groups of rows for pairwise work: split when large, whole when handed out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import saved


def pair_blocks(rows: DataFrame, keys: list[str], spread_by: str, block: int = 1024) -> DataFrame:
    """Lay out groups of two rows or more so that every pair of a group meets.

    A group is dealt into parts of about ``block`` rows, and each row goes to
    one block for every part of its group, so a block (``keys``, ``low``,
    ``high``) holds at most two parts whatever the size of the group.  Rows of
    one ``part`` meet in several blocks, of which one has ``low`` = ``high``.
    The result is partitioned by block and sorted by it.
    """
    sizes = saved(rows.groupBy(*keys).count().where("count > 1"), "group-sizes")
    parts = F.ceil(F.col("count") / F.lit(block)).cast("int")
    dealt = rows.join(sizes, keys).select(
        *rows.columns, parts.alias("parts"), F.pmod(F.xxhash64(spread_by), parts).cast("int").alias("part")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    met = dealt.select(*rows.columns, "part", other).select(
        *rows.columns,
        "part",
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
    )
    block_key = [*keys, "low", "high"]
    return met.repartition(*block_key).sortWithinPartitions(*block_key)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Recut sorted batches so that no group spans two, with each group's first row.

    The keys are integer columns without nulls.
    """
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        first = _first_rows(held, keys)
        if len(first) > 1:
            yield held.slice(0, first[-1]).combine_chunks(), first[:-1]
            held = held.slice(first[-1])
    if held is not None:
        yield held.combine_chunks(), _first_rows(held, keys)


def _first_rows(table: pa.Table, keys: list[str]) -> np.ndarray:
    differs = np.ones(table.num_rows, bool)
    differs[1:] = False
    for key in keys:
        values = table.column(key).to_numpy()
        differs[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(differs)


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that join what the links (left, right) join.

    Each node but the smallest of its component gets one link, to the smallest.
    """
    nodes, flat = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = flat[: len(left)], flat[len(left) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        hooked = label.copy()
        np.minimum.at(hooked, label[a], low)
        np.minimum.at(hooked, label[b], low)
        while not np.array_equal(hooked, deeper := hooked[hooked]):
            hooked = deeper
        if np.array_equal(hooked, label):
            break
        label = hooked
    own = label != np.arange(len(nodes))
    return nodes[own], nodes[label[own]]
