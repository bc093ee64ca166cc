"""Words of many texts at once, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd base for polynomials modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)

ASCII_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but letters and digits.
ASCII_MARKS = bytes(c for c in range(128) if not chr(c).isalnum())


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter unsigned 64-bit values over their whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` or more, kept for the next call."""
    known = _known_powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(1 << 20, count + count // 8), base, np.uint64)
        steps[0] = 1
        known = _known_powers[base] = np.cumprod(steps)
    return known


class Words(NamedTuple):
    """``hashes`` of all words; those of text i lie in ``first[i]:first[i + 1]``.

    ``begin`` and ``end`` are their places in the bytes of all texts together.
    """

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; those that run over
        into the next text mean nothing."""
        count = max(len(self.hashes) - size + 1, 0)
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total = total * np.uint64(BASE) + self.hashes[k : k + count]
        return mix(total)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts together, and where each text begins and the last one ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def words(texts: pa.Array, separators: bytes = ASCII_SPACE) -> Words:
    """Words of each text: the longest runs of bytes other than ``separators``.

    A null text has none.
    """
    data, bounds = text_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, none)
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(BASE, len(data))[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * _powers(UNBASE, len(data))[begin] + (end - begin).astype(np.uint64))
    return Words(hashes, np.searchsorted(begin, bounds), begin, end)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, one row at least."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, stop - start)
