"""Words of many texts at once, as numpy arrays of hashes.

The operators that run in Python workers hand a slice of texts to these helpers, which never
loop over words or characters. Slices are bounded in bytes, so that memory doesn't depend on how
Spark batches the rows; one text longer than the bound is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass(frozen=True)
class Words:
    """Words in the order of the texts: text number, hash, and place in ``data``."""

    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    last: np.ndarray  # excluded
    data: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        number = size.cumsum(dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1), len(number)]
        for first, end in zip(cuts, cuts[1:]):
            if end > first:
                yield batch.slice(first, end - first)


def with_columns(batch: pa.RecordBatch, columns: dict[str, object]) -> pa.RecordBatch:
    """``batch`` with more columns after its own."""
    return pa.RecordBatch.from_pydict(dict(zip(batch.schema.names, batch.columns)) | columns)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit of the input moves every bit of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: list[str | None], separators: np.ndarray = SPACES, lower: bool = True) -> Words:
    """The runs of bytes between ``separators`` (which include the line break) of each text.

    Null texts have no words. With ``lower``, A-Z count as a-z.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = b"\n".join(raw) + b"\n"
    data = np.frombuffer(joined.translate(LOWER) if lower else joined, np.uint8)
    inside = ~separators[data]
    before = np.concatenate([[False], inside[:-1]])
    first, last = np.flatnonzero(inside & ~before), np.flatnonzero(~inside & before)
    if not len(first):
        none = np.empty(0, np.int64)
        return Words(none, none.astype(np.uint64), none, none, data)
    at = np.arange(first[0], len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    factor = mix(np.arange(1, int((last - first).max()) + 1, dtype=np.uint64)) | np.uint64(1)
    tail = inside[first[0]:]
    value = np.zeros(len(at), np.uint64)
    value[tail] = (data[first[0]:][tail].astype(np.uint64) + np.uint64(1)) * factor[at[tail]]
    hashes = mix(np.add.reduceat(value, first - first[0]) + (last - first).astype(np.uint64))
    ends = np.cumsum([len(r) + 1 for r in raw])
    return Words(np.searchsorted(ends, first, side="right"), hashes, first, last, data)


def bounds(sorted_groups: np.ndarray, n: int) -> np.ndarray:
    """Where each group 0 to n - 1 starts in a sorted array, and its end: n + 1 positions."""
    return np.searchsorted(sorted_groups, np.arange(n + 1))
