"""Arrow text columns as flat byte arrays, and vectorised hashes of their words and lines.

Tasks work on slices of a few megabytes, so memory does not depend on how many
rows a batch holds. A text longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
#: Bytes that are hashed at a time.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: A random number for each byte; ASCII capitals share that of their small letter.
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_CODES = _CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` text bytes, or one row."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def flat_utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the column, and where each text begins; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds, none of which crosses a text's bounds."""
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    after = np.concatenate((inside[1:], [False])) if n else inside
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes, from differences of running sums.

    Spans are in order and don't overlap. Equal bytes have equal hashes wherever they stand.
    """
    codes = FOLDED_CODES if fold_case else _CODES
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        size = int(ends[j - 1] - base)
        up, down = _powers(1 << max(20, size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[raw[base : base + size]] * up[:size], out=sums[1:])
        begin = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[begin]) * down[begin]
        i = j
    return mix(out)


def run_hashes(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of neighbouring hashes, from ``first`` up to ``end``. Runs may overlap."""
    up, down = _powers(1 << max(20, len(hashes).bit_length()))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(_BASE)) * up[: len(hashes)], out=sums[1:])
    return mix((sums[end] - sums[first]) * down[first])


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order and without regard to ASCII case, and the index of each text's first word."""
    starts, ends = spans(~SPACES[raw], bounds)
    return span_hashes(raw, starts, ends, fold_case=True), np.searchsorted(starts, bounds)
