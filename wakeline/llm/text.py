"""Words, shingles and their 64-bit hashes for whole Arrow batches of text.

A word is a run of characters other than the ASCII blanks 0x20 and 0x09-0x0D.
UTF-8 uses those bytes for nothing else, so everything here works on the bytes
of a batch at once instead of on one string at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x5851F42D4C957F2D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x.astype(np.uint64) + _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


IS_BLANK = np.zeros(256, dtype=bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_CODES = mix(np.arange(256))
_CODES[IS_BLANK] = 0
_FOLDED = _CODES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, row after the last, bytes, offset of each text and of
    the end). Null texts are empty; a text longer than the limit is one run.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False,
                also: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, and where the words of each text begin (and end).

    ``also`` marks bytes, none of them blank, that begin a word without a blank before them.
    """
    blank = IS_BLANK[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[firsts] = ~blank[firsts]
    if also is not None:
        begins |= also
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty(0, np.uint64), at, np.zeros(len(bounds), np.int64)
    depth = np.arange(len(data)) - at[np.maximum(np.cumsum(begins) - 1, 0)]
    np.maximum(depth, 0, out=depth)
    powers = np.cumprod(np.full(int(depth.max()) + 1, _STEP))
    terms = (_FOLDED if fold_case else _CODES)[data] * powers[depth]
    return mix(np.add.reduceat(terms, at)), at, np.searchsorted(at, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's runs begin.

    A text with fewer words, but at least one, has a single run: all of them.
    """
    counts = np.diff(bounds)
    runs = np.zeros(len(words), np.uint64)
    used = np.arange(len(words)) + width <= np.repeat(bounds[1:], counts)
    for size in range(width, 0, -1):
        at = np.flatnonzero(used) if size == width else bounds[:-1][counts == size]
        folded = np.full(len(at), size, np.uint64)
        for k in range(size):
            folded = folded * _STEP + words[at + k]
        runs[at] = mix(folded)
        used[at] = True
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return runs[used], np.concatenate([[0], np.cumsum(per_text)])


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 where it has none."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
