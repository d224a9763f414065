"""Vectorised word and shingle hashes of whole Arrow string columns.

Words are the runs of bytes other than space and U+0009 to U+000D. A text is
hashed straight from its UTF-8 buffer with a rolling polynomial modulo 2**64,
so no Python string is made per word. Buffers are worked through in slices of
about a megabyte that end at white space, which bounds memory for long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, SLICE_BYTES + 1)
            inverse = pow(_BASE, -1, 1 << 64)
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_POWERS = _Powers()


@dataclass
class Words:
    """The words of a batch: one hash each, and where each row's words begin."""

    hashes: np.ndarray
    chars: np.ndarray
    first: np.ndarray  # rows + 1 entries

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the rows' offsets; null rows are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]] if len(offsets) else raw[:0], offsets - offsets[0]


def words(column: pa.Array, fold_case: bool, count_chars: bool = False) -> Words:
    """Hash every word of every row; fold_case treats A-Z as a-z."""
    raw, offsets = text_buffer(column)
    starts, hashes, chars = [], [], []
    row_starts = np.zeros(len(raw) + 1, dtype=bool)
    row_starts[offsets] = True
    at = 0
    while at < len(raw):
        end = min(at + SLICE_BYTES, len(raw))
        while end < len(raw) and not (_WHITE[raw[end]] or row_starts[end]):
            end += 1
        part, breaks = raw[at:end], row_starts[at : end + 1]
        solid = ~_WHITE[part]
        before = np.concatenate(([False], solid[:-1]))
        after = np.concatenate((solid[1:], [False]))
        begin = np.flatnonzero(solid & (~before | breaks[:-1]))
        stop = np.flatnonzero(solid & (~after | breaks[1:]))
        _POWERS.reach(len(part) + 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_CODES[fold_case][part] * _POWERS.up[: len(part)], out=total[1:])
        hashes.append(mix((total[stop + 1] - total[begin]) * _POWERS.down[begin]))
        starts.append(begin + at)
        if count_chars:
            points = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))
            chars.append(points[stop + 1] - points[begin])
        at = end
    start = np.concatenate(starts) if starts else np.empty(0, dtype=np.int64)
    return Words(
        np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64),
        np.concatenate(chars) if chars else np.empty(0, dtype=np.int64),
        np.searchsorted(start, offsets),
    )


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of size consecutive words."""
    n = len(hashes) - size + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(size if n > 0 else 0):
        total = (total + hashes[k : k + n]) * np.uint64(_BASE | 1)
    return mix(total)


def shingle_sets(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each row, end to end, and the rows' offsets.

    A row with fewer words than size has its whole word sequence as its one
    shingle; a row without words has none.
    """
    runs = windows(found.hashes, size)
    sets, sizes = [], np.zeros(len(found.first), dtype=np.int64)
    for row, (lo, hi) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
        if hi - lo >= size:
            own = np.unique(runs[lo : hi - size + 1])
        elif hi > lo:
            own = windows(found.hashes[lo:hi], hi - lo) ^ np.uint64(hi - lo)
        else:
            continue
        sets.append(own)
        sizes[row + 1] = len(own)
    return (np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)), np.cumsum(sizes)
