"""CRC-32 checksums of all words and word pairs of a text column, without a loop over features.

CRC-32 is linear but for a constant that depends on the length alone: the
checksum of a run of bytes is the XOR of one contribution per byte, given by the
byte and its distance from the end of the run, and of that constant. So one
table look-up per byte and one XOR reduction over the runs give all checksums.
Runs longer than the table are folded block by block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cinemetric.llm.wordhash import text_buffer

#: Distances from the end that the table covers.
REACH = 256
#: Bytes of text that are worked on at once; only a longer word makes it more.
SLICE_BYTES = 1 << 18
_SPACE = 0x20


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Contribution of each byte at each distance, and the constant of each length."""
    constants = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], dtype=np.uint32)
    step = np.array([zlib.crc32(bytes([b])) for b in range(256)], dtype=np.uint32) ^ constants[1]
    rows = [step]
    for _ in range(REACH - 1):
        rows.append(step[rows[-1] & 0xFF] ^ (rows[-1] >> 8))
    return np.concatenate(rows), constants


_CONTRIBUTIONS, _CONSTANTS = _tables()

#: Bytes as the features see them: A-Z in lower case; ASCII bytes other than letters and digits part words.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True


def crc_of_long_run(run: np.ndarray) -> int:
    """CRC-32 of a run of any length: each block's XOR takes up the register left by the blocks before it."""
    head = len(run) % REACH
    blocks = run[head:].reshape(-1, REACH)
    distance = np.arange(REACH - 1, -1, -1) * 256
    state = int(np.bitwise_xor.reduce(_CONTRIBUTIONS[distance[REACH - head :] + run[:head]]) ^ _CONSTANTS[head]) ^ 0xFFFFFFFF
    for at in range(0, len(blocks), 1024):
        for own in np.bitwise_xor.reduce(_CONTRIBUTIONS[distance + blocks[at : at + 1024]], axis=1).tolist():
            # The register acts on the block like four more bytes laid over its first four.
            for k in range(4):
                own ^= int(_CONTRIBUTIONS[(REACH - 1 - k) * 256 + (state >> 8 * k & 0xFF)])
            state = own
    return state ^ 0xFFFFFFFF


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a word never spans two rows."""
    starts, stops = [], []
    breaks = np.zeros(len(raw) + 1, dtype=bool)
    breaks[offsets] = True
    for at in range(0, len(raw), SLICE_BYTES):
        end = min(at + SLICE_BYTES, len(raw))
        solid = _IN_WORD[raw[max(at - 1, 0) : end + 1]]
        solid = np.pad(solid, (int(at == 0), int(end == len(raw))))
        inside, cut = solid[1:-1], breaks[at : end + 1]
        starts.append(np.flatnonzero(inside & (~solid[:-2] | cut[:-1])) + at)
        stops.append(np.flatnonzero(inside & (~solid[2:] | cut[1:])) + at + 1)
    empty = np.empty(0, dtype=np.int64)
    return np.concatenate(starts or [empty]), np.concatenate(stops or [empty])


def _pair_text(raw: np.ndarray, first: tuple[int, int], second: tuple[int, int]) -> np.ndarray:
    return np.concatenate((raw[slice(*first)], np.array([_SPACE], dtype=np.uint8), raw[slice(*second)]))


def word_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """CRC-32 of every word and of every two neighbouring words joined by a space, and the row of each.

    The features come in portions, so that memory stays bounded for long texts.
    """
    raw, offsets = text_buffer(column)
    raw = _FOLDED[raw]
    starts, stops = word_bounds(raw, offsets)
    if not len(starts):
        return
    row = np.searchsorted(offsets, starts, side="right") - 1
    lengths = stops - starts
    paired = np.append(row[1:] == row[:-1], False)
    following = np.where(paired, np.append(lengths[1:], 0), 0)  # length of the next word in the row
    cuts = np.searchsorted(stops, np.arange(0, int(stops[-1]) + SLICE_BYTES, SLICE_BYTES), side="right")
    for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if lo == hi:
            continue
        # One more word, if there is one, completes the portion's last pair.
        upto = min(hi + 1, len(starts))
        length, short = lengths[lo:upto], np.minimum(lengths[lo:upto], REACH)
        ends = np.cumsum(short)
        begins = ends - short
        # Words beyond the table's reach are only looked at by their last bytes here and mended below.
        at = np.arange(ends[-1])
        byte = raw[at + np.repeat(stops[lo:upto] - ends, short)]
        place = np.repeat(ends - 1, short) - at
        alone = np.bitwise_xor.reduceat(_CONTRIBUTIONS[place * 256 + byte], begins)
        single = alone ^ _CONSTANTS[short]
        moved = np.minimum(place + np.repeat(following[lo:upto] + 1, short), REACH - 1)
        ahead = np.bitwise_xor.reduceat(_CONTRIBUTIONS[moved * 256 + byte], begins)
        long_words = np.flatnonzero(length[: hi - lo] > REACH)
        for k in long_words.tolist():
            single[k] = crc_of_long_run(raw[starts[lo + k] : stops[lo + k]])
        first = np.flatnonzero(paired[lo:hi])
        total = length[first] + 1 + length[first + 1] if len(first) else first
        gap = _CONTRIBUTIONS[np.minimum(following[lo:hi][first], REACH - 1) * 256 + _SPACE]
        double = ahead[first] ^ gap ^ alone[first + 1] ^ _CONSTANTS[np.minimum(total, REACH)] if len(first) else alone[:0]
        for k in np.flatnonzero(total > REACH).tolist():
            i = lo + int(first[k])
            double[k] = crc_of_long_run(_pair_text(raw, (starts[i], stops[i]), (starts[i + 1], stops[i + 1])))
        yield np.concatenate((single[: hi - lo], double)), np.concatenate((row[lo:hi], row[lo:hi][first]))
