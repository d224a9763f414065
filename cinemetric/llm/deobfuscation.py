"""Restoring words that were disguised with look-alike symbols, separators or repeated letters.

A disguised word is seen as the output of a noisy channel. Its lattice holds,
for each symbol, the letters it may stand for, and lets separators vanish and
long runs of a letter shrink. Runs of two may shrink if most letters are doubled. The Viterbi path through the lattice under a
character trigram model is the restored word. A word of plain letters has a
lattice with one path, so only the others are decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that a symbol may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SEPARATORS = " .-_*~'/\\,:;"
SYMBOLS = 64
_EDGE, _OTHER = 0, 63
_SWAP_COST, _SKIP_COST, _SHRINK_COST, _KEEP_COST = 0.7, 0.3, 0.3, 4.0
_BATCH_ROWS = 500


def symbols(text: str) -> np.ndarray:
    """Character classes: 1-26 a to z, 27-58 U+00E0 to U+00FF, 63 other letters, 0 anything else."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _CLASSES[np.minimum(points, len(_CLASSES) - 1)]


def _classes() -> np.ndarray:
    table = np.full(0x250, _EDGE, dtype=np.int64)
    table[0x100:] = _OTHER
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[0xE0:0x100] = np.arange(27, 59)
    return table


_CLASSES = _classes()


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**3, dtype=np.int64)
    for whole in batches:
        for at in range(0, whole.num_rows, _BATCH_ROWS):
            texts = whole.column("text").slice(at, _BATCH_ROWS).fill_null("").to_pylist()
            codes = symbols("  " + "  ".join(texts).lower() + "  ")
            counts += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=SYMBOLS**3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["trigram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Negative log probability of a character class after two others, counted over all texts."""
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_count_trigrams, "trigram long, n long")
    table = counted.groupBy("trigram").agg(F.sum("n").alias("n")).toArrow()  # at most SYMBOLS ** 3 rows
    counts = np.zeros(SYMBOLS**3)
    counts[table.column("trigram").to_numpy()] = table.column("n").to_numpy()
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = counts.sum(axis=0)
    after = (pairs + 0.1) / (pairs + 0.1).sum(axis=1, keepdims=True)
    smooth = (counts + 20 * after) / (counts.sum(axis=2, keepdims=True) + 20)
    return -np.log(smooth).astype(np.float32)


_RUNS = re.compile(r"(.)\1*", re.S)
_SPACED = re.compile(r"(?<!\S)\S([ \t]{1,3})\S(?:\1\S)+(?![^\s.,;:!?)\]\"'])")
_PUNCTUATION = "\"'.,;:?!()[]{}<>*#&%^~-_=$|/\\"
_TRIPLE = re.compile(r"([^\W\d_])\1\1")


def spaced_words(text: str) -> list[str]:
    """Runs of three or more single characters with equal gaps of up to three spaces, returned with single spaces.

    Punctuation may follow the last character.
    """
    return [" ".join(found[0].split()) for found in _SPACED.finditer(text)]


def stretched(word: str) -> bool:
    """Whether more than half of a word's letters are doubled or repeated further."""
    # Such a word has more than 1.5 letters for each different one, which is quicker to tell.
    if len(word) < 4 or 2 * len(word) <= 3 * len(set(word)):
        return False
    runs = [len(run[0]) for run in _RUNS.finditer(word)]
    return 2 * sum(n > 1 for n in runs) > len(runs) > 1


def core(token: str) -> str:
    """A lower-case token without its outer punctuation; a symbol that opens a word may be a letter."""
    bare = token.strip(_PUNCTUATION)
    at = token.find(bare)
    return token[at - 1] + bare if bare and at > 0 and token[at - 1] in "$!|" and token[:at].strip("$!|") == "" else bare


def disguised(word: str) -> bool:
    """Whether a lower-case word has more than one path through its lattice, and a letter."""
    if word.isalpha():
        return _TRIPLE.search(word) is not None or stretched(word)
    return any(c.isalpha() for c in word) and any(c in LOOK_ALIKES or c in SEPARATORS for c in word)


def restore(word: str, model: np.ndarray) -> str:
    """The most likely plain letters behind a lower-case word; unknown symbols end a word."""
    best: dict[tuple[int, int], tuple[float, str]] = {(_EDGE, _EDGE): (0.0, "")}
    shrinks_from = 2 if stretched(word) else 3
    for run in _RUNS.finditer(word):
        char, length = run[1], len(run[0])
        choices: list[tuple[float, str]] = []
        if char in SEPARATORS:
            choices = [(_SKIP_COST, ""), (_KEEP_COST, " ")]
        else:
            letters = LOOK_ALIKES.get(char, "") or (char if char.isalpha() else " ")
            swap = _SWAP_COST if char in LOOK_ALIKES else 0.0
            for letter in letters:
                if length < shrinks_from:
                    choices.append((swap * length, letter * length))
                else:
                    choices += [(swap + _SHRINK_COST, letter), (swap + 2 * _SHRINK_COST, letter * 2)]
        grown: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, path) in best.items():
            for extra, out in choices:
                x, y, total = a, b, cost + extra
                for code in symbols(out).tolist():
                    total += float(model[x, y, code])
                    x, y = y, code
                if (x, y) not in grown or total < grown[x, y][0]:
                    grown[x, y] = (total, path + out)
        best = grown
    return min((cost + float(model[a, b, _EDGE]), path) for (a, b), (cost, path) in best.items())[1]
