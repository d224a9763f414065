"""Toxicity of whole documents, scored on text that is restored from disguises first.

A logistic model adds up the weights of a document's distinct words. A word's
features are the word itself and its beginnings, so that forms of a known word
are recognised too. Only features that are clearly more frequent in toxic
documents take part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cinemetric.llm import deobfuscation as noise
from cinemetric.llm.labelled import held_out, labelled_sample

SAMPLE_ROWS = 16_000
PREFIXES = (4, 5, 6)
SHORTEST = PREFIXES[0]
MIN_TOXIC_DOCS = 4
MIN_LIFT = 5.0
THRESHOLD = 0.3
CACHED_TOKENS = 300_000
_BATCH_ROWS = 500


@dataclass
class ToxicityModel:
    characters: np.ndarray
    weights: dict[str, float]
    bias: float


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "+" for n in PREFIXES if len(word) > n)]


def _readings(token: str, characters: np.ndarray) -> list[str]:
    """The plain words that a lower-case token stands for."""
    word = noise.core(token)
    if not word:
        return []
    return noise.restore(word, characters).split() if noise.disguised(word) else [word]


def _words(characters: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").fill_null("").to_pylist():
                text = text.lower()
                tokens = {*text.split(), *noise.spaced_words(text)}
                found.append(" ".join(sorted({word for token in tokens for word in _readings(token, characters)})))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found)], names=["label", "words"])

    return run


def _fit(label: np.ndarray, texts: list[str], steps: int = 200) -> tuple[dict[str, float], float]:
    """Choose features by lift and weigh them by logistic regression; texts hold distinct words."""
    counts = []
    for toxic in (0, 1):
        vocabulary: Counter[str] = Counter()
        for row in np.flatnonzero(label == toxic).tolist():
            vocabulary.update(texts[row].split())
        found: Counter[str] = Counter()
        for word, n in vocabulary.items():
            for feature in features(word):
                found[feature] += n
        counts.append(found)
    totals = [max(int((label == k).sum()), 1) for k in (0, 1)]
    chosen = [
        f
        for f, n in sorted(counts[1].items())
        if n >= MIN_TOXIC_DOCS and n / totals[1] >= MIN_LIFT * (counts[0][f] + 0.5) / totals[0]
    ]
    number = {f: k for k, f in enumerate(chosen)}
    stems = {f[:SHORTEST] for f in chosen}
    rows, columns = [], []
    for row, text in enumerate(texts):
        near = [word for word in text.split() if word[:SHORTEST] in stems]
        own = [number[f] for word in near for f in features(word) if f in number]
        rows.extend([row] * len(own))
        columns.extend(own)
    rows, columns = np.array(rows, dtype=np.int64), np.array(columns, dtype=np.int64)
    weights, bias = np.zeros(len(chosen)), float(np.log(totals[1] / totals[0]))
    speed = np.full(len(chosen) + 1, 1e-8)
    for _ in range(steps):
        score = bias + np.bincount(rows, weights=weights[columns], minlength=len(texts))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label
        slope = np.bincount(columns, weights=error[rows], minlength=len(chosen)) + 0.1 * weights
        slope = np.append(slope, error.sum())
        speed += slope**2
        step = 0.5 * slope / np.sqrt(speed)
        weights, bias = weights - step[:-1], bias - float(step[-1])
    return {f: float(w) for f, w in zip(chosen, weights) if abs(w) > 1e-3}, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Count the character model over all docs and fit the word weights on up to sample_rows labelled ones."""
    characters = noise.character_model(docs)
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        labelled_sample(labels, "toxic", sample_rows), "doc_id"
    )
    table = sample.select("label", "text").mapInArrow(_words(characters), "label int, words string").toArrow()
    if not table.num_rows:
        return ToxicityModel(characters, {}, -3.0)
    weights, bias = _fit(table.column("label").to_numpy(), table.column("words").to_pylist())
    return ToxicityModel(characters, weights, bias)


def _score(model: ToxicityModel, columns: list[str]):
    stems = {f[:SHORTEST] for f in model.weights}

    def weigh(token: str) -> float:
        near = [word for word in _readings(token, model.characters) if word[:SHORTEST] in stems]
        return sum(model.weights.get(f, 0.0) for word in near for f in features(word)) if near else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH_ROWS):
                batch = whole.slice(at, _BATCH_ROWS)
                totals = []
                for text in batch.column("text").fill_null("").to_pylist():
                    text = text.lower()
                    tokens = {*text.split(), *noise.spaced_words(text)}
                    if len(known) > CACHED_TOKENS:
                        known.clear()
                    for token in tokens.difference(known):
                        known[token] = weigh(token)
                    totals.append(sum(map(known.__getitem__, tokens)))
                score = 1 / (1 + np.exp(-np.clip(model.bias + np.array(totals), -30, 30)))
                kept = [batch.column(c) for c in columns]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(score)], names=[*columns, "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the given columns, held_out, score and predicted for each row of docs(doc_id, text).

    The score uses nothing but the text. A null or empty text gets the score of a
    document without any suspicious word. Rows with a null or repeated doc_id are
    scored like all others.
    """
    read = docs.select(*dict.fromkeys([*columns, "doc_id", "text"]))
    schema = StructType([*(read.schema[c] for c in columns), StructField("score", DoubleType())])
    scored = read.mapInArrow(_score(model, list(columns)), schema)
    return scored.select(
        *columns,
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
