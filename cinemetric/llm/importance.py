"""Choosing documents that resemble good text by importance resampling.

Two generative models over hashed n-grams are counted: one of documents labelled
as good, one of the whole corpus. The n-grams are runs of three bytes, words, and
pairs of words; whether a word repeats the one before it counts besides. The
logarithm of the models' ratio for a document is its importance weight. Adding
Gumbel noise to it and keeping the k largest draws k documents without
replacement with probabilities in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm import wordhash
from cinemetric.llm.labelled import held_out, labelled_sample
from cinemetric.llm.ordered_take import take_in_order
from cinemetric.llm.tables import stored

BUCKETS = 1 << 17
#: Words and their pairs share the upper half of the buckets, below the last two.
_WORDS = BUCKETS // 2
_REPEAT, _CHANGE = BUCKETS - 2, BUCKETS - 1
TARGET_ROWS = 20_000
_BATCH_ROWS = 500


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, and the row of each."""
    raw, offsets = wordhash.text_buffer(texts)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[2:] == row[:-2]
    run = raw.astype(np.int64)
    run = run[:-2] << 16 | run[1:-1] << 8 | run[2:]
    run = (run * 0x2C1B3C6D >> 11) % _WORDS
    found = wordhash.words(texts, fold_case=False)
    word_row = found.row_of_word()
    repeat = np.where(found.hashes[1:] == found.hashes[:-1], _REPEAT, _CHANGE)
    next_to = word_row[1:] == word_row[:-1]
    hashed = np.concatenate((found.hashes, wordhash.windows(found.hashes, 2)[next_to]))
    hashed = (hashed % np.uint64(_WORDS - 2)).astype(np.int64) + _WORDS
    of_pair = word_row[1:][next_to]
    return np.concatenate((run[inside], hashed, repeat[next_to])), np.concatenate((row[2:][inside], word_row, of_pair, of_pair))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH_ROWS):
            yield batch.slice(at, _BATCH_ROWS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus, target = (np.zeros(BUCKETS, dtype=np.int64) for _ in range(2))
    for batch in _slices(batches):
        grams, row = _grams(batch.column("text"))
        corpus += np.bincount(grams, minlength=BUCKETS)
        good = batch.column("good").to_numpy(zero_copy_only=False)
        target += np.bincount(grams[good[row]], minlength=BUCKETS)
    seen = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (seen, corpus[seen], target[seen])], names=["bucket", "corpus", "target"]
    )


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log of target over corpus probability of each bucket; the target is smoothed towards the corpus."""
    marked = docs.select("doc_id", "text").join(good.select("doc_id", F.lit(True).alias("good")), "doc_id", "left")
    counts = marked.select("text", F.coalesce("good", F.lit(False)).alias("good")).mapInArrow(
        _count, "bucket long, corpus long, target long"
    )
    summed = counts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
    corpus, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    table = summed.toArrow()  # at most BUCKETS rows
    at = table.column("bucket").to_numpy()
    corpus[at] += table.column("corpus").to_numpy()
    target[at] += table.column("target").to_numpy()
    expected = corpus / corpus.sum()
    smoothed = (target + BUCKETS * expected) / (target.sum() + BUCKETS)
    return np.log(smoothed / expected).astype(np.float32)


def _weigh(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            grams, row = _grams(batch.column("text"))
            weight = np.bincount(row, weights=ratios[grams], minlength=batch.num_rows).astype(np.float64)
            n = np.bincount(row, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(weight)], names=["doc_id", "n_grams", "log_weight"]
            )

    return run


def resample(
    docs: DataFrame, labels: DataFrame, label: str = "quality", keep_share: float | None = None, seed: int = 29
) -> DataFrame:
    """Return doc_id, held_out, n_grams, log_weight and kept for each row of docs.

    keep_share of the rows are kept; without it, as many as the share of good
    documents among the labelled ones. Null and empty texts have no n-grams and
    the neutral weight 0. Rows that repeat a doc_id get the same noise. Without
    any good label all weights are near 0 and the choice is random. The target
    model is counted over up to TARGET_ROWS labelled documents, the corpus model
    over all texts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = labelled_sample(labels, label, TARGET_ROWS)
    if keep_share is None:
        keep_share = sample.agg(F.avg("label")).first()[0] or 1.0
    ratios = log_ratios(texts, F.broadcast(sample.where("label = 1")))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = F.col("log_weight") - F.log(-F.log(uniform))
    squashed = 0.5 - 0.5 * noisy / (1 + F.abs(noisy))  # the largest comes first, from 0 to 1
    weighed = stored(
        texts.mapInArrow(_weigh(ratios), f"doc_id {kind}, n_grams long, log_weight double").withColumns(
            {"key": squashed, "one": F.lit(1), "all": F.lit(0)}
        ),
        "weights",
    )
    k = round(keep_share * weighed.count())
    budget = docs.sparkSession.range(1).select(F.lit(0).alias("all"), F.lit(k).alias("budget"))
    chosen = take_in_order(weighed, budget, "all", "key", "one", "doc_id")
    return chosen.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_grams", "log_weight", F.col("taken").alias("kept")
    )
