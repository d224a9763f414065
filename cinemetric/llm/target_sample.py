"""Drawing documents that resemble a target text collection, by importance resampling.

The features of a text are its words and pairs of neighbouring words, hashed into
buckets by CRC-32 (see position_crc). Features are counted over all documents and
over all target texts. A bucket's gain is the logarithm of how much more frequent
it is in the target, and a document's weight is the mean gain of its features.
Gumbel noise on the weights turns picking the highest scores into a draw without
replacement. The noise depends on the seed and the doc_id alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.llm.position_crc import word_features
from cinemetric.llm.tables import stored

BUCKETS = 10_000
MIN_WORDS = 20
KEEP_PERCENT = 25
SEED = 7
#: Gains, weights and scores are whole thousandths of a natural logarithm.
UNITS = 1000
_BATCH_ROWS = 2000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH_ROWS):
            yield batch.slice(at, _BATCH_ROWS)


def _count(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in _slices(batches):
            for crc, _ in word_features(batch.column("text")):
                counts += np.bincount(crc % buckets, minlength=buckets)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    text = texts.select(F.col("text").cast("string").alias("text"))
    table = text.mapInArrow(_count(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)  # the table has at most one row per bucket
    counts[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's share of the target over its share of the corpus, with one feature added to each."""
    of_corpus, of_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [
            math.floor(UNITS * math.log((t + 1.0) * of_corpus / ((s + 1.0) * of_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        dtype=np.int64,
    )


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            n, total = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(2))
            for crc, row in word_features(batch.column("text")):
                n += np.bincount(row, minlength=batch.num_rows)
                # Sums of whole numbers below 2**53 are exact.
                total += np.bincount(row, gains[crc % len(gains)], batch.num_rows).astype(np.int64)
            weight = total // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(weight)], names=["doc_id", "n_features", "weight"]
            )

    return run


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """A Gumbel variate in whole units, from the first 32 bits of a digest of seed and doc_id."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-UNITS * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0)))).cast("long")


def rank_highest(scored: DataFrame, eligible: Column, keep_percent: float) -> DataFrame:
    """Add rank, from 1, to the keep_percent of the eligible rows with the highest score; ties go to smaller doc_ids.

    Scores are whole numbers in a range that doesn't grow with the table, so the
    number of rows of each score is a small table. It says where the draw ends and
    which rank each score begins with; only rows of one score are sorted together.
    """
    sizes = scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("_n").over(Window.partitionBy())
    firsts = sizes.select("score", (upto - F.col("_n")).alias("_before"), F.floor(total * keep_percent / 100).alias("_k"))
    marked = scored.withColumn("_open", F.coalesce(eligible, F.lit(False)))
    marked = marked.join(F.broadcast(firsts.where("_before < _k")), "score", "left")
    inside = F.col("_open") & F.col("_k").isNotNull()
    order = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    place = (F.col("_before") + F.row_number().over(order)).cast("long")
    drawn = marked.where(inside).withColumn("rank", F.when(place <= F.col("_k"), place))
    rest = marked.where(~inside).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select(*scored.columns, "rank")


def sample_towards(
    docs: DataFrame,
    target: DataFrame,
    keep_percent: float = KEEP_PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Return doc_id, n_features, weight, score and rank for each row of docs(doc_id, text).

    Of the documents with at least min_words words, keep_percent are drawn; they
    have a rank from 1, by falling score. Words are runs of letters and digits,
    where A-Z count as a-z and every character outside ASCII as a letter. A null,
    empty or wordless text has no features and weight 0, and is never drawn. Rows
    that repeat a doc_id share its noise and are ranked one by one; rows without
    one draw as if it were empty, and lose ties. With an empty target every
    bucket's gain says only how rare it is. Empty docs give an empty result.
    Columns other than doc_id and text are neither read nor returned.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    weighed = texts.mapInArrow(_weigh(gains), f"doc_id {kind}, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scores")
    enough = F.col("n_features") >= 2 * min_words - 1  # n words make n - 1 pairs
    return rank_highest(scored, enough, keep_percent)


def drawn_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id has a rank in sample, with all their columns."""
    return docs.join(sample.where("rank is not null").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)
