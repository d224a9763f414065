"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to rows labelled documents outside the held-out fold, as doc_id and label (0 or 1).

    They are those with the smallest hashes of doc_id. A doc_id with several
    labels takes the largest. The table is small enough to broadcast.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    one = known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    return F.broadcast(one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
