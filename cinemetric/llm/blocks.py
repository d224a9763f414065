"""Comparing all rows of a key with each other in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2000
EDGES = "a long, b long"


def deal_blocks(df: DataFrame, key: str, size: str, id_col: str) -> DataFrame:
    """Deal the rows of a key out to blocks and send each row to all meetings of its block.

    size holds the number of rows of the key. A key of at most BLOCK_ROWS rows
    has one block that meets itself. Any two rows of a key share at least one
    value of the new column meeting; block says which block a row is from.
    """
    blocks = F.ceil(F.col(size) / F.lit(BLOCK_ROWS)).cast("long")
    dealt = df.withColumns({"_blocks": blocks, "block": F.pmod(F.xxhash64(id_col), blocks)})
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    pair = F.greatest("block", "_other") * F.col("_blocks") + F.least("block", "_other")
    return met.withColumn("meeting", F.xxhash64(key, pair)).drop("_blocks", "_other", size)


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split a partition that is sorted by meeting into its meetings."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        meeting = batch.column("meeting").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(meeting)) + 1).tolist(), len(meeting)]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if held and lo < hi and held[-1].column("meeting")[0].as_py() != meeting[lo]:
                yield pa.Table.from_batches(held)
                held = []
            if lo < hi:
                held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def roots(n: int, linked_to: Callable[[int], np.ndarray]) -> np.ndarray:
    """Walk a graph of n nodes, where linked_to(i) masks i's neighbours. Returns each node's root."""
    root = np.full(n, -1, dtype=np.int64)
    for start in range(n):
        if root[start] >= 0:
            continue
        root[start] = start
        frontier = [start]
        while frontier:
            fresh = np.flatnonzero(linked_to(frontier.pop()) & (root < 0))
            root[fresh] = start
            frontier.extend(fresh.tolist())
    return root


def ties(ids: np.ndarray, blocks: np.ndarray, linked_to: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Few edges that connect what a meeting's links connect; ids must ascend.

    Where a block meets itself, each row is tied to the smallest id it can reach.
    Where two blocks meet, ties within a block are known from there, so only the
    smallest ids of the blocks' own groups are tied. A group's edges so grow with
    its rows, not with the number of meetings.
    """
    rows: dict[int, np.ndarray] = {}

    def remembered(i: int) -> np.ndarray:
        if i not in rows:
            rows[i] = linked_to(i)
        return rows[i]

    everyone = np.arange(len(ids))
    if (blocks == blocks[0]).all():
        root, heads = roots(len(ids), linked_to), everyone
    else:
        own = roots(len(ids), lambda i: remembered(i) & (blocks == blocks[i]))
        root, heads = roots(len(ids), remembered), np.flatnonzero(own == everyone)
    tied = heads[root[heads] != heads]
    return ids[root[tied]], ids[tied]


def edge_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    empty = [np.empty(0, dtype=np.int64)]
    a, b = (np.concatenate([x[k] for x in found] or empty) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
