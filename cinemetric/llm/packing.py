"""Packing documents into sequences of bounded length by minimum bin slack.

Only the number of pieces of each length matters for the packing, and there are
at most as many lengths as a sequence has tokens. For each sequence, a bitset
dynamic program over the available lengths finds the fullest combination that
holds the longest piece left. It is used as often as the pieces allow. The
tasks then look up the place of each piece by its number within its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.llm.tables import stored
from cinemetric.llm.tokens import tokenizer_json, word_encoder

CAPACITY = 4096
END_ID = 1
#: Up to this many pairs of task and length, at 16 bytes, are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
_BATCH_ROWS = 2000


def fullest(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """The lengths, with repeats, whose sum comes closest to room without passing it."""
    reach, steps, goal = 1, [], 1 << room
    mask = (1 << (room + 1)) - 1
    for length in lengths:
        for _ in range(min(counts[length], room // length) if length <= room else 0):
            grown = (reach | reach << length) & mask
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
            if reach & goal:
                break
        if reach & goal:
            break
    left, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first number, uses, per sequence, first sequence, offset).

    The pieces of a length are numbered from 0. Those from the first number on
    go to uses consecutive sequences, so many to each, side by side from offset.
    """
    counts = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(counts, 0)
    lengths = sorted(counts, reverse=True)
    plan, sequence = [], 0
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        pattern = [longest, *fullest(lengths, counts, capacity - longest)]
        counts[longest] += 1
        per = {length: pattern.count(length) for length in dict.fromkeys(pattern)}
        uses = min(counts[length] // n for length, n in per.items())
        offset = 0
        for length, n in per.items():
            plan.append((length, used[length], uses, n, sequence, offset))
            used[length] += uses * n
            counts[length] -= uses * n
            offset += length * n
        sequence += uses
        lengths = [length for length in lengths if counts[length]]
    return plan


def _cut(definition: str, capacity: int, end_id: int):
    """Tokenize documents and cut the long ones; number the pieces of a length within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = word_encoder(definition), np.zeros(capacity + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH_ROWS):
                batch = whole.slice(at, _BATCH_ROWS)
                rows = []
                for row, ids in enumerate(encoder.encode(batch.column("text"), end_id)):
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        length = len(part) // 4
                        rows.append((row, piece, start // 4, length, zlib.crc32(part), int(seen[length]), part))
                        seen[length] += 1
                row, piece, start, length, crc, number, part = zip(*rows)
                values = np.frombuffer(b"".join(part), dtype="<i4")
                offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(crc, pa.int64()),
                        pa.array(np.full(len(row), task, dtype=np.int32)),
                        pa.array(number, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number", "ids"],
                )
        encoder.forget()

    return run


def _place(plan: list[tuple[int, int, int, int, int, int]]):
    """A function of length and number columns that gives each piece's sequence and its offset there."""
    table = np.array(sorted(plan), dtype=np.int64).reshape(-1, 6)
    span = int(table[:, 1].max(initial=0) + (table[:, 2] * table[:, 3]).max(initial=0)) + 1
    firsts = table[:, 0] * span + table[:, 1]

    def places(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        row = table[np.searchsorted(firsts, length * span + number, side="right") - 1]
        use, place = np.divmod(number - row[:, 1], row[:, 3])
        found = [pa.array(row[:, 4] + use), pa.array(row[:, 5] + place * length)]
        return pa.StructArray.from_arrays(found, names=["sequence_id", "offset"])

    return F.arrow_udf(places, "sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its text's ids and end_id; a null or empty text is end_id
    alone. Only documents above capacity are cut, into full pieces and a rest.
    Each row of docs is packed, also if it repeats a doc_id or has none. An
    empty table gives no pieces. tokenizer is the path of a tokenizer file.
    with_ids adds the piece's token ids, which are stored in any case.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(
        docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
            _cut(tokenizer_json(tokenizer), capacity, end_id),
            f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, number long, ids array<int>",
        ),
        "pieces",
    )
    by_task = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    if by_task.count() <= BROADCAST_ROWS:
        bases = F.broadcast(bases)
    own = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    number = (F.col("number") + F.col("base")).alias("number")
    numbered = pieces.select(*own, "task", "number").join(bases, ["length", "task"]).select(*own, number)
    # Only lengths and numbers go to Python; the token ids stay in the JVM.
    placed = numbered.withColumn("_place", _place(plan_sequences(counts, capacity))("length", "number"))
    return placed.select(*own, "_place.sequence_id", "_place.offset")
