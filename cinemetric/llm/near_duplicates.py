"""Near-duplicate documents by MinHash signatures and an inverted join on their coordinates.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75. Documents with equal sets are first folded into one
representative. Each representative is posted under every (coordinate, value)
pair of its signature. Similar documents agree on at least MATCHES of the
COORDINATES, so it is enough to merge the postings of a document's rarest pairs:
all but the MATCHES - 1 most frequent ones that it shares with anyone. The long
posting lists are skipped in this way and only looked at through the signatures
themselves, when the agreements of a candidate pair are counted. Groups of
candidates are then linked on their full shingle sets.

Large posting lists and large groups are compared block against block, so that
no task holds more than two blocks. The tasks return only as many edges as it
takes to connect what belongs together, instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm import wordhash
from cinemetric.llm.blocks import EDGES, deal_blocks, edge_batch, meetings, ties
from cinemetric.llm.components import connected_components
from cinemetric.llm.tables import stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: A pair of similarity 0.75 agrees on fewer than MATCHES coordinates once in 200,000 times.
COORDINATES = 40
MATCHES = 17
#: Candidate ids up to this many (16 bytes each) are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
_BATCH_ROWS = 1000

_MULTIPLIERS = wordhash.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield batch.slice(start, _BATCH_ROWS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: number of shingles, two fingerprints of the set, and its signature."""
    for batch in _slices(batches):
        shingles, offsets = wordhash.shingle_sets(wordhash.words(batch.column("text"), fold_case=True), SHINGLE_WORDS)
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        begin = offsets[full]
        prints = np.zeros((2, batch.num_rows), dtype=np.uint64)
        signature = np.zeros((batch.num_rows, COORDINATES), dtype=np.uint32)
        if len(full):
            for k, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
                prints[k, full] = np.add.reduceat(wordhash.mix(shingles ^ np.uint64(salt)), begin)
            for k, multiplier in enumerate(_MULTIPLIERS):
                signature[full, k] = np.minimum.reduceat(shingles * multiplier, begin) >> np.uint64(16)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array(prints[0].view(np.int64)),
                pa.array(prints[1].view(np.int64)),
                pa.array([row.tobytes() for row in signature], pa.binary()),
            ],
            names=["doc_id", "n_shingles", "print_1", "print_2", "signature"],
        )


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and coordinate; the pair is packed into one long."""
    coordinate = np.arange(COORDINATES, dtype=np.int64) << 32
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint32)
        pairs = values.reshape(-1, COORDINATES).astype(np.int64) + coordinate
        ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), COORDINATES)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(pairs.ravel())], names=["doc_id", "pair"])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count agreeing coordinates within each posting list and tie the documents that agree often enough."""
    found = []
    for table in meetings(batches):
        if table.num_rows > 1:
            ids, blocks = (table.column(c).to_numpy() for c in ("doc_id", "block"))
            values = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint32)
            values = np.ascontiguousarray(values.reshape(-1, COORDINATES).T)
            found.append(ties(ids, blocks, lambda i: (values == values[:, i : i + 1]).sum(axis=0) >= MATCHES))
    yield edge_batch(found)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        values, offsets = wordhash.shingle_sets(wordhash.words(batch.column("text"), fold_case=True), SHINGLE_WORDS)
        sets = [values[lo:hi].tobytes() for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "component", "size")), pa.array(sets, pa.binary())],
            names=["doc_id", "component", "size", "shingles"],
        )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the documents of each candidate group on their full shingle sets."""
    found = []
    for table in meetings(batches):
        if table.num_rows < 2:
            continue
        ids, blocks = (table.column(c).to_numpy() for c in ("doc_id", "block"))
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(shingle, kind="stable")
        holders, lists = owner[order], np.concatenate(([0], np.cumsum(np.bincount(shingle))))
        ends = np.cumsum(sizes)

        def linked_to(i: int) -> np.ndarray:
            own = shingle[ends[i] - sizes[i] : ends[i]]
            lengths = lists[own + 1] - lists[own]
            at = np.arange(lengths.sum()) + np.repeat(lists[own] - np.cumsum(lengths) + lengths, lengths)
            common = np.bincount(holders[at], minlength=len(ids))
            return 100 * common >= SIMILAR_PERCENT * (sizes + sizes[i] - common)

        found.append(ties(ids, blocks, linked_to))
    yield edge_batch(found)


def candidate_edges(heads: DataFrame) -> DataFrame:
    """Edges that connect all pairs of heads(doc_id, signature) with at least MATCHES agreements."""
    postings = heads.select("doc_id", "signature").mapInArrow(_post, "doc_id long, pair long")
    lists = postings.groupBy("pair").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = postings.join(lists, "pair").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("size", "pair"))).alias("pairs")  # at most COORDINATES
    )
    merged = (
        shared.where(F.size("pairs") >= MATCHES)
        .select("doc_id", F.slice("pairs", F.lit(1), F.size("pairs") - (MATCHES - 1)).alias("pairs"))
        .join(heads.select("doc_id", "signature"), "doc_id")
        .select("doc_id", "signature", F.explode("pairs").alias("p"))
        .select("doc_id", "signature", "p.pair", "p.size")
    )
    met = deal_blocks(merged, "pair", "size", "doc_id").select("meeting", "block", "doc_id", "signature")
    return met.repartition("meeting").sortWithinPartitions("meeting", "doc_id").mapInArrow(_match, EDGES)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of docs(doc_id, text).

    Words are runs of anything but space and U+0009 to U+000D, with A-Z in
    lower case. A text of one to four words has its whole word sequence as its
    one shingle. A null or wordless text has no shingle and is linked with
    nothing. component_id is the smallest doc_id reachable over links, and kept
    marks that document. Rows that repeat a doc_id are copies of one document
    if their texts agree. Rows without a doc_id are returned as they are, with
    a null component_id, and kept. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(
        texts.mapInArrow(
            _sign, "doc_id long, n_shingles long, print_1 long, print_2 long, signature binary"
        ),
        "signatures",
    )
    known = signed.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy("print_1", "print_2").agg(F.min("doc_id").alias("head"))
    classes = stored(classes, "classes")
    heads = known.join(classes.select(F.col("head").alias("doc_id")).distinct(), "doc_id", "left_semi")
    groups = connected_components(candidate_edges(heads.dropDuplicates(["doc_id"])))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    sized = stored(groups.join(sizes, "component").withColumnRenamed("id", "doc_id"), "groups")
    wanted = F.broadcast(sized) if sized.count() <= BROADCAST_ROWS else sized
    sets = texts.join(wanted, "doc_id").mapInArrow(
        _shingles, "doc_id long, component long, size long, shingles binary"
    )
    met = deal_blocks(sets, "component", "size", "doc_id").select("meeting", "block", "doc_id", "shingles")
    links = met.repartition("meeting").sortWithinPartitions("meeting", "doc_id").mapInArrow(_confirm, EDGES)
    reached = connected_components(links).withColumnRenamed("id", "head")
    named = classes.join(reached, "head", "left").select(
        "print_1", "print_2", F.coalesce("component", "head").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (
        signed.drop("signature")
        .join(named, ["print_1", "print_2"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
