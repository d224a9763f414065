"""Near-duplicate embeddings by comparing all vectors of a label.

Equal vectors are first folded into one that counts for all of them. The vectors
of a label are then dealt out to blocks, and every block is compared with itself
and with every other block by exact cosines. No link is missed, however links are
spread over groups. The work grows with the square of a label's distinct vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.blocks import deal_blocks, meetings, roots
from cinemetric.llm.components import connected_components
from cinemetric.llm.tables import stored

MIN_COSINE = 0.93


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale vectors to length one in double precision; leave out those that have no direction."""
    for batch in batches:
        ids, labels, units = [], [], []
        for vec_id, vector, label in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "embedding", "label"))):
            if vec_id is None or label is None or not vector or None in vector:
                continue
            values = np.array(vector, dtype=np.float64)
            largest = np.abs(values).max()
            if np.isfinite(largest) and largest > 0:
                values = values / largest
                ids.append(vec_id)
                labels.append(f"{label}/{len(vector)}")
                units.append((values / np.linalg.norm(values)).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(labels, pa.string()), pa.array(units, pa.binary())],
            names=["vec_id", "label", "unit"],
        )


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), dtype=np.float64).reshape(len(rows), -1)


def _compare(least: float):
    """Count the vectors that each vector is linked with in a meeting and tie it to its root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in meetings(batches):
            table = table.sort_by("block")
            heads, copies, blocks = (table.column(c).to_numpy() for c in ("head", "copies", "block"))
            units, n = _matrix(table.column("unit")), table.num_rows
            linked = np.zeros((n, n), dtype=bool)
            cut = int(np.searchsorted(blocks, blocks[0], side="right"))
            if cut < n:  # two blocks: pairs within one count where the block meets itself
                linked[:cut, cut:] = units[:cut] @ units[cut:].T >= least
                linked[cut:, :cut] = linked[:cut, cut:].T
            else:
                linked[:] = units @ units.T >= least
                np.fill_diagonal(linked, False)
            counts = np.array([copies[own].sum() for own in linked], dtype=np.int64)
            root = roots(n, linked.__getitem__)
            yield pa.RecordBatch.from_arrays(
                [pa.array(heads), pa.array(heads[root]), pa.array(counts)], names=["head", "root", "n_links"]
            )

    return run


def embedding_duplicates(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each row of vectors(vec_id, embedding, label).

    Vectors are linked when their labels and dimensions agree and their cosine is
    at least least. A vector that is null, zero, or holds a null or non-finite
    component has no links, and neither has one without a label or vec_id.
    component_id is the smallest vec_id reachable over links. vec_id must be
    unique; rows that repeat one get the same result.
    """
    one = vectors.select("vec_id", "embedding", "label").dropDuplicates(["vec_id"])
    units = stored(one.mapInArrow(_unit, "vec_id long, label string, unit binary"), "units")
    equal = units.groupBy("label", "unit").agg(F.min("vec_id").alias("head"), F.count(F.lit(1)).alias("copies"))
    equal = stored(equal, "equal")
    sizes = equal.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    met = deal_blocks(equal.join(sizes, "label"), "label", "size", "head").select(
        "meeting", "block", "head", "copies", "unit"
    )
    compared = met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(
        _compare(least), "head long, root long, n_links long"
    )
    found = stored(compared, "links")
    counts = found.groupBy("head").agg(F.sum("n_links").alias("others"))
    reached = connected_components(found.select(F.col("head").alias("a"), F.col("root").alias("b")))
    known = equal.join(counts, "head").join(reached.withColumnRenamed("id", "head"), "head", "left").select(
        "label",
        "unit",
        (F.col("others") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "head").alias("component"),
    )
    each = units.join(known, ["label", "unit"]).select("vec_id", "n_links", "component")
    return (
        vectors.select("vec_id")
        .join(each, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
