"""Whitening of embeddings with the covariance of their distinct vectors.

Embeddings are first rounded to a grid, so that equal vectors can be grouped. The
covariance is fitted on the groups, each with the weight one or with its number
of copies, as centred matrix products per task that are summed up. Each distinct
vector is then projected on the leading components once, and all its copies get
the result by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.tables import stored

GRID = 256
COMPONENTS = 4
#: Largest grid value; sums over a batch of such vectors still fit 64 bits.
_LARGEST = float(1 << 48)


@dataclass
class Whitening:
    """A fitted transform: fit size, sums per dimension, components as columns and their eigenvalues."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def _to_grid(grid: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, sizes = [], [], []
            for row, vector in enumerate(batch.column("embedding")):
                values = vector.values
                if values is None or not len(values) or values.null_count:
                    continue
                scaled = np.floor(values.to_numpy(zero_copy_only=False).astype(np.float64) * grid)
                if np.abs(scaled).max() <= _LARGEST:  # false for infinite values and NaN too
                    ids.append(row)
                    keys.append(scaled.astype("<i8").tobytes())
                    sizes.append(len(scaled))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(ids, pa.int64())), pa.array(keys, pa.binary()), pa.array(sizes, pa.int32())],
                names=["vec_id", "x", "dims"],
            )

    return run


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), dtype=kind).reshape(len(rows), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted sum of each dimension; whole numbers are summed exactly."""
    for batch in batches:
        if batch.num_rows:
            x, weight = _matrix(batch.column("x"), "<i8"), batch.column("weight").to_numpy()
            total = weight @ x
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["dim", "total"])


def _products(centre: np.ndarray, column: str, kind: str):
    """Weighted product of the centred vectors with themselves, summed over a task: one row per pair of dimensions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if batch.num_rows:
                moved = _matrix(batch.column(column), kind) - centre
                total += (moved * batch.column("weight").to_numpy()[:, None]).T @ moved
        a, b = np.triu_indices(len(centre))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b])], names=["a", "b", "total"])

    return run


def covariance(groups: DataFrame, n: int, centre: np.ndarray, column: str = "x", kind: str = "<i8") -> np.ndarray:
    """Covariance with divisor n of groups(column, weight) around centre; its size depends on the dimensions alone."""
    parts = groups.select(column, "weight").mapInArrow(_products(centre, column, kind), "a long, b long, total double")
    table = parts.groupBy("a", "b").agg(F.sum("total").alias("total")).toArrow()
    found = np.zeros((len(centre), len(centre)))
    a, b, total = (table.column(c).to_numpy() for c in ("a", "b", "total"))
    found[a, b] = found[b, a] = total / n
    return found


def fit_whitening(groups: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on groups(x, weight); None without any row.

    Components are ordered by falling eigenvalue; the largest entry of each is positive.
    """
    n = groups.agg(F.sum("weight")).first()[0]
    if not n:
        return None
    totals = groups.select("x", "weight").mapInArrow(_sums, "dim long, total long").groupBy("dim").agg(
        F.sum("total").alias("total")
    )
    sums = [r["total"] for r in totals.orderBy("dim").collect()]  # one row per dimension
    spread = covariance(groups, n, np.array(sums, dtype=np.float64) / n)
    values, vectors = np.linalg.eigh(spread)
    order = np.argsort(-values, kind="stable")[:components]
    values, vectors = values[order], vectors[:, order]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    # What rounding leaves of a component without any spread isn't a direction to scale up.
    values = np.where(values > 1e-12 * max(values.max(), 0.0), values, 0.0)
    return Whitening(n, sums, vectors, values, float(np.trace(spread)))


def _whiten(fit: Whitening):
    centre = np.array(fit.sums, dtype=np.float64) / fit.n
    flat = fit.eigenvalues == 0
    scaled = np.where(flat, 0.0, fit.components / np.sqrt(np.where(flat, 1.0, fit.eigenvalues)))

    def deviations(x: np.ndarray) -> np.ndarray:
        """Sum over all dimensions of (n * x - S) ** 2, in Python's whole numbers where 64 bits may not do."""
        bound = fit.n * int(np.abs(x).max()) + max(map(abs, fit.sums))
        kind = np.int64 if bound**2 * x.shape[1] < 1 << 63 else object
        return ((x.astype(kind) * fit.n - np.array(fit.sums, dtype=kind)) ** 2).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"), "<i8")
            white = (x - centre) @ scaled
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("x"),
                    batch.column("weight"),
                    pa.array(list(map(str, deviations(x)))),
                    pa.array([row.tobytes() for row in white], pa.binary()),
                    pa.array(white.tolist(), pa.list_(pa.float64())),
                ],
                names=["x", "weight", "deviation", "white", "whitened"],
            )

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS, by_copies: bool = False, grid: int = GRID) -> DataFrame:
    """Return one row per usable row of vectors(vec_id, embedding) with its leading whitened coordinates.

    The columns are vec_id, n, deviation, whitened, explained and identity_error.
    x is floor(grid * embedding). n is the weight of the fit list: the number of
    distinct x or, with by_copies, of all rows. deviation is the text of the
    exact whole number sum((n * x - S) ** 2) with S the sums of the fit list.
    whitened and explained hold one entry per component: the projection of x in
    standard deviations, and the component's share of all variance.
    identity_error is how far the covariance of whitened is from the identity.

    Vectors that are null or empty, hold a null, infinite or NaN entry, or one
    too large for the grid, are left out. So are those of another length than
    most have (the longer one of equally frequent lengths). Components beyond the
    number of dimensions don't exist; along one without variance whitened is 0,
    and identity_error leaves it out. Rows with a null or repeated vec_id are
    returned like all others. Without a usable row the result is empty. Other
    columns are neither read nor returned.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = stored(
        vectors.select("vec_id", "embedding").mapInArrow(_to_grid(grid), f"vec_id {kind}, x binary, dims int"), "grid"
    )
    common = rows.groupBy("dims").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    rows = rows.where(F.col("dims") == (common["dims"] if common else 0)).select("vec_id", "x")
    weight = F.count(F.lit(1)) if by_copies else F.max(F.lit(1).cast("long"))
    groups = stored(rows.groupBy("x").agg(weight.alias("weight")), "vectors")
    fit = fit_whitening(groups, components)
    schema = "x binary, weight long, deviation string, white binary, whitened array<double>"
    if fit is None:
        empty = "n long, deviation string, whitened array<double>, explained array<double>, identity_error double"
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, {empty}")
    white = stored(groups.mapInArrow(_whiten(fit), schema), "whitened")
    size = len(fit.eigenvalues)
    means = white.agg(*(F.sum(F.col("whitened")[k] * F.col("weight")) / fit.n for k in range(size))).first()
    error = np.abs(covariance(white, fit.n, np.array(means, dtype=np.float64), "white", "<f8") - np.eye(size))
    used = fit.eigenvalues > 0
    explained = fit.eigenvalues / fit.trace if fit.trace > 0 else np.zeros(size)
    return rows.join(white.select("x", "deviation", "whitened"), "x").select(
        "vec_id",
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*(F.lit(float(share)) for share in explained)).alias("explained"),
        F.lit(float(error[used][:, used].max(initial=0.0))).alias("identity_error"),
    )
