"""Whitening against plain numpy, on made-up vectors with copies and broken rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cinemetric.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def plain(vectors, by_copies):
    x = np.floor(np.array(vectors, dtype=np.float32).astype(np.float64) * 256)
    fit = x if by_copies else np.unique(x, axis=0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:4]
    white = (x - fit.mean(axis=0)) @ parts[:, order] / np.sqrt(values[order])
    exact = [sum((len(fit) * int(v) - int(s)) ** 2 for v, s in zip(row, fit.sum(axis=0))) for row in x]
    return len(fit), exact, white, values[order] / values.sum()


@pytest.mark.parametrize("by_copies", [False, True])
def test_equals_numpy(spark, by_copies):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(0, 1, (400, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist()
    vectors += [vectors[0]] * 200
    broken = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(k, v, "x", "x") for k, v in enumerate([*vectors, *broken])]
    found = {r["vec_id"]: r for r in whiten(spark.createDataFrame(rows, SCHEMA), by_copies=by_copies).collect()}
    n, exact, white, explained = plain(vectors, by_copies)
    assert set(found) == set(range(len(vectors)))
    assert {r["n"] for r in found.values()} == {n} and [int(found[k]["deviation"]) for k in range(len(vectors))] == exact
    got = np.array([found[k]["whitened"] for k in range(len(vectors))])
    assert np.allclose(np.abs(got), np.abs(white), atol=1e-9) and np.allclose(np.abs((got * white).sum(axis=0)), (white**2).sum(axis=0))
    assert np.allclose(found[0]["explained"], explained) and found[0]["identity_error"] < 1e-9


def test_large_values_keep_exact_deviations(spark):
    vectors = [[3e9, 0.0], [-3e9, 1.0], [3e9, 1.0]]
    rows = [(None, v, "x", "x") for v in vectors]
    found = Counter(int(r["deviation"]) for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == Counter(plain(vectors, False)[1])


def test_vectors_without_spread_and_empty_tables(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0], "x", "x") for k in range(3)], SCHEMA)
    assert {(r["n"], *r["whitened"], *r["explained"], r["identity_error"]) for r in whiten(same).collect()} == {(1, 0, 0, 0, 0, 0)}
    assert whiten(same.limit(0)).count() == 0
