"""Near-duplicate groups against all pairs, on made-up texts with tight and loose groups."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cinemetric.llm import blocks
from cinemetric.llm.near_duplicates import candidate_edges, near_duplicates


def near_copies(rng, groups, size, words=120, changes=2):
    """Each group is one text of random words, with changes words replaced in each copy."""
    texts = []
    for g in range(groups):
        base = [f"g{g}w{rng.randrange(10_000)}" for _ in range(words)]
        for _ in range(size):
            own = list(base)
            for at in rng.sample(range(words), rng.randint(0, changes)):
                own[at] = f"new{rng.randrange(1_000_000)}"
            texts.append(" ".join(own))
    rng.shuffle(texts)
    return texts


def shingles(text):
    words = text.lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def components(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize("block_rows", [2000, 30])
def test_groups_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", block_rows)
    rng = random.Random(8)
    texts = [*near_copies(rng, 12, 6, changes=6), *near_copies(rng, 1, 90), "", "one two", "One two", "three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near_duplicates(docs).collect()}
    assert [found[k][0] for k in range(len(texts))] == components(texts)
    assert [found[k][1] for k in range(len(texts))] == [len(shingles(t)) for t in texts]


def test_edges_grow_with_the_rows_of_a_group(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 60)
    edges = []
    for size in (300, 600):
        signatures = np.tile(np.arange(40, dtype=np.uint32), (size, 1))
        change = np.random.default_rng(size)
        signatures[change.random(signatures.shape) < 0.1] = 0
        rows = [(k, row.tobytes()) for k, row in enumerate(signatures)]
        heads = spark.createDataFrame(rows, "doc_id long, signature binary")
        edges.append(candidate_edges(heads).distinct().count())
    assert edges[1] <= 2.5 * edges[0] and edges[1] < 6 * 600
