"""Similar movies and similar titles against plain versions, on made-up rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from cinemetric import schemas
from cinemetric.operators.catalog import derive_movies
from cinemetric.operators.title_match import match_titles


def plain_neighbours(rows, k=10, least=20, common=5):
    vectors = defaultdict(dict)
    for user, movie, rating in rows:
        vectors[movie][user] = rating
    vectors = {m: v for m, v in vectors.items() if len(v) >= least and any(v.values())}
    length = {m: math.sqrt(sum(r * r for r in v.values())) for m, v in vectors.items()}
    found = []
    for a, va in vectors.items():
        scored = []
        for b, vb in vectors.items():
            both = va.keys() & vb.keys()
            if a != b and len(both) >= common:
                scored.append((-round(sum(va[u] * vb[u] for u in both) / (length[a] * length[b]), 6), b, len(both)))
        found += [(a, n + 1, b, -s, c) for n, (s, b, c) in enumerate(sorted(scored)[:k])]
    return sorted(found)


TITLES = [
    # movie title, replies offered as (t, y), expected (t, y)
    ("Exact (2000)", [("Exact", 2000)], None),
    ("Last Boat, The (2000)", [("The Last Boat", 2000)], ("The Last Boat", 2000)),
    ("Harbour (Port) (2000) ", [("HARBOUR", 2001)], ("HARBOUR", 2001)),
    ("Far \t Hill (2000)", [("far hill", 2002), ("far hill (1999)", None)], ("far hill (1999)", None)),
    ("Straße (2000)", [("STRASSE", 1999), ("strasse", 2001), ("Strasse (x)", 2001)], ("STRASSE", 1999)),
    ("Gap (2000)", [("GAP", 1999), ("gap", 2000)], ("gap", 2000)),
    ("Same", [("SAME", None), ("same", 2000)], ("SAME", None)),
    ("No Year (x)", [("no year", 2000)], None),
    ("Tie (A) (2000)", [("tie (2001)", 2001), ("tie (2001)", None)], ("tie (2001)", 2001)),
    ("(2000)", [("(1999)", 2000)], None),
    (None, [("Unknown", None)], None),
]


def test_titles_match_under_other_spellings(spark):
    titles = spark.createDataFrame([(k, title, None) for k, (title, _, _) in enumerate(TITLES)], schemas.MOVIE_CATALOG)
    body = '{"Response":"True","Director":"R. Vale"}'
    offered = [(t, y, 200, body, None) for _, replies, _ in TITLES for t, y in replies]
    missed = [("Gap", 2000, 200, '{"Response":"False"}', None)]
    replies = spark.createDataFrame(offered + missed, schemas.LOOKUP_REPLIES)
    found = match_titles(derive_movies(titles), replies).collect()
    assert {r["movieId"]: (r["t"], r["y"]) for r in found} == {k: e for k, (_, _, e) in enumerate(TITLES) if e}
    assert {(r["Director"], r["Plot"]) for r in found} == {("R. Vale", "N/A")}
