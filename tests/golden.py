"""A seven-movie catalog with hand-derived report results.

All titles, people and replies are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from cinemetric import schemas
from cinemetric.sources.tables import RawInputs

MOVIES = [
    (1, "Amber Road (1995)", "Drama|Comedy"),
    (2, "Harbor, The (1995)", "Drama"),
    (3, "Tide (Marea) (2001)", " Comedy | Sci-Fi ||"),
    (4, 'Say "When" (1989)', "Noir"),
    (5, "Late Train (2004) ", "Drama"),
    (6, "Untitled", "(no genres listed)"),
    (7, None, None),
]

RATING_COPIES = [(1, 4.0, 60), (1, 4.5, 20), (2, 4.0, 17), (2, 4.5, 6), (3, 3.0, 20), (3, None, 1), (4, 5.0, 9), (5, 2.0, 10), (99, 1.0, 3)]

FETCHED = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)

REPLIES = [
    ("Amber Road", 1995, 200, {"Response": "True", "Director": "R. Vale", "Plot": "p1", "BoxOffice": "$1,234,567", "Runtime": "81 min", "Country": "Peru", "imdbRating": "8.3"}),
    ("Harbor, The", 1995, 200, {"Response": "True", "Director": "R. Vale", "Plot": "p2", "imdbRating": "10.0"}),
    ("Tide (Marea)", 2001, 200, {"Response": "True", "Director": "A. Moss, R. Vale", "Plot": "N/A", "BoxOffice": "$3,000,000,000", "imdbRating": "N/A"}),
    ('Say "When"', 1989, 200, {"Response": "True", "Director": "", "Plot": "p4", "BoxOffice": "$12.50", "imdbRating": "0.0"}),
    ("Late Train (2004)", None, 200, {"Response": "False"}),
    ("Untitled", None, 200, {"Response": "True", "Director": None, "Plot": "p6"}),
]


def golden_inputs(spark: SparkSession) -> RawInputs:
    catalog = spark.createDataFrame(MOVIES, schemas.MOVIE_CATALOG)
    rows, user = [], 0
    for movie, rating, copies in RATING_COPIES:
        for _ in range(copies):
            user += 1
            rows.append((user, movie, rating, 900_000_000 + user, FETCHED))
    ratings = spark.createDataFrame(rows, schemas.USER_RATINGS)
    replies = spark.createDataFrame(
        [(t, y, s, json.dumps(b), FETCHED) for t, y, s, b in REPLIES], schemas.LOOKUP_REPLIES
    )
    changes = spark.createDataFrame([], schemas.CATALOG_CHANGES)
    return RawInputs(catalog, ratings, replies, changes)


EXPECTED = {
    "top_rated_movie": [("Amber Road", 1995, 4.13, 80)],
    "top_genres": [("Drama", 3.94, 3, 113), ("Comedy", 3.9, 2, 100)],
    "top_director": [("R. Vale", 2, "Amber Road, Harbor, The")],
    "ratings_by_year": [(2001, 3.0, 1, 20), (1995, 4.13, 2, 103), (1989, 5.0, 1, 9)],
    "most_rated_movies": [
        ("Amber Road", 1995, 80, 4.13),
        ("Harbor, The", 1995, 23, 4.13),
        ("Tide (Marea)", 2001, 20, 3.0),
        ("Late Train (2004)", None, 10, 2.0),
        ('Say "When"', 1989, 9, 5.0),
    ],
    "genres_by_decade": [(2000, "Comedy", 1), (2000, "Sci-Fi", 1), (1990, "Drama", 2), (1990, "Comedy", 1), (1980, "Noir", 1)],
    "top_external_scores": [("Harbor, The", 1995, "R. Vale", "10.0", "N/A"), ("Amber Road", 1995, "R. Vale", "8.3", "$1,234,567")],
    "table_counts": [("Movies", 7), ("Ratings", 143), ("Genres", 4), ("Movie-Genre Relationships", 7)],
    "enrichment_coverage": [(57.14, 57.14, 42.86)],
}
