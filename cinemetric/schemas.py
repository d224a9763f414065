"""Fixed schemas of the raw inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inputs, as the load receives them.
MOVIE_CATALOG = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

USER_RATINGS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LOOKUP_REPLIES = T.StructType(
    [
        T.StructField("t", T.StringType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CATALOG_CHANGES = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

# The six metadata fields taken from a service reply, in stored order.
LOOKUP_FIELDS = ("Director", "Plot", "BoxOffice", "Runtime", "Country", "imdbRating")

# Stored tables.
MOVIES = T.StructType(
    [
        T.StructField("movieId", T.LongType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("clean_title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("decade", T.IntegerType()),
        T.StructField("genres", T.StringType()),
        T.StructField("Director", T.StringType()),
        T.StructField("Plot", T.StringType()),
        T.StructField("BoxOffice", T.StringType()),
        T.StructField("BoxOfficeParsed", T.LongType()),
        T.StructField("Runtime", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("imdbRating", T.StringType()),
    ]
)

GENRES = T.StructType(
    [
        T.StructField("genre_id", T.IntegerType(), False),
        T.StructField("genre_name", T.StringType(), False),
    ]
)

MOVIE_GENRES = T.StructType(
    [
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("genre_id", T.IntegerType(), False),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
BASE_MOVIE_COLUMNS = ["movieId", "title", "clean_title", "year", "decade", "genres"]
RATING_COLUMNS = [f.name for f in RATINGS.fields]

# Labels the row-count reports use for the four stored tables.
TABLE_LABELS = (
    ("Movies", "movies"),
    ("Ratings", "ratings"),
    ("Genres", "genres"),
    ("Movie-Genre Relationships", "movie_genres"),
)
