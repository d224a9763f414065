"""Genre normalization: tokens, the genre dimension and the movie-genre bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions import text
from cinemetric.operators.numbering import number_in_order
from cinemetric.operators.skew import frequent_keys, salted_join


def genre_tokens(table: DataFrame, id_col: str = "movieId", genres_col: str = "genres") -> DataFrame:
    """One row per kept token: (``id_col``, ``position``, ``genre_name``).

    ``position`` is the 0-based index among the kept tokens of the row.
    """
    return table.select(
        id_col, F.posexplode(text.genre_token_array(F.col(genres_col))).alias("position", "genre_name")
    ).select(id_col, F.col("position").cast("int").alias("position"), "genre_name")


def movie_genre_names(movies: DataFrame) -> DataFrame:
    """Distinct (``movieId``, ``genre_name``) pairs; a repeated token counts once."""
    return genre_tokens(movies).select("movieId", "genre_name").distinct()


def genre_dimension(movies: DataFrame) -> DataFrame:
    """``genre_id`` 1..N over the distinct token names, in code-point order."""
    names = genre_tokens(movies).select("genre_name")
    return number_in_order(names, "genre_name", "genre_id")


def genre_bridge(movies: DataFrame, dimension: DataFrame) -> DataFrame:
    """(``movie_id``, ``genre_id``) for every distinct movie and token pair.

    Popular genres are linked to a large share of movies, so the join to the
    dimension salts the frequent names.
    """
    pairs = movie_genre_names(movies)
    hot = frequent_keys(pairs, "genre_name")
    return salted_join(pairs, dimension, "genre_name", "inner", hot).select(
        F.col("movieId").alias("movie_id"), F.col("genre_id").cast("int").alias("genre_id")
    )


def extend_genre_ids(dimension: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep every existing id and number names not yet present after the current maximum."""
    current_max = dimension.agg(F.max("genre_id")).first()[0] or 0
    names = genre_tokens(movies).select("genre_name").distinct()
    new_names = names.join(dimension.select("genre_name"), "genre_name", "left_anti")
    added = number_in_order(new_names, "genre_name", "genre_id", start=current_max + 1)
    return dimension.select("genre_id", "genre_name").unionByName(added)


def genre_cooccurrence(links: DataFrame) -> DataFrame:
    """Movies shared by each unordered pair of different genres.

    ``links`` holds distinct (``movieId``, ``genre_name``) pairs. They are
    joined with themselves on the movie, so a movie's
    genres form pairs only among themselves (a movie has a handful of genres);
    counting is a partial aggregation on the pair.
    """
    a = links.select("movieId", F.col("genre_name").alias("genre_a"))
    b = links.select("movieId", F.col("genre_name").alias("genre_b"))
    return (
        a.join(b, "movieId")
        .where(F.col("genre_a") < F.col("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )
