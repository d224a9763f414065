"""The catalog load as one lazy composition of operators.

``CatalogLoad`` turns the raw inputs into the four stored tables (movies,
genres, movie_genres, ratings) plus the quarantine and the response table.
Every table is a lazy ``DataFrame``: reports that need only some columns get a
plan that reads only those, and nothing runs until an action or a write.
"""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators import catalog as cat
from cinemetric.operators import enrich, genres, ratings
from cinemetric.operators.skew import frequent_keys, part_count
from cinemetric.schemas import BASE_MOVIE_COLUMNS, RATING_COLUMNS
from cinemetric.sources.tables import RawInputs


class CatalogLoad:
    """Loaded tables derived from one set of raw inputs."""

    def __init__(self, inputs: RawInputs, responses: DataFrame | None = None):
        self.inputs = inputs
        self._responses = responses

    # -- movies -----------------------------------------------------------
    @cached_property
    def movies_keyed(self) -> DataFrame:
        """Accepted movies with stored base columns and the lookup key."""
        return cat.derive_movies(cat.accepted_catalog(self.inputs.movie_catalog))

    @cached_property
    def movies_base(self) -> DataFrame:
        """Movies without the looked-up metadata: the columns most reports need."""
        return self.movies_keyed.select(*BASE_MOVIE_COLUMNS)

    @cached_property
    def movie_ids(self) -> DataFrame:
        return self.movies_keyed.select("movieId")

    @cached_property
    def quarantine(self) -> DataFrame:
        return cat.quarantined_rows(self.inputs.movie_catalog)

    # -- lookups ----------------------------------------------------------
    @cached_property
    def lookup_keys(self) -> DataFrame:
        return enrich.lookup_keys(self.movies_keyed)

    @property
    def responses(self) -> DataFrame:
        """Response table: the stored answer for every lookup key."""
        if self._responses is None:
            self._responses = enrich.answer_keys(self.lookup_keys, self.inputs.lookup_replies)
        return self._responses

    @cached_property
    def movies(self) -> DataFrame:
        """The stored movies table, enriched with the six metadata fields."""
        return enrich.enrich_movies(self.movies_keyed, self.responses)

    # -- genres -----------------------------------------------------------
    @cached_property
    def genres(self) -> DataFrame:
        return genres.genre_dimension(self.movies_base)

    @cached_property
    def movie_genres(self) -> DataFrame:
        return genres.genre_bridge(self.movies_base, self.genres)

    @cached_property
    def named_links(self) -> DataFrame:
        """(movieId, genre_name) pairs, for reports grouped by genre: they need no genre ids."""
        return genres.movie_genre_names(self.movies_base)

    # -- ratings ----------------------------------------------------------
    @cached_property
    def hot_movies(self) -> dict:
        """Movies with more ratings than one task should get, and over how many buckets to spread them."""
        return frequent_keys(self.inputs.user_ratings, "movieId")

    @cached_property
    def hot_users(self) -> dict:
        """Raters with more ratings than one task should get, and over how many buckets to spread them."""
        return frequent_keys(self.inputs.user_ratings, "userId")

    @cached_property
    def rating_parts(self) -> int:
        """Parts into which to deal the ratings before they are grouped by user."""
        return part_count(self.inputs.user_ratings)

    @cached_property
    def ratings(self) -> DataFrame:
        """The stored ratings table: every rating row of a loaded movie, repeats kept."""
        return ratings.ratings_of_movies(
            self.inputs.user_ratings.select(*RATING_COLUMNS), self.movie_ids, self.hot_movies
        )

    @cached_property
    def all_totals(self) -> DataFrame:
        """Per-movie totals of all ratings, orphans included.

        Reports that inner-join the movies (or the bridge) drop orphan movies
        themselves, so they use this and skip a second catalog join.
        """
        return ratings.movie_totals(self.inputs.user_ratings)

    @cached_property
    def totals(self) -> DataFrame:
        """Per-movie rating totals of loaded movies, the base of the rating reports."""
        return ratings.catalog_movie_totals(self.inputs.user_ratings, self.movie_ids)

    def tables(self) -> dict[str, DataFrame]:
        """The four stored tables by name."""
        return {
            "movies": self.movies,
            "genres": self.genres,
            "movie_genres": self.movie_genres,
            "ratings": self.ratings,
        }


def load_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the load profile's rules, one row per rule with its count.

    The rules are the primary keys of movies, genres and movie_genres, the
    unique genre name, and non-null title, genre name and bridge columns.
    """
    movies, genres_t, bridge = tables["movies"], tables["genres"], tables["movie_genres"]

    def checked(df: DataFrame, keys: list[str], required: list[str], key_rule: str, null_rule: str | None = None) -> DataFrame:
        """Repeated keys and rows without a required value, found in one pass over ``df``."""
        missing = F.count_if(reduce(or_, (F.col(c).isNull() for c in required)))
        groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), missing.alias("missing"))
        found = {key_rule: F.count_if(F.col("n") > 1)}
        if null_rule:
            found[null_rule] = F.coalesce(F.sum("missing"), F.lit(0))
        counts = [F.struct(F.lit(rule).alias("rule"), n.cast("long").alias("violations")) for rule, n in found.items()]
        return groups.agg(F.array(*counts).alias("found")).select(F.inline("found"))

    checks = [
        checked(movies, ["movieId"], ["title", "movieId"], "movies_key", "movies_title_not_null"),
        checked(genres_t, ["genre_id"], ["genre_name"], "genres_key", "genres_name_not_null"),
        checked(genres_t, ["genre_name"], ["genre_name"], "genres_name_unique"),
        checked(bridge, ["movie_id", "genre_id"], ["movie_id", "genre_id"], "movie_genres_key", "movie_genres_not_null"),
    ]
    return reduce(DataFrame.unionByName, checks)
