"""Integrity rules as table-level checks that return their violations.

The load profile checks the primary keys, the unique genre name and the
non-null title, genre name and bridge columns.  The strict profile adds
non-null rating columns, ratings from 0 to 5 and the ratings-to-movies
foreign key.  Every check is one or two aggregations, never a row loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.catalog import catalog_versions, repeated_ids

RATING_MIN = 0.0
RATING_MAX = 5.0


def unique_violations(catalog: DataFrame) -> DataFrame:
    """Ids occurring in more than one row, with row and version counts."""
    return repeated_ids(catalog).select("movieId", "row_count", "versions")


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table with its NULL count (NaN is not NULL).

    Each table is read once: all of its counts are one aggregation.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            counts.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, null_count)").select(
                F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("long")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def out_of_range(rating) -> "F.Column":
    """Non-null ratings outside 0..5 inclusive, or NaN."""
    return rating.isNotNull() & (F.isnan(rating) | (rating < RATING_MIN) | (rating > RATING_MAX))


def range_violations(ratings: DataFrame) -> DataFrame:
    """Rows per out-of-range rating value; NaN forms one value."""
    return (
        ratings.where(out_of_range(F.col("rating")))
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def orphan_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows per non-null movieId that no catalog row has.

    Ratings are counted per movie first, so the anti join runs on one row per
    movie and a popular movie cannot skew it.
    """
    per_movie = (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return per_movie.join(catalog.select("movieId").distinct(), "movieId", "left_anti")


def integrity_profile(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Violation counts per rule under the load and the strict profile."""
    movie_key = catalog_versions(catalog).agg(F.count_if(F.col("versions") > 1).alias("n"))
    rating_checks = ratings.agg(
        F.count_if(
            F.col("userId").isNull() | F.col("movieId").isNull() | F.col("rating").isNull() | F.col("timestamp").isNull()
        ).alias("not_null"),
        F.count_if(out_of_range(F.col("rating"))).alias("range"),
    )
    fk = orphan_ratings(ratings, catalog).agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("n"))
    none = F.lit(None).cast("long")
    rows = [
        movie_key.select(F.lit("movie_key").alias("rule"), F.col("n").alias("load_violations"), F.col("n").alias("strict_violations")),
        rating_checks.select(F.lit("rating_not_null").alias("rule"), none.alias("load_violations"), F.col("not_null").alias("strict_violations")),
        rating_checks.select(F.lit("rating_range").alias("rule"), none.alias("load_violations"), F.col("range").alias("strict_violations")),
        fk.select(F.lit("rating_foreign_key").alias("rule"), none.alias("load_violations"), F.col("n").alias("strict_violations")),
    ]
    return reduce(DataFrame.unionByName, rows).select(
        "rule", F.col("load_violations").cast("long"), F.col("strict_violations").cast("long")
    )


STRICT_REASONS = ("null_field", "out_of_range", "unknown_movie")


def strict_rating_reasons(ratings: DataFrame, movie_ids: DataFrame, hot: dict | None = None) -> DataFrame:
    """Every rating row with the first failing strict rule, NULL when accepted.

    Known movies are found with a left join on one flag column; the join is
    salted on popular movies.
    """
    from cinemetric.operators.skew import salted_join

    known = movie_ids.select("movieId").withColumn("_known", F.lit(True))
    joined = salted_join(ratings, known, "movieId", "left", hot)
    reason = (
        F.when(
            F.col("userId").isNull() | F.col("movieId").isNull() | F.col("rating").isNull() | F.col("timestamp").isNull(),
            F.lit("null_field"),
        )
        .when(out_of_range(F.col("rating")), F.lit("out_of_range"))
        .when(F.col("_known").isNull(), F.lit("unknown_movie"))
    )
    return joined.select("userId", "movieId", "rating", "timestamp", reason.alias("reason"))
