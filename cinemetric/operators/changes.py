"""The catalog change feed: picking winners, applying upserts and deletes, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.operators.catalog import derive_movies

UPSERT = "upsert"
DELETE = "delete"


def tie_order():
    """Ordering struct: smaller wins.  Latest time, then delete, then the smallest
    title (NULL last), then the smallest genres (NULL last)."""
    return F.struct(
        (-F.unix_micros("changed_at")).alias("a"),
        (F.col("op") != DELETE).alias("b"),
        F.col("title").isNull().alias("c"),
        F.col("title").alias("d"),
        F.col("genres").isNull().alias("e"),
        F.col("genres").alias("f"),
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Upserts and deletes; rows with any other op are ignored."""
    return changes.where(F.col("op").isin(UPSERT, DELETE))


def winning_changes(changes: DataFrame) -> DataFrame:
    """The last change of each movie under the tie order, as a partial ``min_by``."""
    chosen = F.min_by(F.struct("op", "title", "genres", "changed_at"), tie_order())
    return changes.groupBy("movieId").agg(chosen.alias("w")).select(
        "movieId", "w.op", "w.title", "w.genres", "w.changed_at"
    )


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """(movieId, title, genres) after applying the winning change of each movie.

    ``current`` holds stored values; an upsert's NULL title becomes ``Unknown``
    and NULL genres ``''``.  Movies without changes keep their rows; applying
    the same changes twice gives the same result.
    """
    wins = winning_changes(changes)
    upserts = wins.where(F.col("op") == UPSERT).select(
        "movieId",
        F.coalesce("title", F.lit("Unknown")).alias("title"),
        F.coalesce("genres", F.lit("")).alias("genres"),
    )
    untouched = current.select("movieId", "title", "genres").join(wins.select("movieId"), "movieId", "left_anti")
    return untouched.unionByName(upserts)


def derive_upserts(wins: DataFrame) -> DataFrame:
    """Stored base columns and lookup key of winning upserts."""
    return derive_movies(wins.where(F.col("op") == UPSERT).select("movieId", "title", "genres"))


def history(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of every movie with validity intervals.

    The loaded row is a version with NULL ``valid_from``, unless ``current`` says
    since when it is valid.  Per movie and
    ``changed_at`` only the winning change is kept; an upsert starts a version
    and any kept change ends the previous one, so a delete only closes it.
    """
    kept = changes.groupBy("movieId", "changed_at").agg(
        F.min_by(F.struct("op", "title", "genres"), tie_order()).alias("w")
    ).select("movieId", "changed_at", "w.op", "w.title", "w.genres")
    since = F.col("valid_from") if "valid_from" in current.columns else F.lit(None).cast("timestamp")
    base = current.select("movieId", "title", "genres", since.alias("valid_from"), F.lit(UPSERT).alias("op"))
    events = kept.select(
        "movieId",
        F.coalesce("title", F.lit("Unknown")).alias("title"),
        F.coalesce("genres", F.lit("")).alias("genres"),
        F.col("changed_at").alias("valid_from"),
        "op",
    )
    ordered = Window.partitionBy("movieId").orderBy(F.col("valid_from").asc_nulls_first())
    timeline = base.unionByName(events).withColumn("valid_to", F.lead("valid_from").over(ordered))
    return timeline.where(F.col("op") == UPSERT).select(
        "movieId",
        "title",
        "genres",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
