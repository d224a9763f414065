"""Catalog operators: version checks, quarantine, title derivation and capping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions import text

UNKNOWN_TITLE = "Unknown"


def catalog_versions(catalog: DataFrame) -> DataFrame:
    """Per ``movieId``: ``row_count`` rows and ``versions`` distinct (title, genres) pairs.

    Grouping treats NULLs as equal and compares text exactly.  Both steps are
    hash aggregations with map-side partial results, so a re-sent id with many
    copies costs one row per map task.
    """
    pairs = catalog.groupBy("movieId", "title", "genres").agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy("movieId").agg(
        F.sum("_rows").cast("long").alias("row_count"), F.count(F.lit(1)).alias("versions")
    )


def repeated_ids(catalog: DataFrame) -> DataFrame:
    """Ids that occur in more than one row, with their row and version counts."""
    return catalog_versions(catalog).where(F.col("row_count") > 1)


def accepted_catalog(catalog: DataFrame) -> DataFrame:
    """One row per movie id whose rows all agree; conflicting ids are left out.

    The smallest and largest (title, genres) of an id are equal exactly when it
    has one version, which needs only constant state per id.
    """
    row = F.struct("title", "genres")
    bounds = catalog.groupBy("movieId").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    same = F.col("lo.title").eqNullSafe(F.col("hi.title")) & F.col("lo.genres").eqNullSafe(
        F.col("hi.genres")
    )
    return bounds.where(same).select("movieId", F.col("lo.title").alias("title"), F.col("lo.genres").alias("genres"))


def quarantined_rows(catalog: DataFrame) -> DataFrame:
    """Every catalog row of an id delivered with conflicting contents, with ``versions``."""
    conflicts = catalog_versions(catalog).where(F.col("versions") > 1).select("movieId", "versions")
    return catalog.join(conflicts, "movieId").select("movieId", "title", "genres", "versions")


def parse_titles(catalog: DataFrame) -> DataFrame:
    """Release year, decade and clean title of each raw title; NULL title gives NULLs."""
    year = text.release_year(F.col("title"))
    return catalog.select(
        "movieId",
        "title",
        year.alias("year"),
        text.decade(year).alias("decade"),
        text.clean_title(F.col("title")).alias("clean_title"),
    )


def derive_movies(accepted: DataFrame) -> DataFrame:
    """Stored movie columns plus the lookup key (``lookup_title``, ``lookup_year``).

    A missing title is stored as ``Unknown`` with clean title ``Unknown`` and
    has a NULL lookup key, so it is never looked up.  Missing genres become
    ``''``.  Year 0 is sent to the service as no year.
    """
    title = F.col("title")
    year = text.release_year(title)
    cleaned = text.clean_title(title)
    return accepted.select(
        "movieId",
        F.coalesce(title, F.lit(UNKNOWN_TITLE)).alias("title"),
        F.coalesce(cleaned, F.lit(UNKNOWN_TITLE)).alias("clean_title"),
        year.alias("year"),
        text.decade(year).alias("decade"),
        F.coalesce(F.col("genres"), F.lit("")).alias("genres"),
        cleaned.alias("lookup_title"),
        F.nullif(year, F.lit(0)).alias("lookup_year"),
    )


def limit_in_file_order(table: DataFrame, n: int | None = 100) -> DataFrame:
    """First ``n`` rows in file order; ``None``, zero or negative ``n`` keeps all rows.

    File order is (file path, row index inside the Parquet file), read from the
    scan's hidden ``_metadata`` column, so ``table`` must be a direct file scan.
    The sort with a limit plans as a distributed top-n.
    """
    columns = table.columns
    ordered = table.select(
        *columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    if n is None or n <= 0:
        return ordered.drop("_file", "_row")
    return ordered.orderBy("_file", "_row").limit(n).select(*columns)
