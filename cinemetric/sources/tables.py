"""Fixed-schema readers of the four raw inputs stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinemetric import schemas


def read_fixed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema: no inference, columns bound by name.

    Passing the schema keeps column pruning and filter pushdown intact and
    makes a type mismatch in the files fail the read.
    """
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class RawInputs:
    """The raw inputs of one load."""

    movie_catalog: DataFrame
    user_ratings: DataFrame
    lookup_replies: DataFrame
    catalog_changes: DataFrame


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_inputs(spark: SparkSession, base_dir: str) -> RawInputs:
    """Read ``movie_catalog``, ``user_ratings``, ``lookup_replies`` and ``catalog_changes``."""
    return RawInputs(
        movie_catalog=read_fixed(spark, table_path(base_dir, "movie_catalog"), schemas.MOVIE_CATALOG),
        user_ratings=read_fixed(spark, table_path(base_dir, "user_ratings"), schemas.USER_RATINGS),
        lookup_replies=read_fixed(spark, table_path(base_dir, "lookup_replies"), schemas.LOOKUP_REPLIES),
        catalog_changes=read_fixed(spark, table_path(base_dir, "catalog_changes"), schemas.CATALOG_CHANGES),
    )
