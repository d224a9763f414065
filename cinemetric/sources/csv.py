"""Headered CSV readers of the catalog and the ratings with fixed schemas.

The header must name exactly the schema's columns (``enforceSchema=False``),
and a record with the wrong number of fields or a value that does not parse
as its type fails the read (``FAILFAST``).  Quoted fields keep commas,
doubled quotes, line breaks and edge white space; an empty unquoted field is
NULL.  ``multi_line`` allows quoted line breaks; it reads each file in one
task, so large inputs should come as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cinemetric import schemas

# Marks a quoted empty field while parsing, so that it reads as '' while an
# empty unquoted field reads as NULL.
QUOTED_EMPTY = "\u0000quoted-empty\u0000"

RATINGS_CSV = StructType([f for f in schemas.USER_RATINGS.fields if f.name != "received_at"])


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType, multi_line: bool = False) -> DataFrame:
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", QUOTED_EMPTY)
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_catalog_csv(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """``movieId, title, genres`` from headered CSV; titles may hold quoted line breaks."""
    return read_csv(spark, path, schemas.MOVIE_CATALOG, multi_line)


def read_ratings_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``userId, movieId, rating, timestamp`` from headered CSV, typed as long, long, double, long."""
    return read_csv(spark, path, RATINGS_CSV, multi_line=False)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV that ``read_csv`` reads back unchanged (quotes doubled, edges kept)."""
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("errorifexists")
        .csv(path)
    )
