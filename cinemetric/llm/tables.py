"""Reading corpus tables and storing intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetric.session import new_work_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df as Parquet in the shared work folder and return the table read back.

    The new table has no lineage to recompute when an executor is lost, and
    later readers fetch only the columns they use.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
