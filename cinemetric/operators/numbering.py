"""Dense ids 1..N over sorted distinct values without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.session import checkpoint_root


def number_in_order(df: DataFrame, col: str, id_col: str, start: int = 1) -> DataFrame:
    """Give the distinct values of ``col`` ids ``start, start+1, ...`` in ascending order.

    The values are range-partitioned and sorted within partitions, then
    checkpointed so that every later pass sees the same partitions.  Each
    partition's size gives an offset (one row per partition, so that table is
    bounded by the partition count) and rows are numbered inside their
    partition.  Spark's string order is binary, which is code-point order.
    """
    checkpoint_root(df.sparkSession)
    ranged = (
        df.select(col)
        .distinct()
        .repartitionByRange(col)
        .sortWithinPartitions(col)
        .checkpoint(eager=True)
        .withColumn("_part", F.spark_partition_id())
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(col)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .select(
            (F.lit(start) + F.col("_offset") + F.row_number().over(within) - 1).cast("int").alias(id_col),
            col,
        )
    )
