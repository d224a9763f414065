"""Taking rows in the order of a key until a budget is used up, without sorting a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAN = 256


def take_in_order(rows: DataFrame, budgets: DataFrame, group: str, key: str, size: str, id_col: str) -> DataFrame:
    """Mark the rows of each group that fit its budget, smallest key first.

    rows holds group, id_col, size and key, a double from 0 up to 1; budgets
    holds group and budget. The result has the columns of rows and taken. A row
    is taken while the sizes up to its middle stay within the budget, so a
    group's total misses its budget by half a row at most. Keys are summed in
    FAN * FAN ranges. Only the range in which the budget ends is sorted, by key
    and id_col; all other rows are decided by their range alone.
    """
    fine = F.floor(F.col(key) * FAN * FAN).cast("int")
    ranged = rows.withColumn("_fine", fine).withColumn("_coarse", F.floor(F.col("_fine") / FAN).cast("int"))
    sums = ranged.groupBy(group, "_coarse", "_fine").agg(F.sum(size).alias("_sum"))

    def edge(level: DataFrame, at: str, within: list[str]) -> DataFrame:
        """The last range that begins inside the budget, and the sum before it."""
        order = Window.partitionBy(*within).orderBy(at)
        running = level.withColumn("_upto", F.sum("_sum").over(order)).withColumn("_from", F.col("_upto") - F.col("_sum"))
        return running.where("_from + _before < budget").groupBy(*within).agg(
            F.max(F.struct(at, (F.col("_from") + F.col("_before")).alias("before"), "budget")).alias("_edge")
        )

    coarse = sums.groupBy(group, "_coarse").agg(F.sum("_sum").alias("_sum"))
    limits = budgets.select(group, "budget", F.lit(0).cast("long").alias("_before"))
    first = edge(coarse.join(limits, group), "_coarse", [group]).select(
        group, "_edge._coarse", F.col("_edge.before").alias("_before"), "_edge.budget"
    )
    last = edge(sums.join(first, [group, "_coarse"]), "_fine", [group]).select(
        group, F.col("_edge._fine").alias("_end"), F.col("_edge.before").alias("_before"), "_edge.budget"
    )
    placed = ranged.join(last, group, "left")
    inside = placed.where("_fine = _end")
    order = Window.partitionBy(group).orderBy(key, id_col)
    decided = inside.withColumn(
        "taken", F.col("_before") + F.sum(size).over(order) - F.col(size) / 2 <= F.col("budget")
    )
    rest = placed.where("_end is null or _fine <> _end").withColumn(
        "taken", F.coalesce(F.col("_fine") < F.col("_end"), F.lit(False))
    )
    return decided.unionByName(rest).select(*rows.columns, "taken")
