"""Skew-safe joins of a large table on a key that may be very frequent.

One movie can hold a large share of all ratings. A plain shuffle join sends
every row of that movie to one task. ``frequent_keys`` finds the keys with more
rows than one task should get and says over how many buckets each must be
spread, so the number of buckets grows with the data. ``salted_join`` spreads
the rows of those keys and copies the matching rows of the other side once per
bucket. All other keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key that one join task may get.
ROWS_PER_TASK = 1_000_000
#: The most frequent keys that are spread; any other key then has less than this part of the rows.
MOST_KEYS = 10_000
_NULL_BUCKETS = 1 << 20
#: Rows that are grouped in one task, so that its memory doesn't grow with the table.
ROWS_PER_PART = 500_000


def frequent_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> dict:
    """Buckets for each non-null value of ``key`` with more than ``rows_per_task`` rows.

    The table is counted once. Beyond ``MOST_KEYS`` such values the most frequent
    are returned; the others still join in full, only without being spread.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    frequent = counts.where(F.col("_n") > rows_per_task).orderBy(F.desc("_n"), key).limit(MOST_KEYS)
    return {row[0]: -(-row[1] // rows_per_task) for row in frequent.collect()}


def part_count(df: DataFrame) -> int:
    """Parts into which to deal the rows of a table before they are grouped by many keys."""
    return max(-(-df.count() // ROWS_PER_PART), 1)


def deal(df: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` into ``parts``, or as they are without a number.

    Later groupings by these and more keys need no other shuffle.
    """
    return df.repartition(parts, *keys) if parts else df


def dealt_by_key(df: DataFrame, key: str, by: str, hot: dict | None = None) -> DataFrame:
    """Rows dealt by ``key``, so that later groupings by it add few partial results to a shuffle.

    Rows of the frequent keys in ``hot``, as ``frequent_keys`` returns it, are spread by
    ``by``, and then ``_part`` tells the parts of a key apart. Equal (key, by) always meet.
    """
    if not hot:
        return df.repartition(key)
    kind = df.schema[key].dataType.simpleString()
    table = F.broadcast(df.sparkSession.createDataFrame(list(hot.items()), f"`{key}` {kind}, _buckets long"))
    part = F.pmod(F.xxhash64(by), F.coalesce("_buckets", F.lit(1)))
    return df.join(table, key, "left").withColumn("_part", part).drop("_buckets").repartition(key, "_part")


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    hot: dict | None = None,
    place: tuple[Column, int] | None = None,
) -> DataFrame:
    """Equi-join ``big`` with ``small`` on ``on``, splitting the rows of hot keys.

    ``hot`` gives the number of buckets of frequent values of the first join
    column, as ``frequent_keys`` returns it. The salt is a hash of the row, so a
    task that runs again deals its rows alike. Rows without a key match nothing;
    joins that keep them spread them evenly. Works for inner, left, left_semi and
    left_anti joins; results equal the unsalted join.

    ``place`` gives a part, computed from the join columns, and the number of parts.
    Both sides are then dealt into these parts, and so is the result: a next step that
    needs the rows of a part together doesn't shuffle them again. Hot keys go on into
    the parts after their own.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lead = keys[0]
    keeps_unmatched = how in ("left", "left_anti")
    if not hot and not keeps_unmatched and not place:
        return big.join(small, keys, how)
    if hot:
        kind = big.schema[lead].dataType.simpleString()
        table = F.broadcast(big.sparkSession.createDataFrame(list(hot.items()), f"`{lead}` {kind}, _buckets long"))
        big, small = big.join(table, lead, "left"), small.join(table, lead, "left")
    else:
        big, small = big.withColumn("_buckets", F.lit(1)), small.withColumn("_buckets", F.lit(1))
    buckets = F.coalesce("_buckets", F.lit(1)).cast("long")
    spread = F.when(F.col(lead).isNull(), F.lit(_NULL_BUCKETS)).otherwise(buckets)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns if c != "_buckets"])
    dealt = big.withColumn("_salt", F.pmod(row_hash, spread)).drop("_buckets")
    copied = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), buckets - 1))).drop("_buckets")
    if place:
        part, parts = place
        moved = F.pmod(part + F.col("_salt"), F.lit(parts)).cast("int")
        dealt, copied = (df.withColumn("_part", moved).repartitionById(parts, F.col("_part")) for df in (dealt, copied))
        keys.append("_part")
    return dealt.join(copied, [*keys, "_salt"], how).drop("_salt", "_part")
