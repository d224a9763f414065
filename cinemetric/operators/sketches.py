"""Approximate aggregates and sampling with stated error bounds."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.operators.skew import frequent_keys, salted_join

# Relative standard deviation of the HyperLogLog distinct counts.
DISTINCT_RSD = 0.01


def approx_distinct(df: DataFrame, key: str, value: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct non-null ``value``s per ``key`` with HyperLogLog sketches.

    Sketches merge map-side, so a key with a large share of rows costs one
    sketch per task. A sketch of few values holds only these, so many rare keys
    take no more room than their rows.
    """
    log_size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    sketch = F.hll_sketch_agg(value, log_size)
    return df.where(F.col(value).isNotNull()).groupBy(key).agg(F.hll_sketch_estimate(sketch).alias("raters"))


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, slack: float = 0.0005) -> DataFrame:
    """Keys holding at least ``support`` of the non-null rows, in one pass over the data.

    Each partition keeps a Misra-Gries summary with ``ceil(1/slack)`` counters
    (vectorized with pandas inside the task), so the shuffle carries at most
    that many rows per partition.  Summed summaries undercount a key by at
    most ``slack`` times the row count; keys whose estimate reaches
    ``support - slack`` are returned, which keeps every key at or above
    ``support`` and drops every key below ``support - slack``.
    """
    capacity = math.ceil(1 / slack)

    def summarize(batches):
        counters = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            values = pdf[key].dropna().astype("int64")
            seen += len(values)
            counters = counters.add(values.value_counts(), fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        keys = list(counters.index.astype("int64")) + [None]
        yield pd.DataFrame(
            {
                key: pd.array(keys, dtype="Int64"),
                "est": pd.array(list(counters.values.astype("int64")) + [0], dtype="Int64"),
                "seen": pd.array([0] * len(counters) + [seen], dtype="Int64"),
            }
        )

    summaries = df.select(key).mapInPandas(summarize, f"{key} long, est long, seen long")
    merged = summaries.groupBy(key).agg(F.sum("est").alias("est_count"), F.sum("seen").alias("_seen"))
    total = merged.where(F.col(key).isNull()).select(F.coalesce(F.max("_seen"), F.lit(0))).scalar()
    return (
        merged.where(F.col(key).isNotNull())
        .where(F.col("est_count") >= (support - slack) * total)
        .select(key, F.col("est_count").cast("long").alias("est_count"))
    )


def grouped_quartiles(counts: DataFrame, group: str, value: str, n: str) -> DataFrame:
    """25th, 50th and 75th percentiles per group, as values that occur in it.

    ``counts`` says how often (``n``) each value occurs in a group, in one or more
    rows. Only one row per group and distinct value is ever sorted.
    """
    merged = counts.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.sum(n).alias("_n"))
    whole = Window.partitionBy(group)
    ranked = merged.select(
        group,
        value,
        F.sum("_n").over(whole.orderBy(value)).alias("_upto"),
        F.sum("_n").over(whole).alias("_all"),
    )
    return ranked.groupBy(group).agg(
        *[
            F.min(F.when(F.col("_upto") >= q * F.col("_all"), F.col(value))).alias(name)
            for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))
        ]
    )


def stratified_sample(df: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A sample of about ``fraction`` of each stratum's rows; NULL is one stratum.

    Every row gets a uniform draw from a hash of its columns, its position and
    the seed.  Per stratum, the draw's ``fraction`` quantile (rank error
    about 1e-5 of the stratum) becomes the cut, so each stratum keeps close
    to ``fraction`` of its rows instead of a binomially varying count.  The
    result is a sub-multiset of the input with columns unchanged.
    """
    cols = df.columns
    drawn = df.withColumn(
        "_u",
        (F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.monotonically_increasing_id(), F.lit(seed)), F.lit(1 << 40)))
        / float(1 << 40),
    ).withColumn("_s", F.coalesce(F.col(stratum).cast("string"), F.lit("<null>")))
    cuts = drawn.groupBy("_s").agg(F.percentile_approx("_u", fraction, 100_000).alias("_cut"))
    keyed = salted_join(drawn, cuts, "_s", "inner", frequent_keys(drawn, "_s"))
    return keyed.where(F.col("_u") <= F.col("_cut")).select(*cols)
