"""Mixing sources to target weights, with SQL functions only.

A source gets a token budget from its weight. Whole passes over the source come
first. What is left of the budget is filled by weighted sampling without
replacement: every document draws an exponential variate and divides it by its
quality weight, and documents are taken in ascending order of that key while
their running size fits the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.ordered_take import take_in_order
from cinemetric.llm.tables import stored
from cinemetric.operators.numbering import number_in_order

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>{}[]\\^~="


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def text_quality(text: Column) -> Column:
    """Between 0 and 1: the fewer markup symbols a text has, the higher."""
    chars = F.char_length(text)
    symbols = chars - F.char_length(F.translate(text, _SYMBOLS, ""))
    return F.coalesce(F.lit(1.0) / (1 + 20 * symbols / F.greatest(chars, F.lit(1))), F.lit(1.0))


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_passes: float = MAX_PASSES,
) -> DataFrame:
    """Return source, source_size and target from one row (source, source_size) per source.

    Sources in code-point order, the null source last, have the given weights in
    turn. A target above max_passes times the source's size is cut to that, and
    the excess goes to the others by weight until no target is above.
    """
    names = number_in_order(sizes.where("source is not null"), "source", "rank", start=0)
    ranked = sizes.join(names, "source", "left")
    last = F.lit(sizes.where("source is not null").count())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weight = F.element_at(cycle, (F.coalesce("rank", last) % len(weights) + 1).cast("int"))
    ranked = stored(
        ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_passes).alias("most")),
        "sources",
    )
    budget = total_share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # target per unit of weight
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        spent, open_weight = ranked.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not open_weight or (raised := (budget - spent) / open_weight) <= level:
            break
        level = raised
    target = F.when(full, F.col("most")).otherwise(F.col("weight") * F.lit(level)).cast("double")
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, quality: Column | None = None, seed: int = 17, row_key: str | None = None
) -> DataFrame:
    """Return doc_id, source, size, source_size, target and copies for each row of docs.

    copies says how often the mix holds the document: the source's whole passes,
    plus one if the sampling takes it. size counts words. A null text has size 0,
    and such documents are taken with the whole passes only. A null source is a
    source of its own. Rows that repeat a doc_id are taken or left together,
    unless the budget ends between them. A quality that is null or not positive
    counts as very low. The draw depends on seed and doc_id alone, so reruns
    agree. row_key names a column that is unique, if doc_id is not; it is
    returned too.
    """
    quality = text_quality(F.col("text")) if quality is None else quality
    keys = ["doc_id", *([row_key] if row_key else [])]
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = -F.log(uniform) / F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(1e-6))
    sized = stored(
        docs.select(
            *keys,
            F.col("source").cast("string").alias("source"),
            word_count(F.col("text")).alias("size"),
            (1 - F.exp(-drawn)).alias("key"),  # same order, from 0 to 1
        ),
        "sizes",
    )
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # a join key for the null source too
    plans = targets.select(
        named.alias("name"), "source_size", "target", passes.cast("int").alias("passes"),
        (F.col("target") - passes * F.col("source_size")).alias("budget"),
    )
    rows = sized.withColumn("name", named).withColumn("key", F.least("key", F.lit(1 - 1e-12)))
    taken = take_in_order(rows, plans, "name", "key", "size", keys[-1])
    copies = F.col("passes") + (F.col("taken") & (F.col("size") > 0)).cast("int")
    return taken.join(plans, "name").select(
        *keys, "source", "size", "source_size", "target", copies.alias("copies")
    )
