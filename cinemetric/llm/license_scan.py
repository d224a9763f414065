"""Finding license notices in texts by diagonal voting, with SQL functions only.

A template is a phrase of a license. Every pair of neighbouring words of a text
is joined with the equal pairs of all templates. A match at word p of the text
and word t of the template votes for the diagonal p - t: an unchanged copy puts
all its votes on one diagonal, and a copy with words put in or left out spreads
them over neighbouring ones. Votes are kept as one bit per template position, so
neighbouring diagonals merge by OR, and the share of set bits says how much of
the template stands there.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Template(NamedTuple):
    """Two to 65 words that stand for a label; an exact one must be there word for word."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)
#: Characteristic sentences of common licenses.
NOTICES = (
    Template("agpl", "gnu affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-nc", "creative commons attribution noncommercial 4 0 international license"),
    Template("cc-by-sa", "creative commons attribution sharealike 4 0 international license"),
    Template("gpl-3.0", "gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)
#: Votes that a diagonal needs to be looked at, unless the whole template is shorter.
MIN_VOTES = 2
#: Words that may be put in or left out within one notice.
MAX_DRIFT = 3
MIN_SHARE = 0.75

#: Everything in ASCII but letters and digits parts words; other characters belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _parts(text: Column) -> Column:
    """The words of a text, with an empty one before or after them where it begins or ends with a separator."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS, -1)


def count_words(text: Column) -> Column:
    parts = _parts(text)
    edges = (parts[0] == "").cast("int") + (F.element_at(parts, -1) == "").cast("int")
    return F.greatest(F.size(parts) - edges, F.lit(0)).cast("long")


def word_pairs(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row (keys, at, first, second, pair) for each two neighbouring words of texts(keys, text).

    at is the number of the first word, from 0. pair is a hash that ignores case;
    first and second are as written.
    """
    parts = texts.select(*keys, _parts(F.col("text")).alias("_parts"))
    both = F.arrays_zip(F.col("_parts").alias("first"), F.slice("_parts", F.lit(2), F.size("_parts")).alias("second"))
    lead = (F.col("_parts")[0] == "").cast("int").alias("_lead")
    rows = parts.select(*keys, lead, F.posexplode(both).alias("_at", "_pair"))
    first, second = F.col("_pair")["first"], F.col("_pair")["second"]
    return rows.where(second.isNotNull()).select(
        *keys,
        (F.col("_at") - F.col("_lead")).alias("at"),
        first.alias("first"),
        second.alias("second"),
        F.xxhash64(F.lower(first), F.lower(second)).alias("pair"),
    )


def template_pairs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """The word pairs of all templates, with the template's number, label, exact and its number of pairs."""
    entries = [
        F.struct(F.lit(k).alias("template"), F.lit(t.label).alias("label"), F.lit(t.exact).alias("exact"), F.lit(t.text).alias("text"))
        for k, t in enumerate(templates)
    ]
    table = spark.range(1).select(F.inline(F.array(*entries)))
    table = table.withColumn("pairs", count_words(F.col("text")) - 1)
    valid = F.assert_true(F.col("pairs").between(1, 64), F.lit("a template has 2 to 65 words"))
    return word_pairs(table.where(valid.isNull()), ["template", "label", "exact", "pairs"])


def diagonals(texts: DataFrame, keys: Sequence[str], templates: Sequence[Template]) -> DataFrame:
    """Votes for each diagonal of each template in each text, as bits of the template's word pairs."""

    def plain(word: str) -> Column:
        return F.translate(word, _UPPER, _LOWER)

    known = template_pairs(texts.sparkSession, templates).select(
        "template", "label", "exact", "pairs", "pair", F.col("at").alias("_t"), plain("first").alias("_first"), plain("second").alias("_second")
    )
    # The templates are an argument of the call, so their table is small.
    matches = word_pairs(texts, keys).join(F.broadcast(known), "pair")
    matches = matches.where((plain("first") == F.col("_first")) & (plain("second") == F.col("_second")))
    return (
        matches.groupBy(*keys, "template", "label", "exact", "pairs", (F.col("at") - F.col("_t")).cast("long").alias("diagonal"))
        .agg(F.expr("bit_or(shiftleft(1L, _t))").alias("votes"))
        .where(F.bit_count("votes") >= F.least("pairs", F.lit(MIN_VOTES)))
    )


def scan_licenses(
    docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES
) -> DataFrame:
    """Return doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score for each row of docs.

    n_base counts the places where an exact phrase stands; first_word and
    last_word are the smallest and largest number of their first words, from 0,
    and null without a place. labels adds those of notices of which at least
    MIN_SHARE stands within MAX_DRIFT neighbouring diagonals. Both lists are
    sorted, distinct and joined by commas, or empty. score is the largest share
    found of any template, 0 without a label.

    A-Z count as a-z. A null, empty or wordless text has no words and no labels.
    Each row is judged by its own text, also if its doc_id is null or repeated.
    Columns other than doc_id and text are neither read nor returned.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("_text", F.xxhash64(F.coalesce("text", F.lit(""))))
    keys = ["doc_id", "_text"]
    near = Window.partitionBy(*keys, "template").orderBy("diagonal").rangeBetween(0, MAX_DRIFT)
    merged = F.when(F.col("exact"), F.col("votes")).otherwise(F.expr("bit_or(votes)").over(near))
    share = F.bit_count(merged) / F.col("pairs")
    spans = diagonals(texts, keys, [*phrases, *notices]).withColumn("share", share)
    spans = spans.where(F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(MIN_SHARE))
    base = F.col("exact")

    def listed(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    found = spans.groupBy(*keys).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).alias("last_word"),
        listed(F.when(base, F.col("label"))).alias("base_labels"),
        listed(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    found = found.withColumnsRenamed({"doc_id": "_id", "_text": "_found"})
    own = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_found"))
    counted = texts.select("doc_id", "_text", count_words(F.col("text")).alias("n_words"))
    return counted.join(found, own, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
