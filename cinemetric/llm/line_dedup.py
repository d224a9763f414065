"""Removal of lines that an earlier document already has, with SQL functions only.

Each line long enough to matter becomes a 128-bit hash. The hashes are
range-partitioned and, within a partition, sorted by document and position, so
the first occurrence of a hash is the first row of its run. A line that fills a
large part of the corpus is cut into slices by document, so it spreads over
several partitions; the slices' first documents are then compared with each
other in a small table. The result is not text but one bitmap per document, of
the lines to keep, with only those 64-bit words that drop something.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.llm.tables import stored

MIN_CHARS = 10
SLICES = 32
_WHITE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_WHITE)), _UPPER, _LOWER)


def dropped_lines(docs: DataFrame) -> DataFrame:
    """Return doc_id and dropped, a sparse bitmap, for each document that loses lines.

    dropped maps a word index to 64 bits; bit b of word w stands for line
    64 * w + b, counted from 0.
    """
    line = F.posexplode(F.transform(lines_of(F.col("text")), line_key)).alias("position", "key")
    keyed = (
        docs.where("doc_id is not null")
        .select("doc_id", line)
        .where(F.char_length("key") >= MIN_CHARS)
        .select(
            F.xxhash64("key").alias("hash_1"),
            F.xxhash64(F.lit(1), F.col("key")).alias("hash_2"),
            F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice"),
            "doc_id",
            "position",
        )
    )
    run = Window.partitionBy("hash_1", "hash_2", "slice").orderBy("doc_id", "position")
    sliced = stored(
        keyed.repartitionByRange("hash_1", "hash_2", "slice").withColumn("first", F.first("doc_id").over(run)),
        "lines",
    )
    firsts = sliced.groupBy("hash_1", "hash_2").agg(F.min("first").alias("owner"), F.max("doc_id").alias("last"))
    repeated = firsts.where("owner < last").drop("last")
    return (
        sliced.join(repeated, ["hash_1", "hash_2"])
        .where("doc_id <> owner")
        .groupBy("doc_id", F.shiftright("position", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, position % 64))").alias("bits"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Return docs with the text that is left, and n_lines, n_dropped and dropped.

    Lines are split at line feeds. A line whose key has at least MIN_CHARS
    characters and occurs in two or more documents stays only in the document
    with the smallest doc_id, where repeats of it stay too. Shorter lines always
    stay. A null text becomes an empty one, of one line. Rows without a doc_id
    keep their lines and take no part in the comparison; rows that share a
    doc_id count as one document and lose the same line numbers. Other columns
    pass through; columns named n_lines, n_dropped or dropped are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped", "dropped")
    marked = docs.join(dropped_lines(docs.select("doc_id", "text")), "doc_id", "left")
    lines = lines_of(F.col("text"))
    bits = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, b: n + F.bit_count(b))
    kept = F.filter(
        lines,
        lambda _, i: F.coalesce(F.getbit(F.try_element_at("dropped", F.shiftright(i, 6)), i % 64), F.lit(0)) == 0,
    )
    text = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return marked.withColumns(
        {
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(bits, F.lit(0)).cast("long"),
            "text": text,
        }
    ).select(*docs.columns, "n_lines", "n_dropped", "dropped")
