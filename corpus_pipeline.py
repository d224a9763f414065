"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, lines that an earlier document has go, one document of each
group of near-duplicates stays, sources are mixed to their weights, and what is
left is packed into sequences of token ids. Each stage's result is stored, so a
failed run loses at most one stage.

Documents need the columns doc_id and text, and source for the mixing. doc_id may
be null or repeated: every row is judged by itself. All other columns, whatever
their names, come out of each stage but the last as they went in, except that
n_chars follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.line_dedup import dedup_lines
from cinemetric.llm.mixing import mix_sources
from cinemetric.llm.near_duplicates import near_duplicates
from cinemetric.llm.packing import pack_documents
from cinemetric.llm.tables import read_table, stored
from cinemetric.llm.toxicity import fit_toxicity, score_toxicity


#: Digests of toxic texts up to this many (16 bytes each) are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def bundled(docs: DataFrame) -> DataFrame:
    """doc_id, text and one column, rest, with all others: no operator's own columns can clash with them."""
    others = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("row"), *others).alias("rest"))


def unbundled(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs from rows that bundled made."""
    return rows.select(
        *(F.col(c) if c in ("doc_id", "text") else F.col(f"rest.c{k}").alias(c) for k, c in enumerate(docs.columns))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't reject.

    A verdict depends on the text alone. Only digests of rejected texts come back
    from the scoring, and all documents with such a text go. Null texts stay.
    """
    model = fit_toxicity(docs, read_table(spark, base_dir, "labels"))
    digest = [F.xxhash64("text"), F.xxhash64(F.lit(1), F.col("text"))]
    texts = docs.select("doc_id", "text", digest[0].alias("digest_1"), digest[1].alias("digest_2")).where("text is not null")
    scored = score_toxicity(texts, model, ["doc_id", "digest_1", "digest_2"])
    rejected = stored(scored.where("predicted = 1").select("digest_1", "digest_2").distinct(), "rejected")
    if rejected.count() <= BROADCAST_ROWS:
        rejected = F.broadcast(rejected)
    return docs.join(rejected, (digest[0] == rejected["digest_1"]) & (digest[1] == rejected["digest_2"]), "left_anti")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Store bundled docs with a key of its own for each row, as doc_id may be null or repeated."""
    return stored(bundled(docs).withColumn("_row", F.monotonically_increasing_id()), "rows")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the lines that a document with a smaller id has too.

    A null text becomes an empty one.
    """
    own_id = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "_row"))
    left = dedup_lines(with_row_keys(docs).withColumn("doc_id", own_id)).withColumn("doc_id", F.col("doc_id.doc_id"))
    left = unbundled(left, docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and all without an id.

    Texts without words are in no group and stay.
    """
    rows = with_row_keys(docs)
    known = rows.where("doc_id is not null")
    groups = near_duplicates(known.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(known.select("_row", "doc_id"), "_row")
    members = stored(members, "members")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_row"))
    copies = members.join(first, "_row", "left_anti").select("_row")
    return unbundled(rows.join(copies, "_row", "left_anti"), docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them. Those without a source form one of their own."""
    rows = with_row_keys(docs)
    source = F.col(f"rest.c{docs.columns.index('source')}").alias("source")
    copies = mix_sources(rows.select("doc_id", "text", source, "_row"), row_key="_row").where("copies > 0")
    taken = rows.join(copies.select("_row", "copies"), "_row")
    return unbundled(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of equal length."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table of base_dir and return the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
