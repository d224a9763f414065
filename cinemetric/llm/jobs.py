"""Entry points of the form job(spark, base_dir) -> DataFrame over a corpus folder.

The folder holds documents.parquet (doc_id, text, lang, source), labels.parquet
(doc_id, quality, toxic), embeddings.parquet (vec_id, embedding, label) and
benchmark.parquet (item_id, text). Each job applies one operator to the whole
table and returns its decisions in a compact form, with checksums in place of
texts and tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.embedding_duplicates import embedding_duplicates
from cinemetric.llm.host_rules import quality_verdicts
from cinemetric.llm.importance import resample
from cinemetric.llm.license_scan import scan_licenses
from cinemetric.llm.line_dedup import dedup_lines
from cinemetric.llm.mixing import mix_sources
from cinemetric.llm.near_duplicates import near_duplicates
from cinemetric.llm.packing import pack_documents
from cinemetric.llm.sharding import balanced_shards
from cinemetric.llm.tables import read_table
from cinemetric.llm.target_sample import sample_towards
from cinemetric.llm.token_files import read_token_files, write_token_files
from cinemetric.llm.toxicity import fit_toxicity, score_toxicity
from cinemetric.llm.whitening import whiten

SHARDS = 40


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, base_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, base_dir, "labels")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of what is left."""
    left = dedup_lines(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of sources takes from each document."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"))
    taken = F.col("size") * F.col("copies")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def host_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of each document and a verdict that takes its host into account."""
    return quality_verdicts(read_table(spark, base_dir, "documents"))


def importance_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sample of documents that resemble those labelled as good."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point in nearly the same direction."""
    return embedding_duplicates(read_table(spark, base_dir, "embeddings"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as flat token files and list what the files hold."""
    parts, folder = write_token_files(read_table(spark, base_dir, "documents"))
    return read_token_files(spark, parts, folder)


def even_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assign documents to shards of equal row counts, copies of a text together."""
    docs = read_table(spark, base_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = balanced_shards(sized, F.struct("text_hash", "text_crc32", "size"), SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def target_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every document for resembling the benchmark texts, and the rank of those drawn."""
    return sample_towards(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading whitened coordinates of every embedding, one row per component."""
    white = whiten(read_table(spark, base_dir, "embeddings"))
    coordinates = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of")
    rows = white.select("vec_id", "n", "deviation", "identity_error", coordinates)
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "of.whitened",
        "of.explained",
        "identity_error",
    )


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices found in every document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
