"""Flat files of token ids with 64-bit document offsets, for training jobs that map them into memory.

A set of files is a folder. Part p has p.bin, its documents' ids one after
another as little-endian unsigned integers of 16 or 32 bits, and p.idx, a row of
64-bit integers: the documents' ids (doc_id), then the global position of each
document's first token, then the position after the last. Parts follow one
another in ascending doc_id order, and a part's first position is the sum of
the sizes of the parts before it.
"""

from __future__ import annotations

import mmap
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.tables import stored
from cinemetric.llm.tokens import tokenizer_json, word_encoder
from cinemetric.session import new_work_dir

END_ID = 2
_BATCH_ROWS = 500


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", folder))


def _map(folder: str, name: str) -> memoryview:
    """The bytes of a file, mapped into memory where the file system is a local or mounted one."""
    system, path = _filesystem(folder)
    if not isinstance(system, fs.LocalFileSystem):
        with system.open_input_file(f"{path}/{name}") as file:
            return memoryview(file.read())
    with open(f"{path}/{name}", "rb") as file:
        if not file.seek(0, 2):
            return memoryview(b"")
        return memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))


def _encode(definition: str, folder: str, end_id: int, width: str):
    """Write a partition's ids; each attempt has its own name, so a repeated task harms nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(definition), TaskContext.get().partitionId()
        name = f"{part:08d}-{uuid.uuid4().hex[:12]}"
        system, path = _filesystem(folder)
        docs, sizes = [np.empty(0, dtype="<i8")], [np.zeros(1, dtype="<i8")]
        with system.open_output_stream(f"{path}/{name}.bin") as out:
            for whole in batches:
                for at in range(0, whole.num_rows, _BATCH_ROWS):
                    batch = whole.slice(at, _BATCH_ROWS)
                    coded = encoder.encode(batch.column("text"), end_id)
                    docs.append(batch.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8"))
                    sizes.append(np.array([len(x) // 4 for x in coded], dtype="<i8"))
                    out.write(np.frombuffer(b"".join(coded), dtype="<u4").astype(width).tobytes())
        encoder.forget()
        ends = np.cumsum(np.concatenate(sizes))
        with system.open_output_stream(f"{path}/{name}.len") as out:
            out.write(np.concatenate([*docs, ends]).astype("<i8").tobytes())
        row = [{"part": part, "name": name, "tokens": int(ends[-1])}]
        yield pa.RecordBatch.from_pylist(row, pa.schema({"part": pa.int32(), "name": pa.string(), "tokens": pa.int64()}))

    return run


def _index(folder: str):
    """Turn a part's own offsets into global ones, once the part's base is known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _filesystem(folder)
        for batch in batches:
            for row in batch.to_pylist():
                values = np.frombuffer(_map(folder, f"{row['name']}.len"), dtype="<i8").copy()
                values[len(values) // 2 :] += row["base"]
                with system.open_output_stream(f"{path}/{row['name']}.idx") as out:
                    out.write(values.tobytes())
            yield batch

    return run


def write_token_files(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID) -> tuple[DataFrame, str]:
    """Write docs(doc_id, text) in doc_id order to a new folder of the shared work folder.

    Returns the parts (part, name, tokens, base, width) and the folder. Each
    text's ids are followed by end_id, and a null or empty text is end_id alone.
    Rows that share a doc_id are all written, next to each other. Rows without a
    doc_id have no place in the order and are left out. Ids take 16 bits if the
    vocabulary allows. An empty table gives no documents.
    """
    spark = docs.sparkSession
    definition, folder = tokenizer_json(tokenizer), new_work_dir(spark, "tokens")
    width = "<u2" if max(end_id + 1, word_encoder(definition).tokenizer.get_vocab_size()) <= 1 << 16 else "<u4"
    system, path = _filesystem(folder)
    system.create_dir(path, recursive=True)
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    parts = stored(
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_encode(definition, folder, end_id, width), "part int, name string, tokens long"),
        "parts",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    based = parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    based = based.repartition("part").mapInArrow(_index(folder), "part int, name string, tokens long, base long")
    return stored(based.withColumn("width", F.lit(width)), "parts"), folder


def read_token_files(spark: SparkSession, parts: DataFrame, folder: str) -> DataFrame:
    """Return doc_id, start, n_tokens and ids_crc32 (of 32-bit ids) of each document in the files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(_map(folder, f"{row['name']}.bin"), dtype=row["width"])
                index = np.frombuffer(_map(folder, f"{row['name']}.idx"), dtype="<i8")
                doc_ids, offsets = index[: len(index) // 2], index[len(index) // 2 :]
                local = (offsets - offsets[0]).tolist()
                crcs = [zlib.crc32(ids[lo:hi].astype("<u4").tobytes()) for lo, hi in zip(local[:-1], local[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(offsets[:-1]), pa.array(np.diff(offsets)), pa.array(crcs, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return parts.repartition("part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
