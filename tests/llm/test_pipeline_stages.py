"""The pipeline's stages on documents with odd ids and columns, and the whole run."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_near_duplicates, drop_repeated_lines, mix, pack, run

SCHEMA = "doc_id long, text string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(k, text, "web", len(text)) for k, text in rows], SCHEMA)


def test_lines_go_only_from_the_row_that_repeats_them(spark):
    rows = [(1, "a line found twice"), (5, "a line found twice\nfirst"), (5, "a line of its own\nsecond"), (None, "a line found twice")]
    left = drop_repeated_lines(spark, _docs(spark, rows), "").collect()
    expected = [rows[0], (5, "first"), rows[2], rows[3]]
    assert Counter((r["doc_id"], r["text"]) for r in left) == Counter(expected)


def test_a_copy_does_not_take_other_texts_of_its_id_along(spark):
    rows = [(3, "one two three"), (5, "one two three"), (5, "four five six"), (5, "four five six"), (None, "one two three")]
    left = drop_near_duplicates(spark, _docs(spark, rows), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in left) == Counter([rows[0], rows[2], rows[4]])


def test_mix_takes_every_row_by_itself(spark):
    rows = [(None if k % 2 else 7, f"text {k}") for k in range(40)]
    taken = Counter(r["text"] for r in mix(spark, _docs(spark, rows), "").collect())
    assert len(taken) == 40 and max(taken.values()) <= 2
    assert abs(taken.total() - 60) <= 1


CLASHING = ("score", "predicted", "held_out", "copies", "n_lines", "_row", "rest", "copy", "dropped", "a.b")


def test_stages_leave_columns_of_any_name_alone(spark, scratch):
    """The texts and labels are made up for the test."""
    texts = [None, "", "you idiot you idiot", *(f"some plain text about {k} boats" for k in range(20))]
    rows = [(k, text, "web", *[f"{k}{c}" for c in CLASHING]) for k, text in enumerate(texts)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    docs = spark.createDataFrame(rows, schema)
    labels = [(k, 1, int(k == 2)) for k in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in STAGES[:-1]:
        left = stage(spark, docs, scratch)
        assert left.columns == docs.columns
        own = {tuple(r[3:]) for r in left.collect()}
        assert own and own <= {r[3:] for r in rows}
    assert pack(spark, docs, scratch).count() == len(texts)


def test_whole_run(spark, data_root):
    pieces = run(spark, f"{data_root}/sf0.01")
    assert pieces.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    toxic = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("toxic = 1")
    assert 0 < pieces.select("doc_id").distinct().count() < documents.count()
    assert pieces.join(toxic, "doc_id", "left_semi").select("doc_id").distinct().count() <= toxic.count() / 10
