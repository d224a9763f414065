"""Corpus operators on small made-up rows, compared with plain Python versions."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinemetric.llm.deobfuscation import character_model, disguised, restore, spaced_words
from cinemetric.llm.embedding_duplicates import embedding_duplicates
from cinemetric.llm.host_rules import quality_verdicts
from cinemetric.llm.importance import resample
from cinemetric.llm.line_dedup import dedup_lines
from cinemetric.llm.mixing import mix_sources
from cinemetric.llm.near_duplicates import near_duplicates
from cinemetric.llm.packing import pack_documents, plan_sequences
from cinemetric.llm.sharding import balanced_shards
from cinemetric.llm.token_files import read_token_files, write_token_files
from cinemetric.llm.tokens import tokenizer_json, word_encoder
from cinemetric.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, source string, label string, component string, size string"
STORY = " ".join(f"word{k}" for k in range(100))
# Made up for the tests: nulls, empty and very long texts, copies and a repeated row.
TEXTS = [
    STORY, STORY, STORY.replace("word50", "other"), None, "", " \n ", "one two", "ONE  two", "You idiot. Yes, you!",
    "A line that is repeated\nshort\nown line of nine", "a LINE that is repeated \nshort\n", "long " * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, [None, "a", "b"][k % 3], "x", "x", "x") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", "a", "x", "x", "x")], SCHEMA).cache()


def test_near_duplicates(docs):
    found = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    groups = {1: 0, 2: 0, 7: 6}
    assert found == {(k, groups.get(k, k), k not in groups) for k in range(len(TEXTS))} | {(None, None, True)}


def test_lines_stay_in_the_first_document_only(docs):
    left = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in dedup_lines(docs).collect()}
    assert left[0][0] == STORY and left[1] == ("", 1, 1)
    assert left[9] == (TEXTS[9], 3, 0) and left[10] == ("short\n", 3, 1)
    assert left[3] == ("", 1, 0) and left[None] == ("no id", 1, 0)


def test_packing_and_files_hold_tokenizer_ids(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {k: tokenizer.encode(text or "", add_special_tokens=False).ids for k, text in enumerate(TEXTS)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, with_ids=True).where("doc_id <> 6").collect():
        pieces[r["doc_id"]].append((r["piece"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert all(sum((part for _, part in sorted(own)), []) == [*ids[k], 1] for k, own in pieces.items())
    assert all(offset + length <= 4096 for own in sequences.values() for offset, length in own)
    parts, folder = write_token_files(docs.dropDuplicates(["doc_id"]))
    start = 0
    for r in read_token_files(spark, parts, folder).orderBy("doc_id").collect():
        own = [*ids[r["doc_id"]], 2]
        assert (r["start"], r["n_tokens"]) == (start, len(own))
        assert r["ids_crc32"] == zlib.crc32(np.array(own, dtype="<u4").tobytes())
        start += len(own)


def test_sequences_are_filled():
    plan = plan_sequences({6: 2, 5: 2, 4: 3, 3: 2}, capacity=10)
    assert sum(length * uses * per for length, _, uses, per, _, _ in plan) == 40
    assert max(first + uses for _, _, uses, _, first, _ in plan) == 4


def test_mix_meets_targets(spark):
    rows = [(k, "w " * (k % 7 + 1), "big" if k % 3 else "small") for k in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in mixed.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 7
    assert mixed.agg(F.max("copies")).first()[0] <= 2


def test_shards_are_even_and_keep_copies_together(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.floor(F.col("id") / 3).alias("text"))
    placed = balanced_shards(rows, F.col("text"), 7).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert {len(own) for own in slots.values()} == {142, 143}
    together = Counter(len({r["shard"] for r in placed if r["text"] == k}) for k in range(334))
    assert together[1] == 330  # 47 groups of three fit a shard


def test_a_very_large_group_leaves_the_others_whole(spark):
    """A third of the rows is one text; the others are pairs and single documents."""
    number = F.col("id")
    text = F.when(number < 1000, -1).when(number < 2400, F.floor(number / 2)).otherwise(number)
    rows = spark.range(3000).select(number.alias("doc_id"), text.alias("text"), F.lit(1).alias("size"))
    placed = balanced_shards(rows, F.col("text"), 40).collect()
    assert {(r["shard"], r["slot"]) for r in placed} == {(s, k) for s in range(40) for k in range(75)}
    homes = defaultdict(set)
    for r in placed:
        homes[r["text"]].add(r["shard"])
    assert len(homes.pop(-1)) == 14 and {len(own) for own in homes.values()} == {1}


def test_every_row_gets_a_quality_verdict(docs):
    found = quality_verdicts(docs).collect()
    assert len(found) == len(TEXTS) + 2
    verdicts = {r["doc_id"]: (r["n_words"], r["n_repeat_words"], r["kept"]) for r in found}
    assert verdicts[0] == (100, 0, True) and verdicts[11] == (20_000, 20_000, False) and verdicts[3] == (0, 0, False)


def test_models_without_labels_still_judge_every_row(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert resample(docs, labels).count() == len(TEXTS) + 2
    assert score_toxicity(docs, fit_toxicity(docs, labels)).where("score between 0 and 1").count() == len(TEXTS) + 2


def test_disguised_words_are_restored(spark):
    model = character_model(spark.createDataFrame([("you are an idiot and a loser " * 50,)], "text string"))
    disguises = ("1d10t", "i.d.i.o.t", "iidiioott", "looooser", "lloosseerr")
    assert [restore(word, model) for word in disguises] == ["idiot"] * 3 + ["loser"] * 2


def test_spaced_and_doubled_letters_are_noticed():
    assert spaced_words("an i d i o t  l o s e r, a  s  s\tend of x y") == ["i d i o t", "l o s e r", "a s s"]
    assert spaced_words("i   d   i   o   t") == ["i d i o t"]
    assert [disguised(word) for word in ("iidiioott", "committee", "success", "coffee", "aa", "")] == [True] + [False] * 5


def test_embedding_links(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.1], 1), (3, [1.0, 0.0], 2), (4, None, 1), (5, [0.0, 0.0], 1), (6, [float("nan"), 1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_duplicates(vectors).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4), 5: (0, 5), 6: (0, 6)}


def test_large_groups_of_embeddings_are_linked_completely(spark):
    """The vectors are made up for the test: 1,500 equal ones and 1,500 close ones."""
    axes = np.eye(16)
    close = axes[1] + np.random.default_rng(5).normal(0, 0.01, (1500, 16))
    rows = [(k, x.tolist(), 1) for k, x in enumerate([*[axes[0]] * 1500, *close])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embedding_duplicates(vectors).groupBy("component_id", "n_links").count().collect()
    assert {tuple(r) for r in found} == {(0, 1499, 1500), (1500, 1499, 1500)}


def test_groups_far_from_all_other_embeddings_are_found(spark):
    """The vectors are made up for the test: a label of two tight groups and nothing else."""
    noise = np.random.default_rng(5).normal(0, 0.01, (120, 16))
    rows = [(k, (np.eye(16)[k // 60] + x).tolist(), 1) for k, x in enumerate(noise)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embedding_duplicates(vectors).groupBy("component_id", "n_links").count().collect()
    assert {tuple(r) for r in found} == {(0, 59, 60), (60, 59, 60)}


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (near_duplicates, dedup_lines, pack_documents, mix_sources, quality_verdicts):
        assert operator(none).count() == 0


def test_words_give_the_ids_of_whole_texts():
    """The texts are made up for the test: odd white space, marks, cases and a special token."""
    texts = [None, "", " ", "  a  b ", "A.B. c., d.", "Hi<|endoftext|>X <|ENDOFTEXT|>", "éÉ. It's x's. İ ß.", "a\x0bb\x0cc\x1cd", "12,5. ...,", "éa. á"]
    definition = tokenizer_json()
    plain = Tokenizer.from_str(definition)
    expected = [np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for text in texts]
    encoder = word_encoder(definition)
    assert encoder.encode(pa.array(texts), 1) == expected
    assert encoder.encode(pa.array(texts).slice(3, 4), 1) == expected[3:7]
    assert encoder.encode(pa.array([], pa.string()), 1) == []
