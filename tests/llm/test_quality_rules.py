"""Host rules and importance weights against plain versions, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cinemetric.llm.host_rules import quality_verdicts
from cinemetric.llm.importance import resample


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_version(spark):
    rng = random.Random(11)
    parts = ["a", "bb", "é#", "$", "\n", "\n", " ", "\t", "漢字", "<x>", "\x0b"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)] + [None, "", "\n\n", "w " * 50_000]
    docs = spark.createDataFrame([(k, t, "s", "x") for k, t in enumerate(texts)], "doc_id long, text string, source string, kept string")
    found = {r["doc_id"]: r for r in quality_verdicts(docs).collect()}
    for k, text in enumerate(texts):
        r, expected = found[k], measures(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_only_a_clearly_worse_host_is_judged_more_strictly(spark):
    """Host h0 has many pages full of symbols; every host has pages with some symbols, which pass elsewhere."""
    plain, some, many = (" ".join(f"w{k}" for k in range(100)) + " #" * n for n in (0, 15, 40))
    rows = []
    for host in range(20):
        bad = 60 if host == 0 else 5
        texts = [many] * bad + [some] * 10 + [plain] * (90 - bad)
        rows += [(100 * host + k, text, f"h{host}") for k, text in enumerate(texts)]
    judged = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"] // 100 for r in judged.where("suspect_host").select("doc_id").collect()} == {0}
    dropped = Counter(r["doc_id"] // 100 for r in judged.where("not kept").collect())
    assert dropped == {host: 70 if host == 0 else 5 for host in range(20)}


def test_word_pairs_tell_texts_apart(spark):
    """Good and other texts hold the same words, in the order of the alphabet or against it."""
    rng = random.Random(12)
    words = sorted("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(60))
    rows, labels = [], []
    for k in range(600):
        at = rng.randrange(40)
        run = words[at : at + 20]
        rows.append((k, " ".join(run if k % 3 == 0 else run[::-1])))
        labels.append((k, int(k % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sample = resample(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    kept = {r["doc_id"] for r in sample.where(F.col("kept") & F.col("held_out")).collect()}
    assert len(kept) > 20 and sum(k % 3 == 0 for k in kept) >= 0.9 * len(kept)
