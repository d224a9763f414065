"""Importance resampling against a plain version built on zlib, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from cinemetric.llm import position_crc
from cinemetric.llm.target_sample import drawn_documents, sample_towards

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank string, weight string"


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_checksums_equal_zlib(monkeypatch):
    rng = random.Random(1)
    lengths = [1, 5, 255, 256, 257, 511, 512, 513, 1030]
    for _ in range(100):
        monkeypatch.setattr(position_crc, "SLICE_BYTES", rng.choice([7, 50, 300, 1 << 18]))
        texts = [
            rng.choice([None, "", "".join(rng.choices("aB0 é.\n漢", k=rng.randrange(80))), " ".join("x" * n for n in rng.sample(lengths, 6))])
            for _ in range(rng.randrange(6))
        ]
        found = Counter()
        for crc, row in position_crc.word_features(pa.array(texts, pa.string())):
            found.update(zip(crc.tolist(), row.tolist()))
        assert found == Counter((crc, row) for row, text in enumerate(texts) for crc in features(text))


def expected_sample(docs, target, keep_percent, min_words, buckets=10_000):
    corpus, wanted = (Counter(f % buckets for text in texts for f in features(text)) for texts in ([t for _, t in docs], target))
    s_all, t_all = corpus.total() + buckets, wanted.total() + buckets
    rows = []
    for doc_id, text in docs:
        own = [f % buckets for f in features(text)]
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        rows.append((doc_id, len(own), weight, score))
    able = sorted((r for r in rows if r[1] >= 2 * min_words - 1), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): k + 1 for k, r in enumerate(able[: len(able) * keep_percent // 100])}
    return Counter((*r, ranks.get(id(r))) for r in rows)


def test_sample_equals_the_plain_version(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(300)]
    docs = [*enumerate(texts), (300, None), (301, ""), (302, "... \n"), (303, "long Text " * 30_000), (7, texts[7]), (None, "a b c " * 20)]
    target = [" ".join(vocabulary[:20]) * 3, None]
    table = spark.createDataFrame([(*row, "x", "x", "x") for row in docs], SCHEMA)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    sample = sample_towards(table, wanted)
    assert Counter(map(tuple, sample.collect())) == expected_sample(docs, target, 25, 20)
    kept = drawn_documents(table, sample)
    assert kept.columns == table.columns and kept.count() >= sample.where("rank is not null").count()


def test_scores_tie_and_tables_may_be_empty(spark):
    same = spark.createDataFrame([(5, "a b c")] * 8 + [(None, None)], "doc_id long, text string")
    none = same.limit(0)
    ranks = sorted(r["rank"] or 0 for r in sample_towards(same, none, keep_percent=50, min_words=3).collect())
    assert ranks == [0, 0, 0, 0, 0, 1, 2, 3, 4]
    assert sample_towards(none, same).count() == 0
