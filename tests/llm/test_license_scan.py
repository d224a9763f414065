"""License notices against a plain search for phrases, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cinemetric.llm.license_scan import Template, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
SCHEMA = "doc_id long, text string, labels string, score string, at string"


def plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, name) for name, p in PHRASES.items() for k in range(len(words)) if words[k : k + len(p)] == p]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in places}))


def scan(spark, texts, **options):
    rows = [(k, text, "x", "x", "x") for k, text in enumerate(texts)]
    return {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA), **options).collect()}


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["cc", "CC-BY", "by", "General", "public", "license", "All rights", "reserved.", "é", "K", "x1", "\n", "..."]
    texts = [rng.choice(["", " "]) + " ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    texts += [None, "", ". ,", "word " * 50_000 + "all rights reserved", "cc by " * 5000]
    found = scan(spark, texts)
    for k, text in enumerate(texts):
        r = found[k]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain(text)


def test_notices_are_found_with_small_changes(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "licensed under the well known apache license, version 2.0",
        "Released under an MIT License; released under the other terms",
        "Permission is granted free of charge to any person obtaining a copy of this software",
        "This work is licensed under the GNU General Public License, version 3.",
        "the license of the driver was released under pressure",
    ]
    found = [(r["labels"], r["base_labels"]) for _, r in sorted(scan(spark, texts).items())]
    assert found == [("apache-2.0", ""), ("apache-2.0", ""), ("", ""), ("mit", ""), ("gpl,gpl-3.0", "gpl"), ("", "")]


def test_rows_are_judged_one_by_one(spark):
    rows = [(1, "cc by"), (1, "cc by"), (1, "none"), (None, "all rights reserved"), (None, None)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r["doc_id"], r["n_base"], r["score"]) for r in found.collect()) == Counter(
        [(1, 1, 1.0), (1, 1, 1.0), (1, 0, 0.0), (None, 1, 1.0), (None, 0, 0.0)]
    )
    assert scan_licenses(found.select("doc_id", "labels").withColumnRenamed("labels", "text").limit(0)).count() == 0


def test_templates_have_a_bounded_length(spark):
    with pytest.raises(Exception, match="2 to 65 words"):
        scan(spark, ["some text"], notices=[Template("long", "word " * 66)])
