"""Quality rules that learn from a document's host.

Every document is measured. Each host's share of documents that fail a rule is
then shrunk towards that of all hosts by a beta prior, whose strength comes from
how much the hosts differ. In hosts whose shrunk share lies far above those of the
others, the limits that a document must meet are tighter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm import wordhash
from cinemetric.llm.tables import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
#: Symbols for each word, or repeated lines for each 5 words: above LIMIT a document
#: fails in any host, above STRICT_LIMIT only in a suspect one.
LIMIT = 0.2
STRICT_LIMIT = 0.1
#: A host is suspect if its shrunk share lies this many standard deviations of the prior above the prior's mean.
SUSPECT_SPREADS = 2.0
_BATCH_ROWS = 1000
_SYMBOLS = np.zeros(256, dtype=np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1


def _repeated_words(found: wordhash.Words) -> np.ndarray:
    """Words of each row that lie in a window of REPEAT_WINDOW words found twice or more in the row."""
    first = found.first
    rows = len(first) - 1
    windows = wordhash.windows(found.hashes, REPEAT_WINDOW)
    covered = np.zeros(len(found.hashes) + 1, dtype=np.int64)
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo > REPEAT_WINDOW:
            own = windows[lo : hi - REPEAT_WINDOW + 1]
            order = np.argsort(own, kind="stable")
            same = np.diff(own[order].view(np.int64)) == 0
            if same.any():
                twice = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
                inside = np.zeros(hi - lo + 1, dtype=np.int64)
                np.add.at(inside, twice, 1)
                np.add.at(inside, twice + REPEAT_WINDOW, -1)
                covered[lo:hi] = np.cumsum(inside[:-1]) > 0
    total = np.concatenate(([0], np.cumsum(covered)))
    return total[first[1:]] - total[first[:-1]] if rows else np.empty(0, dtype=np.int64)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")] if text else []
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, _BATCH_ROWS):
            batch = whole.slice(at, _BATCH_ROWS)
            found = wordhash.words(batch.column("text"), fold_case=False, count_chars=True)
            raw, offsets = wordhash.text_buffer(batch.column("text"))
            symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[raw])))
            chars = np.concatenate(([0], np.cumsum(found.chars)))
            repeated = _repeated_words(found)
            lines = [_repeated_lines(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pc.cast(batch.column("host"), pa.string()),
                    pa.array(np.diff(found.first).astype(np.int64)),
                    pa.array(np.diff(chars[found.first])),
                    pa.array(np.diff(symbols[offsets])),
                    pa.array(lines, pa.int64()),
                    pa.array(repeated),
                ],
                names=["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            )


def host_rates(measured: DataFrame) -> DataFrame:
    """Return host, n, failed, rate and suspect; rate is the shrunk share of the host's documents with failed = true.

    The prior beta(a, b) has the mean and the spread of the hosts' shares, after
    the part of the spread that chance explains is taken off.
    """
    hosts = stored(
        measured.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("failed"), 1)).alias("failed")),
        "hosts",
    )
    total, failed, several = hosts.agg(F.sum("n"), F.sum("failed"), F.count(F.lit(1))).first()
    mean = failed / total if total else 0.0
    share = F.col("failed") / F.col("n")
    spread, chance = hosts.agg(
        F.avg((share - mean) * (share - mean)), F.avg(F.lit(mean * (1 - mean)) / F.col("n"))
    ).first()
    between = max((spread or 0.0) - (chance or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / between - 1, 1.0) if several else 1.0
    rate = (F.col("failed") + strength * mean) / (F.col("n") + strength)
    bound = mean + SUSPECT_SPREADS * (mean * (1 - mean) / (strength + 1)) ** 0.5
    return hosts.withColumn("rate", rate).withColumn("suspect", F.col("rate") > bound)


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Return the measures of each document, base_failed, host_rate, suspect_host and kept.

    The columns are doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and those verdicts. A document fails the base rule with fewer
    than MIN_WORDS words or with more than half its words in repeated windows.
    A null text has no words. Documents without a host form one of their own.
    Every row gets its verdict, also if its doc_id is null or repeated.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    named = F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit(""))
    measures = stored(
        docs.select("doc_id", named.alias("host"), F.col("text").cast("string").alias("text")).mapInArrow(
            _measure,
            f"doc_id {kind}, host string, n_words long, word_chars long, n_symbols long, "
            "n_dup_lines long, n_repeat_words long",
        ),
        "measures",
    )
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    noise = F.greatest(F.col("n_symbols"), 5 * F.col("n_dup_lines")) / F.greatest(F.col("n_words"), F.lit(1))
    measured = measures.withColumns({"base_failed": base, "noise": noise})
    rates = host_rates(measured.select("host", (base | (F.col("noise") > LIMIT)).alias("failed")))
    judged = measured.join(
        rates.select("host", F.col("rate").alias("host_rate"), F.col("suspect").alias("suspect_host")), "host"
    )
    limit = F.when(F.col("suspect_host"), STRICT_LIMIT).otherwise(LIMIT)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("noise") <= limit)).drop("host", "noise")
