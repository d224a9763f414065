"""Streams split into several files and restarted match the batch results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from cinemetric import schemas
from cinemetric.operators import ratings as rops
from cinemetric.plans.etl import CatalogLoad
from cinemetric.sources.tables import read_inputs
from cinemetric.streaming import jobs as streams


def split_by_arrival(df, column, parts, path):
    """Write ``df`` as ``parts`` files in arrival order under ``path``."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(column)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(f"{path}/part-{i:03d}")
    return path


def test_movie_totals_across_batches_and_restart(spark, scratch, data_root):
    load = CatalogLoad(read_inputs(spark, f"{data_root}/sf0.001"))
    src = f"{scratch}/src"
    import os

    os.makedirs(src)
    ranked = load.inputs.user_ratings
    split_dir = split_by_arrival(ranked, "received_at", 4, f"{scratch}/parts")
    files = sorted(
        os.path.join(root, f) for root, _, fs in os.walk(split_dir) for f in fs if f.endswith(".parquet")
    )
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(os.path.dirname(f)) + ".parquet"))
    stream = streams.file_stream(spark, src, load.inputs.user_ratings.schema, max_files_per_trigger=1)
    streams.keep_movie_totals(stream, load.movie_ids, out, chk)
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(os.path.dirname(f)) + ".parquet"))
    stream = streams.file_stream(spark, src, load.inputs.user_ratings.schema, max_files_per_trigger=1)
    got = streams.keep_movie_totals(stream, load.movie_ids, out, chk)
    expected = load.totals.select("movieId", "row_count", "rating_count", "rating_sum")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_first_arrivals_match_batch_dedupe(spark, scratch, data_root):
    inputs = read_inputs(spark, f"{data_root}/odd")
    split = split_by_arrival(inputs.user_ratings, "received_at", 3, f"{scratch}/parts")
    stream = streams.file_stream(spark, f"{split}/*", inputs.user_ratings.schema, max_files_per_trigger=1)
    got = streams.first_arrivals(stream, f"{scratch}/out", f"{scratch}/chk")
    expected = rops.dedupe_events(inputs.user_ratings).select(*streams.EVENT_KEYS, F.col("first_received_at"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_events_of_a_log_are_grouped_in_parts_of_a_fixed_size(spark, scratch, monkeypatch):
    """The ratings are made up for the test: copies, values that are missing, and an earlier copy read later."""
    monkeypatch.setattr(streams, "LOG_ROWS_PER_PART", 10)
    day = [dt.datetime(2026, 1, d, tzinfo=dt.UTC) for d in (1, 2, 3)]
    odd = [(None, None, None, None), (1, 1, None, 7), (1, 1, 4.0, None)]
    batches = [[(u, 1, 4.0, u, day[1]) for u in range(40)] + [(*event, day[1]) for event in odd * 2]]
    batches.append([(u, 1, 4.0, u, day[0]) for u in range(5)] + [(u, 1, 4.0, u, day[2]) for u in range(5, 60)] + [(*event, day[0]) for event in odd])
    plans, given = [], []
    for batch in batches:
        given += batch
        spark.createDataFrame(batch, schemas.USER_RATINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        stream = streams.file_stream(spark, f"{scratch}/src/*", schemas.USER_RATINGS)
        got = streams.first_arrivals(stream, f"{scratch}/out", f"{scratch}/chk")
        want = rops.dedupe_events(spark.createDataFrame(given, schemas.USER_RATINGS)).select(*got.columns[:4], "first_received_at")
        assert got.count() == want.count() and got.exceptAll(want).count() == 0
        plans.append(got._jdf.queryExecution().executedPlan().toString())
    assert "Exchange" not in plans[0] and "Aggregate" not in plans[0]  # a batch has each event once
    assert ", 11)" in plans[1] and plans[1].count("- Exchange") == 1 and "SortAggregate" not in plans[1]  # 43 and 63 rows
