"""Unusual values with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cinemetric import schemas
from cinemetric.functions.replies import reply_object
from cinemetric.functions.text import runtime_minutes
from cinemetric.operators.ratings import activity_cohorts, arrival_report
from cinemetric.plans import loads
from cinemetric.plans.warehouse import Warehouse
from cinemetric.sources.lookup import request_url
from cinemetric.streaming import jobs as streams

NOON = datetime(2026, 1, 5, 12, tzinfo=timezone.utc)
SCHEMA = "userId long, movieId long, rating double, timestamp long, received_at timestamp"


def test_only_whole_json_objects_are_replies(spark):
    bodies = ['{"a":"b"}', "{'a':'b'}", '{"a":NaN}', '{"a":"b"} more', '{"a":"b"},{"a":"c"}', "[]", "true", None]
    rows = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, body string")
    found = rows.where(reply_object(F.col("body")).isNotNull()).select("k").collect()
    assert [r["k"] for r in found] == [0]


def test_runtime_must_be_nothing_else(spark):
    rows = spark.createDataFrame([("81 min",), ("81 min\n",), ("81 min.",)], "t string")
    assert [r[0] for r in rows.select(runtime_minutes(F.col("t"))).collect()] == [81, None, None]


def test_cohort_before_1970(spark):
    rows = spark.createDataFrame([(1, 1, 4.0, -86_400, NOON)], SCHEMA)
    assert activity_cohorts(rows).first()["cohort_month"] == "1969-12"


def test_half_a_second_over_a_day_is_late(spark):
    given = int(NOON.timestamp())
    times = [NOON + timedelta(days=1), NOON + timedelta(days=1, milliseconds=500), NOON - timedelta(milliseconds=500)]
    report = arrival_report(spark.createDataFrame([(1, 1, 4.0, given, t) for t in times], SCHEMA)).first()
    assert (report["late_count"], report["early_count"]) == (1, 1)


def test_request_names_the_year_only_where_known():
    assert request_url("http://host/", "key", "Up & Away", 1999) == "http://host/?type=movie&t=Up+%26+Away&y=1999&apikey=key"
    assert "y=" not in request_url("http://host/", "", "Tide", None).replace("apikey=", "")


@pytest.mark.parametrize("zone", ["America/New_York", "UTC", "Asia/Tokyo"])
def test_ratings_are_appended_once_in_any_time_zone(spark, scratch, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        movies = spark.createDataFrame([(1,)], "movieId long")
        rows = [(u, 1, 4.0, 0, NOON + timedelta(hours=u)) for u in range(20)]
        early, late = spark.createDataFrame(rows[:12], SCHEMA), spark.createDataFrame(rows, SCHEMA)
        warehouse = Warehouse(spark, scratch)
        for delivery in (early, early.limit(0), early, late, late):
            loads.append_new_ratings(warehouse, delivery, movies)
        assert sorted(r["userId"] for r in warehouse.read("ratings").collect()) == list(range(20))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_future_dated_rating_does_not_drop_ratings_on_time(spark, scratch):
    for day in range(4):
        at = NOON + timedelta(days=day)
        given = [int(at.timestamp()) - 60, int((at + timedelta(days=900)).timestamp()) if day == 0 else int(at.timestamp())]
        rows = spark.createDataFrame([(1, 1, 4.0, t, at) for t in given], SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = streams.file_stream(spark, f"{scratch}/in", schemas.USER_RATINGS, 1)
    counts = streams.hourly_counts_with_watermark(stream, f"{scratch}/out", f"{scratch}/state")
    assert counts.agg(F.sum("row_count")).first()[0] >= 4  # the last day's windows are still open
