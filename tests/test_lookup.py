"""The distributed fetch job with a fake service: one call per key, pacing, failures."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from cinemetric.plans import lookups
from cinemetric.plans.warehouse import Warehouse
from cinemetric.sources.lookup import fetch_replies


def fake_service(title, year):
    # A made-up service: one title fails at the transport level.
    if title == "Broken":
        raise TimeoutError("no answer")
    return 200, json.dumps({"Response": "True", "Title": title, "Year": str(year)})


def test_fetch_once_per_key_with_failures(spark):
    keys = spark.createDataFrame(
        [("Amber Road", 1995), ("Amber Road", 1995), ("Broken", None), ("Tide", None), ("Tide", 2001)], "t string, y int"
    )
    pauses = spark.sparkContext.accumulator(0)

    def sleep(seconds):
        pauses.add(1)

    replies = fetch_replies(keys, fake_service, partitions=2, delay=0.0, sleep=sleep).cache()
    got = {(r["t"], r["y"]): r["status"] for r in replies.collect()}
    assert got == {("Amber Road", 1995): 200, ("Broken", None): None, ("Tide", None): 200, ("Tide", 2001): 200}
    assert pauses.value == 4
    assert replies.where(F.col("fetched_at").isNull()).count() == 0


def test_killed_task_repeats_no_answered_call(spark, scratch):
    """The service is made up for the test: the machine goes down in the middle of the first run."""
    keys = spark.createDataFrame([(f"Film {i}", i) for i in range(12)] + [("Busy", None)], "t string, y int")
    warehouse, log = Warehouse(spark, f"{scratch}/warehouse"), f"{scratch}/calls"

    def service(last_call):
        def fetch(title, year):
            with open(log, "a+") as calls:
                calls.seek(0)
                if len(calls.readlines()) == last_call:
                    os._exit(1)
                calls.write(f"{title}\n")
            return (503, None) if title == "Busy" else (200, json.dumps({"Response": "True", "Title": title}))

        return lookups.live_service(warehouse, fetch, partitions=1, delay=0.0)

    with pytest.raises(Exception, match="crashed|exited|EOF|lost|aborted"):
        lookups.fetch_missing(warehouse, keys, service(7))
    lookups.fetch_missing(warehouse, keys, service(None))
    calls = open(log).read().split("\n")[:-1]
    assert sorted(c for c in calls if c != "Busy") == sorted(f"Film {i}" for i in range(12))
    answers = {r["t"]: r["status"] for r in lookups.response_table(warehouse, keys).collect()}
    assert answers == {f"Film {i}": 200 for i in range(12)} | {"Busy": 503}


def test_stopped_run_repeats_no_answered_call(spark, scratch):
    keys = spark.createDataFrame([(f"Film {i}", None) for i in range(40)] + [("Broken", None)], "t string, y int")
    warehouse, calls, pauses = Warehouse(spark, scratch), spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0.0)
    waves = []

    def fetch(title, year):
        calls.add(1)
        return fake_service(title, year)

    def service(wave):
        if len(waves) == 2:
            raise KeyboardInterrupt  # the run is stopped before its third wave
        waves.append(wave)
        return fetch_replies(wave, fetch, partitions=2, sleep=lambda seconds: pauses.add(seconds / 2))

    with pytest.raises(KeyboardInterrupt):
        lookups.fetch_missing(warehouse, keys, service, calls_per_wave=10)
    before = calls.value
    answered = warehouse.read(lookups.REPLIES).where("status = 200").count()
    assert 0 < answered < 40
    waves = [None] * 3
    lookups.fetch_missing(warehouse, keys, service, calls_per_wave=10)
    assert calls.value - before == 41 - answered
    assert pauses.value == pytest.approx(0.3 * calls.value)
    answers = {r["t"]: r["status"] for r in lookups.response_table(warehouse, keys).collect()}
    assert answers == {f"Film {i}": 200 for i in range(40)} | {"Broken": None}
