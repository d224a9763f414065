"""Metadata lookups that survive a stop, and the order in which to make them.

The replies of the metadata service are kept in the ``replies`` table of a
warehouse. A run asks only for keys without a usable reply there and publishes
each wave of answers before it asks for the next. Answers of the wave under way
are kept in files next to the tables (see ``live_service``), so a run that is
stopped repeats no answered call.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.operators import enrich
from cinemetric.operators.numbering import number_in_order
from cinemetric.plans.warehouse import Warehouse
from cinemetric.sources.lookup import Fetch, fetch_replies

REPLIES = "replies"
DUE = "due_keys"
REPLY_COLUMNS = ("t", "y", "status", "body", "fetched_at")
#: Calls of one wave. At one call per 0.3 s a wave takes five minutes.
CALLS_PER_WAVE = 1_000

Service = Callable[[DataFrame], DataFrame]


def stored_service(replies: DataFrame, failed_at: Column) -> Service:
    """A service that answers from stored replies; a key without one fails at ``failed_at``."""

    def ask(keys: DataFrame) -> DataFrame:
        answers = enrich.null_safe_key_join(keys, enrich.latest_replies(replies), "left")
        return answers.withColumn("fetched_at", F.coalesce("fetched_at", failed_at))

    return ask


def live_service(warehouse: Warehouse, fetch: Fetch, partitions: int, **options) -> Service:
    """The web service behind ``fetch``, called at a limited rate; see ``sources.lookup.fetch_replies``."""
    return lambda keys: fetch_replies(keys, fetch, partitions, answers=f"{warehouse.root}/_answers", **options)


def fetch_missing(
    warehouse: Warehouse, keys: DataFrame, service: Service, calls_per_wave: int | None = CALLS_PER_WAVE
) -> DataFrame:
    """Ask ``service`` for all ``keys`` without a usable stored reply; return the keys it was asked for.

    ``service`` takes a table of distinct (t, y) and returns one reply for each;
    ``live_service`` makes the live one. Its answers, failures too,
    are appended to the warehouse. Without ``calls_per_wave`` all keys are one wave.
    """
    tx = warehouse.begin()
    if REPLIES not in tx.tables:
        tx.replace(REPLIES, warehouse.spark.createDataFrame([], "t string, y int, status int, body string, fetched_at timestamp"))
    tx.replace(DUE, enrich.keys_to_fetch(keys, tx.staged(REPLIES)).select("t", "y"))
    tx.commit()
    due = warehouse.read(DUE)
    waves = -(-due.count() // calls_per_wave) if calls_per_wave else 1
    for wave in range(waves):
        tx = warehouse.begin()
        own = due.where(F.pmod(F.xxhash64("t", "y"), F.lit(waves)) == wave)
        tx.append(REPLIES, service(own).select(*REPLY_COLUMNS))
        tx.commit()
    return due


def response_table(warehouse: Warehouse, keys: DataFrame) -> DataFrame:
    """The stored answer for each key: t, y, status and body."""
    return enrich.answer_keys(keys, warehouse.read(REPLIES))


def plan_calls(due: DataFrame, movies: DataFrame, totals: DataFrame, daily_quota: int) -> DataFrame:
    """Spread the lookups of ``due`` over days of ``daily_quota`` calls, most rated movies first.

    ``movies`` holds movieId, lookup_title and lookup_year; ``totals`` the number
    of ratings per movie as row_count. Keys with equally many ratings follow in
    the order of title and year.
    """
    rated = (
        movies.join(totals, "movieId")
        .groupBy(F.col("lookup_title").alias("t"), F.col("lookup_year").alias("y"))
        .agg(F.sum("row_count").alias("rating_rows"))
    )
    counted = enrich.null_safe_key_join(due.select("t", "y"), rated, "left")
    order = F.struct((-F.coalesce("rating_rows", F.lit(0))).alias("less"), "t", "y")
    placed = number_in_order(counted.select(order.alias("key")), "key", "position")
    position = F.col("position").cast("long")
    return placed.select(
        "key.t",
        "key.y",
        (-F.col("key.less")).alias("rating_rows"),
        position.alias("position"),
        (F.floor((position - 1) / daily_quota) + 1).alias("day"),
    )
