"""Loading the catalog's change feed day by day, with a quality gate for each day.

A day is applied whole or not at all. Which days pass is found for all new days at
once, from one row per day and changed movie, and the passed ones are then merged
in one version together with the ledger, the rows held back and the last day seen.
A run that is stopped before that version has changed nothing; the next run takes
up all days after the last one seen.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import text, timecols
from cinemetric.operators import changes as ch
from cinemetric.plans import loads
from cinemetric.plans.lookups import Service
from cinemetric.plans.warehouse import Warehouse
from cinemetric.session import stored

LEDGER = "daily_loads"
HELD_BACK = "held_back_changes"
MARK = "catalog_changes_day"
LEDGER_SCHEMA = "day date, change_rows long, upserted_movies long, year_known long, passed boolean, movie_count long"

log = logging.getLogger(__name__)


def with_day(changes: DataFrame) -> DataFrame:
    """The changes with the UTC day they were made on."""
    return changes.withColumn("day", timecols.utc_date(timecols.instant_seconds(F.col("changed_at"))))


def daily_winners(changes: DataFrame) -> DataFrame:
    """The last change of each movie on each day."""
    chosen = F.min_by(F.struct("op", "title", "genres", "changed_at"), ch.tie_order())
    return ch.valid_changes(changes).groupBy("day", "movieId").agg(chosen.alias("w")).select("day", "movieId", "w.*")


def movie_counts(winners: DataFrame, movie_ids: DataFrame, days: list) -> dict:
    """By how much the number of movies changes on each of ``days`` if only these days are applied."""
    known = movie_ids.select("movieId", F.lit(True).alias("_loaded"))
    after = F.col("op") == ch.UPSERT
    before = F.coalesce(F.lag(after).over(Window.partitionBy("movieId").orderBy("day")), F.col("_loaded"), F.lit(False))
    steps = winners.where(F.col("day").isin(days)).join(known, "movieId", "left")
    steps = steps.select("day", (after.cast("int") - before.cast("int")).alias("_step"))
    return {r["day"]: r["n"] for r in steps.groupBy("day").agg(F.sum("_step").alias("n")).collect()}


def judge_days(changes: DataFrame, winners: DataFrame, movie_ids: DataFrame, min_year_share: float) -> list[tuple]:
    """Ledger rows of all days, in order. There is one row per day, so they fit the driver."""
    known = text.release_year(F.col("title")).isNotNull()
    upsert = F.col("op") == ch.UPSERT
    judged = winners.groupBy("day").agg(F.count_if(upsert).alias("upserted"), F.count_if(upsert & known).alias("known"))
    rows = changes.groupBy("day").agg(F.count(F.lit(1)).alias("n")).join(judged, "day", "left").fillna(0).collect()
    rows = sorted(rows, key=lambda r: r["day"])
    passed = [r["day"] for r in rows if not r["upserted"] or r["known"] / r["upserted"] > min_year_share]
    loaded = movie_ids.count()
    while True:
        steps, count, counts, emptied = movie_counts(winners, movie_ids, passed), loaded, {}, None
        for row in rows:
            count += steps.get(row["day"], 0)
            counts[row["day"]] = count
            if not count and row["day"] in passed:
                emptied = row["day"]
                break
        if emptied is None:
            return [(r["day"], r["n"], r["upserted"], r["known"], r["day"] in passed, counts[r["day"]]) for r in rows]
        passed.remove(emptied)  # a day that leaves no movie isn't applied, so later days start from other movies


def load_days(
    warehouse: Warehouse, changes: DataFrame, service: Service, min_year_share: float = loads.MIN_YEAR_SHARE
) -> DataFrame:
    """Apply all days after the last one seen that pass the gate; return the ledger of all days so far.

    A day passes if more than ``min_year_share`` of the movies it upserts have a
    known release year and at least one movie is left after it. Rows of other days
    go to the table of held-back changes, and a warning names each such day.
    """
    tx = warehouse.begin()
    dated = with_day(changes)
    if tx.marks.get(MARK):
        dated = dated.where(F.col("day") > F.lit(tx.marks[MARK]).cast("date"))
    dated = stored(dated, "daily-changes")
    winners = stored(daily_winners(dated), "daily-winners")
    ledger = judge_days(dated, winners, tx.staged("movies").select("movieId"), min_year_share)
    passed = [row[0] for row in ledger if row[4]]
    for day, _, upserted, known, fine, _ in ledger:
        if not fine:
            log.warning("changes of %s held back: %d of %d movies have a release year", day, known, upserted)
    if passed:
        loads.stage_refresh(tx, winners.where(F.col("day").isin(passed)).drop("day"), service)
    if not ledger and LEDGER in tx.tables:
        return warehouse.read(LEDGER)
    if ledger:
        tx.set_mark(MARK, str(ledger[-1][0]))
    tx.append(LEDGER, warehouse.spark.createDataFrame(ledger, LEDGER_SCHEMA))
    tx.append(HELD_BACK, dated.where(~F.col("day").isin(passed)))
    tx.commit()
    return warehouse.read(LEDGER)
