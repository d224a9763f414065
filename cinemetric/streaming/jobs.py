"""Streaming jobs: running totals, deduplication, windows and merges.

Sources are Parquet folders (or a single file) read as file streams, so new
files are picked up in arrival order; ``max_files_per_trigger`` bounds a
micro-batch.  Two sink patterns keep results exactly-once across restarts:

* Running aggregates use Spark's stateful streaming aggregation in update
  mode.  Each micro-batch writes only the keys it changed into its own
  ``batch_id=N`` folder of a ``KeyedLog``; a replayed batch overwrites the
  same folder with the same rows.  Readers take the newest row of each key.
* Merges that must see the stored table (catalog upserts, latest replies)
  run in ``foreachBatch`` as warehouse transactions whose commit records the
  batch id; a replayed batch id is skipped.

State and progress live in the checkpoint folder given by the caller.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinemetric import schemas
from cinemetric.functions import timecols
from cinemetric.functions.replies import reply_hit, reply_object
from cinemetric.operators import changes as ch
from cinemetric.operators.catalog import derive_movies
from cinemetric.operators.enrich import latest_replies
from cinemetric.operators.skew import deal
from cinemetric.plans.warehouse import Warehouse


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder, a glob, or one Parquet file.

    The stream source needs a folder or a glob, so a single file is named by
    a glob that matches only it (its last character as a one-character
    class); the check lists files without reading data.
    """
    p = path.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not any(ch in p for ch in "*?[{"):
        files = spark.read.schema(schema).parquet(p).inputFiles()
        if len(files) == 1 and files[0].rstrip("/").endswith(p):
            p = p[:-1] + "[" + p[-1] + "]"
    return reader.parquet(p)


#: Rows of a log that are grouped in one task, if few of them share a key.
LOG_ROWS_PER_PART = 250_000


class KeyedLog:
    """A table stored as one folder per micro-batch; the newest row of a key wins."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def current(self) -> DataFrame:
        rows = self.spark.read.parquet(self.root)
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        newest = F.max_by(F.struct(*values), F.col("batch_id"))
        return rows.groupBy(*self.keys).agg(newest.alias("_v")).select(*self.keys, "_v.*")

    def current_of_many(self) -> DataFrame:
        """As ``current``, for a log in which most keys occur once.

        Partial results would then be as many as the rows, so the rows are dealt into
        parts of a fixed size and grouped there. A batch holds each key once, and a
        log of one batch is returned as it is.
        """
        rows = self.spark.read.parquet(self.root)
        if len({file.split("/")[-2] for file in rows.inputFiles()}) == 1:
            return rows.drop("batch_id")
        newest = [F.max_by(c, "batch_id").alias(c) for c in rows.columns if c not in self.keys and c != "batch_id"]
        return deal(rows, -(-rows.count() // LOG_ROWS_PER_PART), *self.keys).groupBy(*self.keys).agg(*newest)


def run_to_completion(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is checkpointed."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_name(checkpoint: str) -> str:
    """A name for the stream that a checkpoint folder belongs to; batch ids count within it."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def _keyed_sink(log: KeyedLog) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: log.write_batch(batch, batch_id)


# -- running rating totals -------------------------------------------------------


def movie_totals_stream(ratings: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Per loaded movie: rows, non-null ratings and their sum, as a streaming aggregate."""
    known = ratings.join(movie_ids.select("movieId"), "movieId", "left_semi")
    return known.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    )


def keep_movie_totals(ratings: DataFrame, movie_ids: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Keep per-movie totals current in ``out_root``; returns the current totals."""
    log = KeyedLog(ratings.sparkSession, f"{out_root}/{stream_name(checkpoint)}", ["movieId"])
    writer = movie_totals_stream(ratings, movie_ids).writeStream.outputMode("update").foreachBatch(_keyed_sink(log))
    run_to_completion(writer, checkpoint)
    return log.current().select("movieId", "row_count", "rating_count", "rating_sum")


def keep_daily_counts(ratings: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Daily counts by UTC day of rating time; late rows update their day."""
    day = timecols.floor_to(F.col("timestamp"), timecols.SECONDS_PER_DAY).alias("day_start")
    agg = (
        ratings.where(F.col("timestamp").isNotNull())
        .groupBy(day)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count("rating").alias("rating_count"), F.sum("rating").alias("rating_sum"))
    )
    log = KeyedLog(ratings.sparkSession, f"{out_root}/{stream_name(checkpoint)}", ["day_start"])
    run_to_completion(agg.writeStream.outputMode("update").foreachBatch(_keyed_sink(log)), checkpoint)
    return log.current().select(
        "day_start", "row_count", "rating_count", F.try_divide(F.col("rating_sum"), F.col("rating_count")).alias("avg_rating")
    )


def hourly_counts_with_watermark(ratings: DataFrame, out_path: str, checkpoint: str, delay: str = "1 day") -> DataFrame:
    """Hourly event-time counts; ratings later than the watermark ``delay`` are dropped.

    A rating dated after its own arrival counts in the hour it arrived, so a
    wrong clock cannot push the watermark past ratings that are on time.
    Windows are emitted once, when the watermark passes their end, to an
    append-only Parquet sink (exactly-once through its own commit log).
    """
    given = F.least(F.timestamp_seconds("timestamp"), F.col("received_at"))
    events = ratings.where(F.col("timestamp").isNotNull()).withColumn("event_time", given)
    counts = (
        events.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count("rating").alias("rating_count"))
        .select(F.col("window.start").alias("hour_start"), "row_count", "rating_count")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out_path)
    run_to_completion(writer, checkpoint)
    return ratings.sparkSession.read.parquet(out_path)


EVENT_KEYS = ["userId", "movieId", "rating", "timestamp"]


def first_arrivals(ratings: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """One row per distinct rating event with the arrival time of its first copy.

    The streaming aggregate keeps the earliest ``received_at`` per event in the
    state store, so a copy arriving any time later changes nothing; keys are
    compared with NULLs equal.
    """
    agg = ratings.groupBy(*EVENT_KEYS).agg(F.min("received_at").alias("received_at"))
    log = KeyedLog(ratings.sparkSession, f"{out_root}/{stream_name(checkpoint)}", EVENT_KEYS)
    run_to_completion(agg.writeStream.outputMode("update").foreachBatch(_keyed_sink(log)), checkpoint)
    return log.current_of_many().select(*EVENT_KEYS, "received_at")


WEEK = timecols.SECONDS_PER_WEEK


def weekly_movie_counts(ratings: DataFrame, movie_ids: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Per week of rating time and loaded movie: rows with a time and a rating."""
    known = ratings.where(F.col("timestamp").isNotNull() & F.col("rating").isNotNull()).join(
        movie_ids.select("movieId"), "movieId", "left_semi"
    )
    agg = known.groupBy(timecols.floor_to(F.col("timestamp"), WEEK).alias("window_start"), "movieId").agg(
        F.count(F.lit(1)).alias("rating_count")
    )
    log = KeyedLog(ratings.sparkSession, f"{out_root}/{stream_name(checkpoint)}", ["window_start", "movieId"])
    run_to_completion(agg.writeStream.outputMode("update").foreachBatch(_keyed_sink(log)), checkpoint)
    return log.current()


def top_per_week(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies of each week, ranked from 1."""
    order = Window.partitionBy("window_start").orderBy(F.desc("rating_count"), F.asc("movieId"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("window_start", F.col("rank").cast("int"), "movieId", "rating_count")
    )


# -- merges into stored tables -------------------------------------------------------


def _merge_once(warehouse: Warehouse, mark: str, batch_id: int, merge: Callable[[], dict[str, DataFrame]]) -> None:
    """Run ``merge`` and commit its tables unless ``batch_id`` is already committed."""
    done = warehouse.marks().get(mark)
    if done is not None and int(done) >= batch_id:
        return
    tx = warehouse.begin()
    for name, df in merge().items():
        tx.replace(name, df)
    tx.set_mark(mark, str(batch_id))
    tx.commit()


CATALOG_TABLE = "movies_stream"


def _change_key(prefix: str = ""):
    def c(name: str):
        return F.col(prefix + name)

    return F.struct(
        (-F.unix_micros(c("changed_at"))).alias("a"),
        (c("op") != ch.DELETE).alias("b"),
        c("title").isNull().alias("c"),
        c("title").alias("d"),
        c("genres").isNull().alias("e"),
        c("genres").alias("f"),
    )


def merge_catalog_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of changes to the stored rows, ignoring changes older than
    the last applied change of a movie (same tie order as the batch winner).

    Stored rows keep the winning change's ``op`` and ``changed_at``; deletes
    stay as tombstones so a later, older upsert cannot revive a movie.
    """
    wins = ch.winning_changes(ch.valid_changes(batch)).select(
        "movieId", "op", "title", "genres", "changed_at"
    )
    joined = current.alias("c").join(wins.alias("w"), "movieId", "full")
    take_new = F.col("w.op").isNotNull() & (
        F.col("c.op").isNull()
        | F.col("c.changed_at").isNull()
        | F.coalesce(_change_key("w.") < _change_key("c."), F.lit(False))
    )
    def pick(name: str):
        return F.when(take_new, F.col(f"w.{name}")).otherwise(F.col(f"c.{name}")).alias(name)

    return joined.select("movieId", pick("op"), pick("title"), pick("genres"), pick("changed_at"))


def stream_catalog_upsert(
    spark: SparkSession, base_movies: DataFrame, changes_path: str, warehouse: Warehouse, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge the change feed, read as a stream, into the stored movies table."""
    if CATALOG_TABLE not in warehouse.manifest():
        tx = warehouse.begin()
        tx.replace(
            CATALOG_TABLE,
            base_movies.select(
                "movieId", F.lit(ch.UPSERT).alias("op"), "title", "genres", F.lit(None).cast("timestamp").alias("changed_at")
            ),
        )
        tx.commit()

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_once(
            warehouse,
            f"catalog_stream_batch/{stream_name(checkpoint)}",
            batch_id,
            lambda: {CATALOG_TABLE: merge_catalog_batch(warehouse.read(CATALOG_TABLE), batch)},
        )

    stream = file_stream(spark, changes_path, schemas.CATALOG_CHANGES, max_files_per_trigger)
    run_to_completion(stream.writeStream.foreachBatch(merge), checkpoint)
    stored = warehouse.read(CATALOG_TABLE).where(F.col("op") == ch.UPSERT)
    return derive_movies(stored.select("movieId", "title", "genres")).select(*schemas.BASE_MOVIE_COLUMNS)


REPLY_TABLE = "replies_current"


def stream_latest_reply(
    spark: SparkSession, replies_path: str, warehouse: Warehouse, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the selected reply of every lookup key current as replies stream in."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        def merged() -> dict[str, DataFrame]:
            rows = batch.select("t", "y", "status", "body", "fetched_at")
            if REPLY_TABLE in warehouse.manifest():
                rows = warehouse.read(REPLY_TABLE).unionByName(rows)
            return {REPLY_TABLE: latest_replies(rows)}

        _merge_once(warehouse, f"reply_stream_batch/{stream_name(checkpoint)}", batch_id, merged)

    stream = file_stream(spark, replies_path, schemas.LOOKUP_REPLIES, max_files_per_trigger)
    run_to_completion(stream.writeStream.foreachBatch(merge), checkpoint)
    current = warehouse.read(REPLY_TABLE)
    return current.select(
        "t", "y", "status", "body", "fetched_at", reply_hit(F.col("status"), reply_object(F.col("body"))).alias("hit")
    )
