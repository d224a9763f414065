"""Rating operators: catalog filtering, per-movie totals, dedupe and per-user views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import timecols
from cinemetric.operators.skew import deal, salted_join
from cinemetric.schemas import RATING_COLUMNS

EVENT_COLUMNS = ["userId", "movieId", "rating", "timestamp"]


def ratings_of_movies(ratings: DataFrame, movie_ids: DataFrame, hot: dict | None = None) -> DataFrame:
    """Rows whose ``movieId`` is a loaded movie; repeats and NULL ratings kept.

    A left semi join, salted on frequent movies so that a popular title does
    not land in one task.
    """
    joined = salted_join(ratings, movie_ids.select("movieId"), "movieId", "left_semi", hot)
    return joined.select(*ratings.columns)


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Per ``movieId``: ``row_count``, ``rating_count``, ``rating_sum`` and unrounded ``avg_rating``.

    The aggregation runs map-side first, so a movie with a large share of the
    rows adds one partial row per map task to the shuffle.
    """
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("rating").alias("rating_count"),
            F.sum("rating").alias("rating_sum"),
        )
        .withColumn("avg_rating", F.try_divide(F.col("rating_sum"), F.col("rating_count")))
    )


def catalog_movie_totals(ratings: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Totals of loaded movies: aggregate all ratings first, then keep loaded ids.

    Equal to aggregating the semi-joined ratings, but the join runs on one row
    per movie instead of one row per rating.
    """
    return movie_totals(ratings).join(movie_ids.select("movieId"), "movieId")


def rounded_mean(total: str = "rating_sum", count: str = "rating_count", places: int = 2):
    """Mean rounded half away from zero; NULL when the count is 0."""
    return F.round(F.try_divide(F.col(total), F.col(count)), places)


def dedupe_events(ratings: DataFrame) -> DataFrame:
    """One row per distinct (userId, movieId, rating, timestamp), NULLs equal.

    ``copies`` counts the rows and ``first_received_at`` is the earliest arrival.
    """
    return ratings.groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received_at")
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Current rating per (userId, movieId): greatest timestamp (NULL lowest), then
    latest arrival, then greater rating (NULL lowest).

    The greatest ordering struct, which holds both returned values, is found
    map-side first, so a user who re-rates one movie many times costs constant state.
    """
    order = F.struct(
        F.col("timestamp").isNotNull().alias("a"),
        F.col("timestamp").alias("b"),
        F.col("received_at").alias("c"),
        F.col("rating").isNotNull().alias("d"),
        F.col("rating").alias("e"),
    )
    return (
        ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
        .groupBy("userId", "movieId")
        .agg(F.max(order).alias("r"))
        .select("userId", "movieId", F.col("r.e").alias("rating"), F.col("r.b").alias("timestamp"))
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per movie and non-null rating value."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movieId", "rating")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Per non-null userId: rating count and mean, distinct movies, first and last time."""
    return (
        ratings.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(
            F.count("rating").alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            F.count_distinct("movieId").alias("distinct_movies"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def rating_zscores(ratings: DataFrame, hot_users: dict | None = None) -> DataFrame:
    """Each rating against its rater's mean and population standard deviation.

    Per-user moments are a partial aggregation; joining them back to the rows
    is salted on frequent raters.  ``z`` is NULL when the deviation is 0.
    """
    rows = ratings.where(F.col("userId").isNotNull() & F.col("rating").isNotNull())
    stats = rows.groupBy("userId").agg(
        F.avg("rating").alias("_mean"), F.stddev_pop("rating").alias("_sd")
    )
    joined = salted_join(rows.select(*RATING_COLUMNS), stats, "userId", "inner", hot_users)
    z = F.when(F.col("_sd") != 0, (F.col("rating") - F.col("_mean")) / F.col("_sd"))
    return joined.select("userId", "movieId", "timestamp", "rating", z.alias("z"))


def monthly_activity(ratings: DataFrame, parts: int | None = None) -> DataFrame:
    """Per UTC month of the rating time: rows, ratings, mean and distinct raters."""
    rows = ratings.where(F.col("timestamp").isNotNull())
    rows = rows.select(timecols.utc_month(F.col("timestamp")).alias("month"), "userId", "rating")
    return (
        deal(rows, parts, "month", "userId")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("rating").alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            F.count_distinct("userId").alias("distinct_users"),
        )
    )


def arrival_report(ratings: DataFrame) -> DataFrame:
    """Per UTC month of arrival: rows, late (over a day), early and missing-time counts."""
    arrived = timecols.instant_seconds(F.col("received_at"))
    ts = F.col("timestamp")
    delay = F.unix_micros("received_at") - ts * 1_000_000
    return ratings.groupBy(timecols.utc_month(arrived).alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(delay > timecols.SECONDS_PER_DAY * 1_000_000).alias("late_count"),
        F.count_if(delay < 0).alias("early_count"),
        F.count_if(ts.isNull()).alias("missing_time_count"),
    )


# Rating times before this instant (1995-01-01 UTC) are implausible.
EARLIEST_PLAUSIBLE = 788_918_400
TIME_CATEGORIES = ("missing", "too_early", "after_arrival", "valid")


def time_quality(ratings: DataFrame) -> DataFrame:
    """Rows per rating-time category; all four categories appear, 0 included."""
    ts = F.col("timestamp")
    category = (
        F.when(ts.isNull(), F.lit("missing"))
        .when(ts < EARLIEST_PLAUSIBLE, F.lit("too_early"))
        .when(ts > timecols.instant_seconds(F.col("received_at")), F.lit("after_arrival"))
        .otherwise(F.lit("valid"))
    )
    counts = ratings.agg(
        *[F.count_if(category == c).alias(c) for c in TIME_CATEGORIES]
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in TIME_CATEGORIES)
    return counts.selectExpr(f"stack({len(TIME_CATEGORIES)}, {stacked}) AS (category, row_count)")


SESSION_GAP_SECONDS = 1800


def rating_sessions(ratings: DataFrame, gap: int = SESSION_GAP_SECONDS, parts: int | None = None) -> DataFrame:
    """Per-user sessions split by gaps over ``gap`` seconds.

    Rows are first collapsed to (user, timestamp) counts, so repeats and equal
    times cost one row; a new session starts where the gap to the previous
    distinct time exceeds ``gap``, and a running sum numbers the sessions.
    """
    rows = ratings.where(F.col("userId").isNotNull() & F.col("timestamp").isNotNull()).select("userId", "timestamp")
    times = deal(rows, parts, "userId").groupBy("userId", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    by_time = Window.partitionBy("userId").orderBy("timestamp")
    starts = times.withColumn(
        "_start",
        F.coalesce((F.col("timestamp") - F.lag("timestamp").over(by_time) > gap).cast("int"), F.lit(1)),
    ).withColumn("_session", F.sum("_start").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("userId", "_session").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.sum("_n").cast("long").alias("row_count"),
    ).drop("_session")


def activity_cohorts(ratings: DataFrame) -> DataFrame:
    """Users by month of first rating, counted as active in each later month."""
    rows = ratings.where(F.col("userId").isNotNull() & F.col("timestamp").isNotNull())
    active = rows.select("userId", timecols.month_index(F.col("timestamp")).alias("_m")).distinct()
    first = active.groupBy("userId").agg(F.min("_m").alias("_c"))
    cohort_month = F.date_format(
        F.make_date(F.floor(F.col("_c") / 12).cast("int") + 1970, F.pmod(F.col("_c"), F.lit(12)) + 1, F.lit(1)),
        "yyyy-MM",
    )
    return (
        active.join(first, "userId")
        .groupBy("_c", (F.col("_m") - F.col("_c")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
        .select(cohort_month.alias("cohort_month"), "months_since", "active_users")
    )
