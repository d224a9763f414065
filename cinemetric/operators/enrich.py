"""Metadata enrichment: lookup keys, reply selection, decoding and the enrichment join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions import replies as rf
from cinemetric.functions import text
from cinemetric.schemas import LOOKUP_FIELDS

# Statuses after which a key must be asked again: transport failures (NULL),
# authorization and rate-limit refusals, and server errors.
RETRY_STATUSES = (401, 429)
SERVER_ERROR_FROM = 500


def lookup_keys(movies: DataFrame) -> DataFrame:
    """Distinct (``t``, ``y``) requests of movies with a title; one call per key."""
    return (
        movies.where(F.col("lookup_title").isNotNull())
        .select(F.col("lookup_title").alias("t"), F.col("lookup_year").alias("y"))
        .distinct()
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """The reply that answers each (``t``, ``y``): latest ``fetched_at``, then status 200,
    then the smallest body (binary order, NULL last), then the smallest status.

    ``min_by`` over an ordering struct is a partial aggregate, so many replies
    of one key cost one row per map task, and grouping treats a NULL year as
    one key.
    """
    order = F.struct(
        (-F.unix_micros("fetched_at")).alias("a"),
        F.coalesce(F.col("status") != 200, F.lit(True)).alias("b"),
        F.col("body").isNull().alias("c"),
        F.col("body").alias("d"),
        F.col("status").alias("e"),
    )
    chosen = F.min_by(F.struct("status", "body", "fetched_at"), order)
    return replies.groupBy("t", "y").agg(chosen.alias("r")).select("t", "y", "r.status", "r.body", "r.fetched_at")


def null_safe_key_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``t`` and a NULL-safe ``y``; the result keeps the left key columns."""
    r = right.withColumnRenamed("t", "_rt").withColumnRenamed("y", "_ry")
    cond = (F.col("t") == F.col("_rt")) & F.col("y").eqNullSafe(F.col("_ry"))
    return left.join(r, cond, how).drop("_rt", "_ry")


def answer_keys(keys: DataFrame, replies: DataFrame) -> DataFrame:
    """Response table: one row per key with the selected reply's ``status`` and ``body``.

    A key with no stored reply gets NULL status and body, as a failed call.
    """
    chosen = latest_replies(replies).select("t", "y", "status", "body")
    return null_safe_key_join(keys, chosen, "left").select("t", "y", "status", "body")


def decode_replies(replies: DataFrame) -> DataFrame:
    """``hit`` and the six metadata fields of each reply row.

    The body is parsed in a step of its own, as all fields read the result.
    """
    keep = [c for c in replies.columns if c not in ("status", "body")]
    read = replies.withColumn("_read", rf.framed_reply(F.col("body")))
    parsed = read.select(*keep, "status", rf.reply_object(F.col("body"), F.col("_read")).alias("_object"))
    return parsed.select(*keep, *rf.decoded_columns(F.col("status"), F.col("_object")))


def reply_outcome(status, body):
    """One of hit, not_found, bad_body, http_error or no_reply for a reply."""
    obj = rf.reply_object(body)
    hit = rf.reply_hit(status, obj)
    return (
        F.when(status.isNull(), F.lit("no_reply"))
        .when(status != 200, F.lit("http_error"))
        .when(hit, F.lit("hit"))
        .when(obj.isNull(), F.lit("bad_body"))
        .otherwise(F.lit("not_found"))
    )


def enrich_movies(movies: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join decoded responses on the lookup key; exactly one row per movie.

    Without a matching response every field is ``N/A``; a JSON null in a hit
    stays NULL.  ``BoxOfficeParsed`` is the gross read as a 64-bit integer.
    """
    decoded = decode_replies(responses.select("t", "y", "status", "body")).withColumnRenamed("t", "_rt").withColumnRenamed("y", "_ry")
    cond = (F.col("lookup_title") == F.col("_rt")) & F.col("lookup_year").eqNullSafe(F.col("_ry"))
    joined = movies.join(decoded, cond, "left")
    matched = F.col("_rt").isNotNull()
    fields = {f: F.when(matched, F.col(f)).otherwise(F.lit(rf.NOT_AVAILABLE)) for f in LOOKUP_FIELDS}
    return joined.select(
        "movieId",
        "title",
        "clean_title",
        "year",
        "decade",
        "genres",
        fields["Director"].alias("Director"),
        fields["Plot"].alias("Plot"),
        fields["BoxOffice"].alias("BoxOffice"),
        text.box_office_amount(fields["BoxOffice"]).alias("BoxOfficeParsed"),
        fields["Runtime"].alias("Runtime"),
        fields["Country"].alias("Country"),
        fields["imdbRating"].alias("imdbRating"),
    )


def keys_to_fetch(keys: DataFrame, cache: DataFrame) -> DataFrame:
    """Keys to ask the service now, with ``reason`` ``missing`` or ``retry``.

    A key is fetched again when its latest cached reply is a transport failure
    (NULL status), an authorization or rate-limit refusal, or a server error;
    any other answer, including a ``Response: False`` body, is kept.
    """
    latest = latest_replies(cache).select("t", "y", "status").withColumn("_cached", F.lit(True))
    joined = null_safe_key_join(keys, latest, "left")
    status = F.col("status")
    retry = status.isNull() | status.isin(*RETRY_STATUSES) | (status >= SERVER_ERROR_FROM)
    reason = F.when(F.col("_cached").isNull(), F.lit("missing")).when(retry, F.lit("retry"))
    return joined.select("t", "y", reason.alias("reason")).where(F.col("reason").isNotNull())


def reply_conflicts(replies: DataFrame) -> DataFrame:
    """Keys with at least two different status-200 bodies (a NULL body is no body)."""
    ok = replies.where(F.col("status") == 200)
    per_body = ok.groupBy("t", "y", "body").agg(
        F.count(F.lit(1)).alias("_n"), F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")
    )
    return (
        per_body.groupBy("t", "y")
        .agg(
            F.sum("_n").cast("long").alias("replies"),
            F.count("body").alias("distinct_bodies"),
            F.min("_first").alias("first_fetched_at"),
            F.max("_last").alias("last_fetched_at"),
        )
        .where(F.col("distinct_bodies") >= 2)
    )
