"""Entry points of the form ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is a folder holding ``movie_catalog.parquet``,
``user_ratings.parquet``, ``lookup_replies.parquet`` and
``catalog_changes.parquet``.  Each job reads them with fixed schemas, runs one
query or load step and returns its result as a lazy ``DataFrame``; jobs that
store tables write them under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric import schemas
from cinemetric.operators import catalog as cat
from cinemetric.operators import changes, clusters, enrich, genres, integrity, models, ratings, similarity, sketches, title_match
from cinemetric.operators.skew import salted_join
from cinemetric.plans import club_films, daily_load, loads, lookups, merges, movie_history, reports, suite
from cinemetric.plans.etl import CatalogLoad
from cinemetric.plans.warehouse import Warehouse
from cinemetric.schemas import BASE_MOVIE_COLUMNS
from cinemetric.session import new_work_dir, stored
from cinemetric.sources.tables import read_fixed, read_inputs, table_path
from cinemetric.streaming import jobs as streams


def catalog_load(spark: SparkSession, base_dir: str) -> CatalogLoad:
    return CatalogLoad(read_inputs(spark, base_dir))


# -- the nine standard reports -------------------------------------------------


def top_rated_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.top_rated_movie(load.movies_base, load.all_totals)


def top_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.top_genres(load.all_totals, load.named_links)


def top_director(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_director(catalog_load(spark, base_dir).movies)


def ratings_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.ratings_by_year(load.movies_base, load.all_totals)


def most_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.most_rated_movies(load.movies_base, load.all_totals)


def genres_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.genres_by_decade(load.movies_base, load.named_links)


def top_external_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_external_scores(catalog_load(spark, base_dir).movies)


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.table_counts(
        {"movies": load.movie_ids, "ratings": load.ratings, "genres": load.genres, "movie_genres": load.movie_genres}
    )


def enrichment_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.enrichment_coverage(catalog_load(spark, base_dir).movies)


# -- load steps ----------------------------------------------------------------


def title_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.parse_titles(read_inputs(spark, base_dir).movie_catalog)


def genre_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return genres.genre_tokens(read_inputs(spark, base_dir).movie_catalog)


def limit_catalog(spark: SparkSession, base_dir: str, n: int | None = 100) -> DataFrame:
    return cat.limit_in_file_order(read_inputs(spark, base_dir).movie_catalog, n)


def genre_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_load(spark, base_dir).genres


def genre_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_load(spark, base_dir).movie_genres


def ratings_for_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_load(spark, base_dir).ratings


def lookup_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.decode_replies(read_inputs(spark, base_dir).lookup_replies).select(
        "t", "y", "fetched_at", "hit", "Director", "Plot", "BoxOffice", "Runtime", "Country", "imdbRating"
    )


def catalog_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_load(spark, base_dir).quarantine


def lookup_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    outcome = enrich.reply_outcome(F.col("status"), F.col("body"))
    counts = load.responses.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("key_count"))
    names = spark.createDataFrame(
        [("hit",), ("not_found",), ("bad_body",), ("http_error",), ("no_reply",)], "outcome string"
    )
    return names.join(counts, "outcome", "left").select(
        "outcome", F.coalesce("key_count", F.lit(0)).alias("key_count")
    )


def reply_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.reply_conflicts(read_inputs(spark, base_dir).lookup_replies)


def lookup_cached(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return enrich.keys_to_fetch(load.lookup_keys, load.inputs.lookup_replies)


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.quality_gate(catalog_load(spark, base_dir).movies_base)


# -- analytic reports ------------------------------------------------------------


def movie_rating_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_load(spark, base_dir).totals


def genre_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.genre_rating_stats(load.named_links.select("genre_name").distinct(), load.named_links, load.all_totals)


def top_movies_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.top_movies_per_genre(load.movies_base, load.all_totals, load.named_links)


def best_movie_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.best_movie_per_year(load.movies_base, load.all_totals)


def director_filmography(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.director_filmography(load.movies, load.all_totals)


def genre_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return genres.genre_cooccurrence(load.named_links)


def box_office_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.box_office_by_decade(catalog_load(spark, base_dir).movies)


def movies_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.movies_by_country(catalog_load(spark, base_dir).movies)


def runtime_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.runtime_by_genre(load.movies, load.named_links)


def decade_genre_share(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.decade_genre_share(load.movies_base, load.named_links)


def movie_rank_in_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.movie_rank_in_decade(load.movies_base, load.all_totals)


def genre_trend_by_rating_year(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.genre_trend_by_rating_year(load.inputs.user_ratings, load.named_links, load.hot_movies, load.rating_parts)


def user_genre_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.user_genre_affinity(load.inputs.user_ratings, load.named_links, load.hot_movies, load.rating_parts)


def catalog_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    keyed = catalog_load(spark, base_dir).movies_keyed.where(F.col("lookup_title").isNotNull())
    return reports.catalog_duplicates(keyed)


def movie_rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return ratings.rating_histogram(load.inputs.user_ratings).join(load.movie_ids, "movieId")


def ratings_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return ratings.monthly_activity(load.ratings, load.rating_parts)


def rating_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return ratings.rating_zscores(load.ratings, load.hot_users)


def user_rating_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.user_profiles(read_inputs(spark, base_dir).user_ratings)


def user_activity_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.activity_cohorts(read_inputs(spark, base_dir).user_ratings)


def rating_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return ratings.rating_sessions(load.inputs.user_ratings, parts=load.rating_parts)


def late_ratings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.arrival_report(read_inputs(spark, base_dir).user_ratings)


def rating_time_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.time_quality(read_inputs(spark, base_dir).user_ratings)


def latest_user_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.latest_ratings(read_inputs(spark, base_dir).user_ratings)


def dedupe_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.dedupe_events(read_inputs(spark, base_dir).user_ratings)


# -- integrity checks -------------------------------------------------------------


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.unique_violations(read_inputs(spark, base_dir).movie_catalog)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = read_inputs(spark, base_dir)
    return integrity.null_counts(
        {
            "movie_catalog": inputs.movie_catalog,
            "user_ratings": inputs.user_ratings,
            "lookup_replies": inputs.lookup_replies,
            "catalog_changes": inputs.catalog_changes,
        }
    )


def check_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.range_violations(read_inputs(spark, base_dir).user_ratings)


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = read_inputs(spark, base_dir)
    return integrity.orphan_ratings(inputs.user_ratings, inputs.movie_catalog)


def integrity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = read_inputs(spark, base_dir)
    return integrity.integrity_profile(inputs.movie_catalog, inputs.user_ratings)


# -- jobs that store tables ----------------------------------------------------------


def _loaded_warehouse(spark: SparkSession, base_dir: str, label: str) -> tuple[CatalogLoad, Warehouse]:
    load = catalog_load(spark, base_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, label))
    loads.run_catalog_load(load, warehouse)
    return load, warehouse


def catalog_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    _, warehouse = _loaded_warehouse(spark, base_dir, "catalog-etl")
    return loads.stored_table(warehouse, "movies")


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    load, warehouse = _loaded_warehouse(spark, base_dir, "run-summary")
    return loads.run_summary(load, warehouse)


def _refreshed_warehouse(spark: SparkSession, base_dir: str, label: str) -> Warehouse:
    """A loaded warehouse after a refresh with the catalog changes, answered from the stored replies."""
    load, warehouse = _loaded_warehouse(spark, base_dir, label)
    service = lookups.stored_service(load.inputs.lookup_replies, F.current_timestamp())
    loads.refresh_warehouse(warehouse, load.inputs.catalog_changes, service)
    return warehouse


def warehouse_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """All movies after a refresh of the stored tables, with the number of their genre links and ratings."""
    return loads.movies_with_counts(_refreshed_warehouse(spark, base_dir, "warehouse-refresh"))


def refresh_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value of the movies, with their link and rating counts, that a refresh would change.

    The refreshed tables are staged and never published.
    """
    load, warehouse = _loaded_warehouse(spark, base_dir, "refresh-preview")
    tx = warehouse.begin()
    loads.stage_refresh(tx, load.inputs.catalog_changes, lookups.stored_service(load.inputs.lookup_replies, F.current_timestamp()))
    return loads.changed_values(loads.movies_with_counts(warehouse), loads.movies_with_counts(tx))


def gated_daily_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger of loading the change feed day by day, where days with too many unknown years are held back."""
    load, warehouse = _loaded_warehouse(spark, base_dir, "daily-load")
    service = lookups.stored_service(load.inputs.lookup_replies, F.current_timestamp())
    return daily_load.load_days(warehouse, load.inputs.catalog_changes, service)


def merge_duplicate_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The movies that stay after double listings are merged, with all ids, genres and ratings they stand for."""
    _, warehouse = _loaded_warehouse(spark, base_dir, "merge-duplicates")
    merges.merge_movies(warehouse, duplicate_title_clusters(spark, base_dir))
    return merges.merged_catalog(warehouse)


def load_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    warehouse = _refreshed_warehouse(spark, base_dir, "load-incremental")
    return loads.stored_table(warehouse, "movies").select(*BASE_MOVIE_COLUMNS)


def genre_ids_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    warehouse = _refreshed_warehouse(spark, base_dir, "genre-ids")
    return loads.stored_table(warehouse, "genres")


def cascade_delete(spark: SparkSession, base_dir: str, movie_ids=(1,), genre_ids=()) -> DataFrame:
    _, warehouse = _loaded_warehouse(spark, base_dir, "cascade-delete")
    loads.cascade_delete(warehouse, list(movie_ids), list(genre_ids))
    return loads.stored_counts(warehouse)


def load_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    _, warehouse = _loaded_warehouse(spark, base_dir, "layout-source")
    target = Warehouse(spark, new_work_dir(spark, "layout"))
    loads.store_with_layout(warehouse, target)
    return loads.stored_counts(target).select(
        F.when(F.col("table_name") == "Movies", "movies")
        .when(F.col("table_name") == "Ratings", "ratings")
        .when(F.col("table_name") == "Genres", "genres")
        .otherwise("movie_genres")
        .alias("table_name"),
        "record_count",
    )


def ratings_incremental_load(spark: SparkSession, base_dir: str, mark=None) -> DataFrame:
    load = catalog_load(spark, base_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "ratings-incremental"))
    _, appended = loads.append_new_ratings(warehouse, load.inputs.user_ratings, load.movie_ids, mark, load.hot_movies)
    return appended


def ratings_strict_load(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "ratings-strict"))
    loads.strict_ratings_load(warehouse, load.inputs.user_ratings, load.movie_ids, load.hot_movies)
    return warehouse.read("strict_rating_checks")


# -- change feed ---------------------------------------------------------------------

DEFAULT_AS_OF = "2026-10-01 00:00:00"


def catalog_snapshot_asof(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Catalog at ``as_of`` (a UTC time): loaded movies with every change up to then applied."""
    load = catalog_load(spark, base_dir)
    kept = changes.valid_changes(load.inputs.catalog_changes).where(F.col("changed_at") <= _utc(as_of))
    return changes.apply_changes(load.movies_base, kept)


def movie_history_scd(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of every movie, from a stored history that the change feed is merged into."""
    load = catalog_load(spark, base_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "movie-history"))
    movie_history.start(warehouse, load.movies_base)
    return movie_history.merge(warehouse, load.inputs.catalog_changes)


# -- streams -------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    work = new_work_dir(spark, label)
    return f"{work}/out", f"{work}/checkpoint"


def stream_movie_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    out, chk = _stream_dirs(spark, "stream-movie-totals")
    stream = streams.file_stream(spark, table_path(base_dir, "user_ratings"), schemas.USER_RATINGS)
    return streams.keep_movie_totals(stream, load.movie_ids, out, chk)


def stream_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    out, chk = _stream_dirs(spark, "stream-daily-counts")
    stream = streams.file_stream(spark, table_path(base_dir, "user_ratings"), schemas.USER_RATINGS)
    return streams.keep_daily_counts(stream, out, chk)


def stream_late_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    out, chk = _stream_dirs(spark, "stream-late-drop")
    stream = streams.file_stream(spark, table_path(base_dir, "user_ratings"), schemas.USER_RATINGS)
    return streams.hourly_counts_with_watermark(stream, out, chk)


def stream_ratings_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    out, chk = _stream_dirs(spark, "stream-dedupe")
    stream = streams.file_stream(spark, table_path(base_dir, "user_ratings"), schemas.USER_RATINGS)
    return streams.first_arrivals(stream, out, chk)


def stream_trending_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    out, chk = _stream_dirs(spark, "stream-trending")
    stream = streams.file_stream(spark, table_path(base_dir, "user_ratings"), schemas.USER_RATINGS)
    return streams.top_per_week(streams.weekly_movie_counts(stream, load.movie_ids, out, chk))


def stream_catalog_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    out, chk = _stream_dirs(spark, "stream-catalog")
    return streams.stream_catalog_upsert(
        spark, load.movies_base, table_path(base_dir, "catalog_changes"), Warehouse(spark, out), chk
    )


def stream_latest_reply(spark: SparkSession, base_dir: str) -> DataFrame:
    out, chk = _stream_dirs(spark, "stream-replies")
    return streams.stream_latest_reply(spark, table_path(base_dir, "lookup_replies"), Warehouse(spark, out), chk)


# -- approximate aggregates, samples and models -----------------------------------------


def approx_distinct_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return sketches.approx_distinct(load.inputs.user_ratings, "movieId", "userId").join(load.movie_ids, "movieId")


def approx_heavy_hitter_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.heavy_hitters(read_inputs(spark, base_dir).user_ratings, "movieId")


def approx_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    counts = load.inputs.user_ratings.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("n"))
    return sketches.grouped_quartiles(counts.join(load.named_links, "movieId"), "genre_name", "rating", "n")


def stratified_rating_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01) -> DataFrame:
    return sketches.stratified_sample(read_inputs(spark, base_dir).user_ratings, "rating", fraction)


# Ratings given before this instant (2024-01-01 UTC) train the rating model.
TRAIN_BEFORE = 1_704_067_200


def labelled_ratings(load: CatalogLoad) -> DataFrame:
    """The latest rating of each user for each loaded movie, stored because training reads it repeatedly."""
    latest = ratings.latest_ratings(load.inputs.user_ratings).where(F.col("rating").between(0.5, 5.0))
    return stored(salted_join(latest, load.movie_ids, "movieId", "left_semi", load.hot_movies), "labelled-ratings")


def rating_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    labelled = labelled_ratings(load)
    train = labelled.where(F.col("timestamp") < TRAIN_BEFORE)
    test = labelled.where(F.col("timestamp").isNull() | (F.col("timestamp") >= TRAIN_BEFORE)).select("userId", "movieId")
    for key, hot in (("userId", load.hot_users), ("movieId", load.hot_movies)):
        test = salted_join(test, train.select(key).distinct(), key, "left_semi", hot)
    mu, user_b, movie_b = models.fit_biases(train, hot_movies=load.hot_movies, hot_users=load.hot_users)
    return models.predict(test, mu, user_b, movie_b, load.hot_movies, load.hot_users)


def user_recommendations_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    labelled = labelled_ratings(load)
    _, _, movie_b = models.fit_biases(labelled, hot_movies=load.hot_movies, hot_users=load.hot_users)
    return models.recommend_unrated(load.ratings, movie_b, load.movie_ids, hot_movies=load.hot_movies)


def user_taste_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    affinity = reports.user_genre_affinity(load.inputs.user_ratings, load.named_links, load.hot_movies, load.rating_parts)
    return models.taste_clusters(affinity, load.genres)


def duplicate_title_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    keyed = catalog_load(spark, base_dir).movies_keyed.where(F.col("lookup_title").isNotNull())
    return clusters.title_clusters(keyed.select("movieId", "year", F.col("lookup_title").alias("clean_title")))


def item_similarity_topk_blocked(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten movies most similar to each well-rated movie, by cosine similarity of their users' ratings."""
    load = catalog_load(spark, base_dir)
    latest = ratings.latest_ratings(load.inputs.user_ratings).where(F.col("rating").between(0, 5))
    return similarity.similar_movies(latest.join(load.movie_ids, "movieId", "left_semi"), hot_movies=load.hot_movies)


def club_film_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten films for each film-club member, from what people with similar viewing watched."""
    load = catalog_load(spark, base_dir)
    clubs = read_fixed(spark, table_path(base_dir, "club_ratings"), schemas.USER_RATINGS)
    path = new_work_dir(spark, "club-films")
    return club_films.recommend_to_members(club_films.viewings(clubs, load.movie_ids), load.movie_ids, path)


def approx_similar_movies_minhash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of movies rated by largely the same people, over the ratings of users and film clubs."""
    load = catalog_load(spark, base_dir)
    clubs = read_fixed(spark, table_path(base_dir, "club_ratings"), schemas.USER_RATINGS)
    rated = load.inputs.user_ratings.unionByName(clubs).where("userId is not null and rating is not null")
    return similarity.similar_audiences(rated.select("userId", "movieId").join(load.movie_ids, "movieId", "left_semi"))


# -- report suite and ad hoc SQL --------------------------------------------------------


def report_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    _, warehouse = _loaded_warehouse(spark, base_dir, "report-suite")
    tables = {name: loads.stored_table(warehouse, name) for name in loads.STORED_TABLES}
    return suite.run_report_suite(spark, tables, new_work_dir(spark, "report-results"))


# An example of the ad hoc questions users ask of the loaded tables.
EXAMPLE_SQL = """
SELECT m.decade, count(DISTINCT r.userId) AS raters, count(*) AS ratings_given
FROM movies m JOIN ratings r USING (movieId)
WHERE m.decade IS NOT NULL AND r.rating >= 4
GROUP BY m.decade
ORDER BY m.decade
"""


def adhoc_sql(spark: SparkSession, base_dir: str, sql: str = EXAMPLE_SQL) -> DataFrame:
    load = catalog_load(spark, base_dir)
    suite.register_views(spark, load.tables())
    return spark.sql(sql)


# -- metadata lookups --------------------------------------------------------------------


def _utc(moment: str):
    return F.to_timestamp(F.lit(f"{moment} +00:00"), "yyyy-MM-dd HH:mm:ss XXX")


def lookup_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response table of the catalog's lookup keys, answered from the stored replies."""
    load = catalog_load(spark, base_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "lookup-fetch"))
    service = lookups.stored_service(load.inputs.lookup_replies, F.current_timestamp())
    lookups.fetch_missing(warehouse, load.lookup_keys, service, calls_per_wave=None)
    return lookups.response_table(warehouse, load.lookup_keys)


def lookup_resume(spark: SparkSession, base_dir: str, stopped_at: str = "2026-04-01 00:00:00") -> DataFrame:
    """Response table after a fetch that stopped at ``stopped_at`` (a UTC time) is taken up again.

    Replies from before that time are the cache; later ones are what the service
    answers now. ``called`` marks the keys that the resumed run asked for.
    """
    load = catalog_load(spark, base_dir)
    replies, stop = load.inputs.lookup_replies, _utc(stopped_at)
    warehouse = Warehouse(spark, new_work_dir(spark, "lookup-resume"))
    tx = warehouse.begin()
    tx.replace(lookups.REPLIES, replies.where(F.col("fetched_at") < stop).select(*lookups.REPLY_COLUMNS))
    tx.commit()
    service = lookups.stored_service(replies.where(F.col("fetched_at") >= stop), stop)
    called = lookups.fetch_missing(warehouse, load.lookup_keys, service, calls_per_wave=None)
    answers = lookups.response_table(warehouse, load.lookup_keys)
    marked = enrich.null_safe_key_join(answers, called.withColumn("called", F.lit(True)), "left")
    return marked.withColumn("called", F.coalesce("called", F.lit(False)))


def lookup_quota_plan(spark: SparkSession, base_dir: str, daily_quota: int = 1000) -> DataFrame:
    """Outstanding lookups in the order and on the days in which to make them."""
    load = catalog_load(spark, base_dir)
    due = enrich.keys_to_fetch(load.lookup_keys, load.inputs.lookup_replies)
    return lookups.plan_calls(due, load.movies_keyed, load.all_totals, daily_quota)


def lookup_title_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata for current movies without a hit, from replies under another spelling or a neighbouring year."""
    load = catalog_load(spark, base_dir)
    wins = changes.winning_changes(changes.valid_changes(load.inputs.catalog_changes))
    untouched = load.movies_keyed.join(wins.select("movieId"), "movieId", "left_anti")
    return title_match.match_titles(untouched.unionByName(changes.derive_upserts(wins)), load.inputs.lookup_replies)


def external_score_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    load = catalog_load(spark, base_dir)
    return reports.external_score_agreement(load.movies, load.inputs.user_ratings, load.named_links)


def genre_plot_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.genre_plot_keywords(catalog_load(spark, base_dir).movies)
