"""Load jobs that store tables: full load, incremental loads, deletes and layouts.

All of them read and write through a ``Warehouse``: they stage a new
version, check it, and publish it with one commit record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators import changes as ch
from cinemetric.operators import enrich, genres, integrity
from cinemetric.plans import rating_store
from cinemetric.plans.etl import CatalogLoad, load_violations
from cinemetric.plans.lookups import Service
from cinemetric.plans.reports import quality_gate
from cinemetric.plans.warehouse import Layout, LoadRejected, Transaction, Warehouse
from cinemetric.schemas import BASE_MOVIE_COLUMNS, MOVIE_COLUMNS, RATING_COLUMNS, RATINGS, TABLE_LABELS, USER_RATINGS

STORED_TABLES = ("movies", "genres", "movie_genres", "ratings")
#: A load goes on only if more than this share of its movies have a known release year.
MIN_YEAR_SHARE = 0.8
SUMMARY_METRICS = (
    "movies_read",
    "ratings_read",
    "movies_loaded",
    "movies_quarantined",
    "ratings_loaded",
    "genres_loaded",
    "links_loaded",
    "lookup_calls",
)


def _check(tables: dict[str, DataFrame]) -> None:
    failed = load_violations(tables).where(F.col("violations") > 0).collect()
    if failed:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in failed)
        raise LoadRejected(f"load profile violated: {detail}")


def require_known_years(movies: DataFrame, min_share: float) -> None:
    """Raise ``LoadRejected`` unless movies exist and more than ``min_share`` of their years are known."""
    found = quality_gate(movies, min_share).first()
    if not found["passed"]:
        raise LoadRejected(f"{found['year_known']} of {found['movie_count']} movies have a release year")


def run_catalog_load(
    load: CatalogLoad, warehouse: Warehouse, min_year_share: float | None = MIN_YEAR_SHARE
) -> int:
    """Whole load: write the response table once, enrich from it, normalize genres,
    write the four tables and the quarantine, check the load profile on the
    staged tables and publish them as one version.

    A rejected check raises ``LoadRejected`` and publishes nothing, so the
    previous tables stay readable; rerunning on the same inputs gives
    identical tables. The load stops before its first write unless there are
    movies and more than ``min_year_share`` of them have a known release year;
    None switches that gate off.
    """
    if min_year_share is not None:
        require_known_years(load.movies_base, min_year_share)
    tx = warehouse.begin()
    for name in rating_store.BUCKETED:  # a reload replaces earlier contents
        tx.drop(name)
    tx.marks.pop(rating_store.BUCKETS, None)
    tx.replace("responses", load.responses)
    written = CatalogLoad(load.inputs, responses=tx.staged("responses"))
    tx.replace("movie_quarantine", written.quarantine)
    tx.replace("movies", written.movies.select(*MOVIE_COLUMNS))
    movies = tx.staged("movies")
    tx.replace("genres", genres.genre_dimension(movies))
    tx.replace("movie_genres", genres.genre_bridge(movies, tx.staged("genres")))
    _, latest = rating_store.add_ratings(tx, load.inputs.user_ratings, movies, load.hot_movies)
    tx.set_mark("ratings", None if latest is None else str(latest))
    _check({name: tx.staged(name) for name in STORED_TABLES})
    return tx.commit()


def stored_counts(warehouse: Warehouse) -> DataFrame:
    """Row count of each stored table, labelled as the count report labels them.

    The rows were counted while they were written, so no table is read.
    """
    written = warehouse.row_counts()
    rows = [(label, written[name]) for label, name in TABLE_LABELS]
    return warehouse.spark.createDataFrame(rows, "table_name string, record_count long")


def run_summary(load: CatalogLoad, warehouse: Warehouse) -> DataFrame:
    """One row of counts describing a load into ``warehouse``.

    Rows of stored tables were counted while they were written. Every rating read
    is in one of the two rating tables. Only the catalog, which may repeat a movie,
    and the quarantined movies are counted here.
    """
    written = warehouse.row_counts()
    known = {
        "ratings_read": written["ratings"] + written[rating_store.WAITING],
        "movies_loaded": written["movies"],
        "ratings_loaded": written["ratings"],
        "genres_loaded": written["genres"],
        "links_loaded": written["movie_genres"],
        "lookup_calls": written["responses"],
    }
    read = load.inputs.movie_catalog.agg(F.count(F.lit(1)).alias("n")).select(F.lit("movies_read").alias("metric"), "n")
    held = warehouse.read("movie_quarantine").agg(F.count_distinct("movieId").alias("n"))
    counted = read.unionByName(held.select(F.lit("movies_quarantined").alias("metric"), "n"))

    def value(metric: str):
        return F.lit(known[metric]) if metric in known else F.max(F.when(F.col("metric") == metric, F.col("n")))

    return counted.agg(*(value(metric).cast("long").alias(metric) for metric in SUMMARY_METRICS))


def refresh_warehouse(warehouse: Warehouse, changes: DataFrame, service: Service) -> int:
    """Bring all stored tables up to date with the change feed, as one new version."""
    tx = warehouse.begin()
    stage_refresh(tx, changes, service)
    return tx.commit()


def stage_refresh(tx: Transaction, changes: DataFrame, service: Service) -> None:
    """Stage all tables as they are after the change feed.

    The result equals a full load of a catalog with the current titles and genres.
    Movies without changes keep their rows, the winning upserts are inserted or
    replaced and deletes removed. ``service`` is asked only for lookup keys that
    the response table doesn't have yet. Genres keep their ids; new names are
    numbered after the current maximum. Links of changed and deleted movies are
    rebuilt. Ratings move between the loaded and the waiting ones, and buckets
    without such ratings keep their files. Applying the same feed again changes
    nothing.
    """
    movies, dimension, links = (tx.staged(name) for name in ("movies", "genres", "movie_genres"))
    tx.replace("catalog_changes", ch.winning_changes(ch.valid_changes(changes)))
    wins = tx.staged("catalog_changes")
    touched = wins.select("movieId")
    upserted = ch.derive_upserts(wins)
    keys = enrich.lookup_keys(upserted)
    fresh = enrich.null_safe_key_join(keys, tx.staged("responses").select("t", "y"), "left_anti")
    tx.append("responses", service(fresh).select("t", "y", "status", "body"))
    enriched = enrich.enrich_movies(upserted, tx.staged("responses")).select(*MOVIE_COLUMNS)
    tx.replace("movies", movies.join(touched, "movieId", "left_anti").unionByName(enriched))
    current = tx.staged("movies").select("movieId")

    tx.replace("genres", genres.extend_genre_ids(dimension, tx.staged("movies")))
    kept_links = links.join(touched.withColumnRenamed("movieId", "movie_id"), "movie_id", "left_anti")
    pairs = genres.movie_genre_names(upserted.select("movieId", "genres"))
    new_links = pairs.join(tx.staged("genres"), "genre_name").select(F.col("movieId").alias("movie_id"), "genre_id")
    tx.replace("movie_genres", kept_links.unionByName(new_links))

    before = movies.select("movieId")
    rating_store.move_ratings(
        tx, current.join(before, "movieId", "left_anti"), before.join(current, "movieId", "left_anti")
    )
    _check({name: tx.staged(name) for name in STORED_TABLES})


def movies_with_counts(tables: Warehouse | Transaction) -> DataFrame:
    """The stored or staged movies with genre_links and rating_rows, the number of their links and ratings."""
    read = tables.staged if isinstance(tables, Transaction) else tables.read
    links = read("movie_genres").groupBy(F.col("movie_id").alias("movieId")).agg(F.count(F.lit(1)).alias("genre_links"))
    rated = read("ratings").groupBy("movieId").agg(F.count(F.lit(1)).alias("rating_rows"))
    joined = read("movies").select(*MOVIE_COLUMNS).join(links, "movieId", "left").join(rated, "movieId", "left")
    return joined.fillna(0, ["genre_links", "rating_rows"])


def changed_values(before: DataFrame, after: DataFrame, key: str = "movieId") -> DataFrame:
    """Every value that differs between two states of a table: key, field, old_value and new_value as text.

    A row that only one state has is NULL in the other.
    """

    def texts(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.array(*(F.col(c).cast("string") for c in df.columns if c != key)).alias(name))

    fields = [c for c in before.columns if c != key]
    both = texts(before, "_old").join(texts(after, "_new"), key, "full")
    values = [
        F.struct(F.lit(c).alias("field"), F.col("_old")[k].alias("old_value"), F.col("_new")[k].alias("new_value"))
        for k, c in enumerate(fields)
    ]
    rows = both.select(key, F.inline(F.array(*values)))
    return rows.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def cascade_delete(warehouse: Warehouse, movie_ids: list[int], genre_ids: list[int]) -> int:
    """Delete movies and genres with everything depending on them, as a new version.

    A movie takes its links and ratings with it; a genre takes its links.  Ids
    not present are ignored.  The ratings wait outside the ratings table, as those
    of any movie that isn't loaded.  The new version's tables are written to new
    folders, never over the folders being read.
    """
    spark = warehouse.spark
    gone_movies = spark.createDataFrame([(int(i),) for i in movie_ids], "movieId long")
    gone_genres = spark.createDataFrame([(int(i),) for i in genre_ids], "genre_id int")
    tx = warehouse.begin()
    tx.replace("movies", warehouse.read("movies").join(gone_movies, "movieId", "left_anti"))
    tx.replace("genres", warehouse.read("genres").join(gone_genres, "genre_id", "left_anti"))
    links = (
        warehouse.read("movie_genres")
        .join(gone_movies.withColumnRenamed("movieId", "movie_id"), "movie_id", "left_anti")
        .join(gone_genres, "genre_id", "left_anti")
        .select("movie_id", "genre_id")
    )
    tx.replace("movie_genres", links)
    rating_store.move_ratings(tx, gone_movies.limit(0), gone_movies)
    return tx.commit()


# Layouts for fast access: movies by decade and year folders, ratings in
# ranges of movie and user, links clustered by movie.
LAYOUTS = {
    "movies": Layout(partition_by=["decade"], sort_by=["year", "Director", "movieId"]),
    "genres": Layout(sort_by=["genre_id"]),
    "movie_genres": Layout(cluster_by=["movie_id"], sort_by=["movie_id", "genre_id"]),
    "ratings": Layout(range_by=["movieId", "userId"], sort_by=["movieId", "userId"]),
}
RATINGS_BY_USER = "ratings_by_user"


def store_with_layout(source: Warehouse, target: Warehouse) -> int:
    """Copy the four tables into ``target`` laid out for selective reads.

    Movies are partitioned into decade folders and sorted by year, director
    and id inside them. Links are clustered by movie and sorted by genre.
    Ratings are stored twice: in ranges of movie and user for filters on
    movieId, and as ``ratings_by_user`` in ranges of user and movie for filters
    on userId, so that Parquet min/max statistics skip files for either. The
    ranges split a movie or a user with very many ratings over several files.
    """
    tx = target.begin()
    for name in STORED_TABLES:
        tx.replace(name, stored_table(source, name), LAYOUTS[name])
    by_user = ["userId", "movieId"]
    tx.replace(RATINGS_BY_USER, stored_table(source, "ratings"), Layout(range_by=by_user, sort_by=by_user))
    return tx.commit()


def stored_table(warehouse: Warehouse, name: str) -> DataFrame:
    """A stored table with its columns in stored order (partition columns included)."""
    df = warehouse.read(name, RATINGS if name == "ratings" else None)
    order = {"movies": MOVIE_COLUMNS, "ratings": RATING_COLUMNS}.get(name)
    return df.select(*order) if order else df


def append_new_ratings(
    warehouse: Warehouse, user_ratings: DataFrame, movie_ids: DataFrame, mark=None, hot: dict | None = None
) -> tuple[int, DataFrame]:
    """Append ratings that arrived after ``mark`` (default: the stored mark).

    Appended files keep ``received_at``; the ratings table is read with its
    four stored columns, so older and newer files read alike.

    Returned are the version and the appended rows of loaded movies; those of
    other movies are kept as waiting. The mark counts microseconds since 1970 and
    so means the same in every time zone; the new one is the greatest
    ``received_at`` of all rows read and never lies before the old one.  Rows and
    mark are published in one commit, so a rerun after a stop appends nothing twice.
    """
    table = "ratings"
    if mark is None:
        mark = warehouse.marks().get(table)
    rows = user_ratings
    if mark is not None:
        rows = rows.where(F.col("received_at") > F.timestamp_micros(F.lit(int(mark))))
    tx = warehouse.begin()
    paths, latest = rating_store.add_ratings(tx, rows, movie_ids, hot, keep_arrival=True)
    known = [int(m) for m in (latest, mark) if m is not None]
    tx.set_mark(table, str(max(known)) if known else None)
    version, spark = tx.commit(), warehouse.spark
    return version, spark.read.schema(USER_RATINGS).parquet(*paths) if paths else spark.createDataFrame([], USER_RATINGS)


def strict_ratings_load(warehouse: Warehouse, user_ratings: DataFrame, movie_ids: DataFrame, hot=None) -> int:
    """Write accepted rows as the strict ratings table and rejected rows with their reason."""
    tx = warehouse.begin()
    tx.replace("strict_rating_checks", integrity.strict_rating_reasons(user_ratings, movie_ids, hot))
    checked = tx.staged("strict_rating_checks")
    tx.replace("ratings_strict", checked.where(F.col("reason").isNull()).select(*RATING_COLUMNS))
    tx.replace("ratings_rejected", checked.where(F.col("reason").isNotNull()))
    return tx.commit()


def export_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str]) -> DataFrame:
    """Copy tables into a relational database at ``url``, replacing earlier contents.

    Credentials travel only in ``properties`` and never appear in the result;
    the result has one row per table with the number of rows written.
    """
    counts = []
    for name, df in tables.items():
        df.write.mode("overwrite").option("truncate", "false").jdbc(url, name, properties=properties)
        counts.append(df.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written"))
    return reduce(DataFrame.unionByName, counts)


def base_columns(df: DataFrame) -> DataFrame:
    return df.select(*BASE_MOVIE_COLUMNS)
