"""Reports over the loaded tables.

The nine standard reports keep their historical names and default parameters;
the others are analytic views of the same tables.  Each report takes the
tables it reads as arguments and returns a lazy ``DataFrame``.

``totals`` is always the per-movie rating totals of loaded movies
(``movieId, row_count, rating_count, rating_sum, avg_rating``): rating reports
roll it up as sum of sums over sum of counts instead of joining every rating
row to the movies, so a popular movie adds one row, not millions.  Ties at a
cut-off are broken by ``movieId`` or ``genre_name`` so results are stable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import text, timecols
from cinemetric.functions.replies import NOT_AVAILABLE
from cinemetric.operators.clusters import fold_case
from cinemetric.operators.ratings import rounded_mean
from cinemetric.operators.skew import deal, salted_join
from cinemetric.schemas import TABLE_LABELS
from cinemetric.session import stored


def _known_director():
    d = F.col("Director")
    return d.isNotNull() & (d != "") & (d != NOT_AVAILABLE)


# -- the nine standard reports ------------------------------------------------


def top_rated_movie(movies: DataFrame, totals: DataFrame, min_ratings: int = 10, k: int = 1) -> DataFrame:
    """Best rounded mean among movies with at least ``min_ratings`` ratings."""
    scored = totals.where(F.col("rating_count") >= min_ratings).select(
        "movieId", rounded_mean().alias("avg_rating"), F.col("rating_count").alias("num_ratings")
    )
    return (
        scored.join(movies.select("movieId", "clean_title", "year"), "movieId")
        .orderBy(F.desc("avg_rating"), F.desc("num_ratings"), F.asc("movieId"))
        .limit(k)
        .select(F.col("clean_title").alias("movie_title"), "year", "avg_rating", "num_ratings")
    )


def genre_totals(totals: DataFrame, named_links: DataFrame) -> DataFrame:
    """Per genre over rated movies: movies, ratings and the rating sum."""
    return (
        totals.join(named_links, "movieId")
        .groupBy("genre_name")
        .agg(
            F.count(F.lit(1)).alias("num_movies"),
            F.sum("rating_count").cast("long").alias("total_ratings"),
            F.sum("rating_sum").alias("_sum"),
        )
    )


def top_genres(totals: DataFrame, named_links: DataFrame, min_ratings: int = 100, k: int = 5) -> DataFrame:
    """Genres with the best mean over all their ratings, among those with enough ratings."""
    return (
        genre_totals(totals, named_links)
        .where(F.col("total_ratings") >= min_ratings)
        .select("genre_name", rounded_mean("_sum", "total_ratings").alias("avg_rating"), "num_movies", "total_ratings")
        .orderBy(F.desc("avg_rating"), F.asc("genre_name"))
        .limit(k)
    )


def top_director(movies: DataFrame, k: int = 1) -> DataFrame:
    """Directors credited on the most movies, with their clean titles in movieId order.

    Directors are ranked on counts first; title lists are built only for the
    ``k`` winners. The credits are stored first, as looking them up takes longer
    than both steps.
    """
    credited = stored(movies.where(_known_director()).select("Director", "movieId", "clean_title"), "credits")
    ranked = (
        credited.groupBy("Director")
        .agg(F.count_distinct("movieId").alias("movie_count"))
        .orderBy(F.desc("movie_count"), F.asc("Director"))
        .limit(k)
    )
    titles = (
        credited.join(ranked.select("Director"), "Director", "left_semi")
        .groupBy("Director")
        .agg(F.sort_array(F.collect_list(F.struct("movieId", "clean_title"))).alias("_t"))
        .select("Director", F.array_join(F.transform("_t", lambda x: x["clean_title"]), ", ").alias("movie_titles"))
    )
    return ranked.join(titles, "Director").orderBy(F.desc("movie_count"), F.asc("Director")).select(
        "Director", "movie_count", "movie_titles"
    )


def ratings_by_year(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Rounded mean and counts per known release year with ratings, newest first."""
    return (
        totals.join(movies.where(F.col("year").isNotNull()).select("movieId", "year"), "movieId")
        .groupBy(F.col("year").alias("release_year"))
        .agg(
            F.sum("rating_sum").alias("_sum"),
            F.count(F.lit(1)).alias("num_movies"),
            F.sum("rating_count").cast("long").alias("total_ratings"),
        )
        .select("release_year", rounded_mean("_sum", "total_ratings").alias("avg_rating"), "num_movies", "total_ratings")
        .orderBy(F.desc("release_year"))
    )


def most_rated_movies(movies: DataFrame, totals: DataFrame, k: int = 10) -> DataFrame:
    """Movies with the most non-null ratings, with their rounded mean."""
    return (
        totals.join(movies.select("movieId", "clean_title", "year"), "movieId")
        .orderBy(F.desc("rating_count"), F.asc("movieId"))
        .limit(k)
        .select("clean_title", "year", F.col("rating_count").alias("num_ratings"), rounded_mean().alias("avg_rating"))
    )


def genres_by_decade(movies: DataFrame, named_links: DataFrame, k: int = 20) -> DataFrame:
    """Movie counts per decade and genre, newest decade first, cut to ``k`` rows overall."""
    return (
        movies.where(F.col("decade").isNotNull())
        .select("movieId", "decade")
        .join(named_links, "movieId")
        .groupBy("decade", "genre_name")
        .agg(F.count_distinct("movieId").alias("movie_count"))
        .orderBy(F.desc("decade"), F.desc("movie_count"), F.asc("genre_name"))
        .limit(k)
    )


def top_external_scores(movies: DataFrame, k: int = 10) -> DataFrame:
    """Movies with the highest positive external score, score and gross as stored text."""
    score = text.numeric_prefix(F.col("imdbRating"))
    return (
        movies.where(F.col("imdbRating").isNotNull() & (F.col("imdbRating") != NOT_AVAILABLE))
        .withColumn("_score", score)
        .where(F.col("_score") > 0)
        .orderBy(F.desc("_score"), F.asc("movieId"))
        .limit(k)
        .select("clean_title", "year", "Director", "imdbRating", "BoxOffice")
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each stored table, one labelled row per table."""
    branches = [
        tables[name].agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(label).alias("table_name"), "record_count"
        )
        for label, name in TABLE_LABELS
    ]
    return reduce(DataFrame.unionByName, branches)


def enrichment_coverage(movies: DataFrame) -> DataFrame:
    """Percent of movies whose Director, Plot and raw BoxOffice are known (not NULL, not N/A)."""

    def rate(c: str):
        hits = F.count_if(F.col(c).isNotNull() & (F.col(c) != NOT_AVAILABLE))
        return F.round(F.try_divide(F.lit(100.0) * hits, F.count(F.lit(1))), 2)

    return movies.agg(
        rate("Director").alias("director_success_rate"),
        rate("Plot").alias("plot_success_rate"),
        rate("BoxOffice").alias("boxoffice_success_rate"),
    )


STANDARD_REPORTS = (
    "top_rated_movie",
    "top_genres",
    "top_director",
    "ratings_by_year",
    "most_rated_movies",
    "genres_by_decade",
    "top_external_scores",
    "table_counts",
    "enrichment_coverage",
)


# -- analytic reports ----------------------------------------------------------


def genre_rating_stats(genres: DataFrame, named_links: DataFrame, totals: DataFrame) -> DataFrame:
    """Every genre: linked movies, rated movies, non-null ratings and unrounded mean."""
    linked = named_links.join(totals, "movieId", "left")
    stats = linked.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("num_movies"),
        F.count("row_count").alias("rated_movies"),
        F.coalesce(F.sum("rating_count"), F.lit(0)).cast("long").alias("total_ratings"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("avg_rating"),
    )
    return genres.select("genre_name").join(stats, "genre_name", "left").select(
        "genre_name",
        F.coalesce("num_movies", F.lit(0)).alias("num_movies"),
        F.coalesce("rated_movies", F.lit(0)).alias("rated_movies"),
        F.coalesce("total_ratings", F.lit(0)).cast("long").alias("total_ratings"),
        "avg_rating",
    )


def _well_rated(movies: DataFrame, totals: DataFrame, min_ratings: int) -> DataFrame:
    return totals.where(F.col("rating_count") >= min_ratings).select(
        "movieId", rounded_mean().alias("avg_rating"), F.col("rating_count").alias("num_ratings")
    ).join(movies, "movieId")


def top_movies_per_genre(
    movies: DataFrame, totals: DataFrame, named_links: DataFrame, min_ratings: int = 10, k: int = 3
) -> DataFrame:
    """The ``k`` best-rated movies of each genre among movies with enough ratings.

    The filter on ``row_number`` lets Spark keep only ``k`` rows per genre in
    each task before the shuffle, so a large genre never sorts in one task.
    """
    scored = _well_rated(movies.select("movieId", "clean_title"), totals, min_ratings).join(named_links, "movieId")
    order = Window.partitionBy("genre_name").orderBy(F.desc("avg_rating"), F.desc("num_ratings"), F.asc("movieId"))
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("genre_name", F.col("rank").cast("int").alias("rank"), "movieId", "clean_title", "avg_rating", "num_ratings")
    )


def best_movie_per_year(movies: DataFrame, totals: DataFrame, min_ratings: int = 10) -> DataFrame:
    """The best-rated movie of each release year, as a partial ``min_by`` aggregate."""
    scored = _well_rated(movies.where(F.col("year").isNotNull()).select("movieId", "clean_title", "year"), totals, min_ratings)
    order = F.struct(-F.col("avg_rating"), -F.col("num_ratings"), F.col("movieId"))
    best = F.min_by(F.struct("movieId", "clean_title", "avg_rating", "num_ratings"), order)
    return scored.groupBy(F.col("year").alias("release_year")).agg(best.alias("b")).select(
        "release_year", "b.movieId", "b.clean_title", "b.avg_rating", "b.num_ratings"
    )


def director_filmography(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Per known director: movies, rated movies, ratings, rounded mean and active years."""
    credited = movies.where(_known_director()).select("Director", "movieId", "year")
    return (
        credited.join(totals, "movieId", "left")
        .groupBy("Director")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.count("row_count").alias("rated_movies"),
            F.coalesce(F.sum("rating_count"), F.lit(0)).cast("long").alias("total_ratings"),
            F.sum("rating_sum").alias("_sum"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .select(
            "Director",
            "movie_count",
            "rated_movies",
            "total_ratings",
            rounded_mean("_sum", "total_ratings").alias("avg_rating"),
            "first_year",
            "last_year",
        )
    )


def box_office_by_decade(movies: DataFrame) -> DataFrame:
    """Gross takings per release decade from the parsed amounts."""
    return (
        movies.where(F.col("decade").isNotNull() & F.col("BoxOfficeParsed").isNotNull())
        .groupBy("decade")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.sum("BoxOfficeParsed").cast("long").alias("total_gross"),
            F.max("BoxOfficeParsed").alias("max_gross"),
        )
        .withColumn("avg_gross", F.col("total_gross") / F.col("movie_count"))
    )


def movies_by_country(movies: DataFrame) -> DataFrame:
    """Movies per production country; multi-country values are split on commas."""
    parts = F.transform(F.split(F.col("Country"), ","), text.strip_edges)
    kept = F.array_distinct(F.filter(parts, lambda c: (c != "") & (c != NOT_AVAILABLE)))
    return (
        movies.where(F.col("Country").isNotNull())
        .select("movieId", F.explode(kept).alias("country"))
        .groupBy("country")
        .agg(F.count_distinct("movieId").alias("movie_count"))
    )


def runtime_by_genre(movies: DataFrame, named_links: DataFrame) -> DataFrame:
    """Running-time statistics per genre from runtimes of the form ``<digits> min``."""
    timed = movies.select("movieId", text.runtime_minutes(F.col("Runtime")).alias("_min")).where(
        F.col("_min").isNotNull()
    )
    return (
        timed.join(named_links, "movieId")
        .groupBy("genre_name")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.avg("_min").alias("avg_minutes"),
            F.min("_min").alias("min_minutes"),
            F.max("_min").alias("max_minutes"),
        )
    )


def decade_genre_share(movies: DataFrame, named_links: DataFrame) -> DataFrame:
    """Share of each decade's movies carrying each genre (unrounded percent)."""
    dated = movies.where(F.col("decade").isNotNull()).select("movieId", "decade")
    per_decade = dated.groupBy("decade").agg(F.count(F.lit(1)).alias("decade_movies"))
    per_pair = dated.join(named_links, "movieId").groupBy("decade", "genre_name").agg(
        F.count_distinct("movieId").alias("movie_count")
    )
    return per_pair.join(per_decade, "decade").select(
        "decade",
        "genre_name",
        "movie_count",
        "decade_movies",
        (F.lit(100.0) * F.col("movie_count") / F.col("decade_movies")).alias("share_pct"),
    )


def movie_rank_in_decade(movies: DataFrame, totals: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Rank of each well-rated movie in its decade: 1 + movies with a strictly higher mean.

    Ranks are computed on the distinct (decade, rounded mean) values, which
    are few per decade, and joined back, so no decade is sorted whole.
    """
    scored = _well_rated(movies.where(F.col("decade").isNotNull()).select("movieId", "decade"), totals, min_ratings)
    levels = scored.groupBy("decade", "avg_rating").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("decade").orderBy(F.desc("avg_rating")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        "decade", "avg_rating", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return scored.join(ranks, ["decade", "avg_rating"]).select("movieId", "decade", "avg_rating", "num_ratings", "rank")


def genre_trend_by_rating_year(
    ratings: DataFrame, named_links: DataFrame, hot_movies: dict | None = None, parts: int | None = None
) -> DataFrame:
    """Per genre and UTC year of rating: rows, ratings, unrounded mean and distinct raters.

    Each rating gets the genres of its movie (salted on popular movies). The rows
    are dealt by year and user before they are repeated per genre.
    """
    year = timecols.utc_year(F.col("timestamp")).alias("rating_year")
    rows = ratings.where(F.col("timestamp").isNotNull()).select("movieId", year, "userId", "rating")
    by_movie = named_links.groupBy("movieId").agg(F.collect_list("genre_name").alias("_genres"))
    rows = salted_join(rows, by_movie, "movieId", "inner", hot_movies)
    return (
        deal(rows, parts, "rating_year", "userId")
        .select("rating_year", "userId", "rating", F.explode("_genres").alias("genre_name"))
        .groupBy("genre_name", "rating_year")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("rating").alias("rating_count"),
            F.try_divide(F.sum("rating"), F.count("rating")).alias("avg_rating"),
            F.count_distinct("userId").alias("distinct_users"),
        )
    )


def user_genre_affinity(
    ratings: DataFrame, named_links: DataFrame, hot_movies: dict | None = None, parts: int | None = None
) -> DataFrame:
    """Per user and genre: rating count and unrounded mean, a rating counting once per genre."""
    rated = ratings.where(F.col("userId").isNotNull() & F.col("rating").isNotNull()).select("userId", "movieId", "rating")
    by_movie = named_links.groupBy("movieId").agg(F.collect_list("genre_name").alias("_genres"))
    return (
        deal(salted_join(rated, by_movie, "movieId", "inner", hot_movies), parts, "userId")
        .select("userId", "rating", F.explode("_genres").alias("genre_name"))
        .groupBy("userId", "genre_name")
        .agg(F.count("rating").alias("rating_count"), (F.sum("rating") / F.count("rating")).alias("avg_rating"))
    )


def catalog_duplicates(movies: DataFrame) -> DataFrame:
    """Groups of two or more movies sharing an exact clean title and year (NULL equal)."""
    return (
        movies.groupBy("clean_title", "year")
        .agg(F.sort_array(F.collect_list("movieId")).alias("movie_ids"), F.count(F.lit(1)).alias("movie_count"))
        .where(F.col("movie_count") >= 2)
    )


def quality_gate(movies: DataFrame, min_share: float = 0.8) -> DataFrame:
    """Catalog non-empty and more than ``min_share`` of years known."""
    stats = movies.agg(F.count(F.lit(1)).alias("movie_count"), F.count("year").alias("year_known"))
    share = F.try_divide(F.col("year_known").cast("double"), F.col("movie_count"))
    return stats.select(
        "movie_count",
        "year_known",
        share.alias("year_known_share"),
        F.coalesce((F.col("movie_count") > 0) & (share > min_share), F.lit(False)).alias("passed"),
    )


# -- reports on looked-up metadata -----------------------------------------------


def external_score_agreement(movies: DataFrame, ratings: DataFrame, named_links: DataFrame) -> DataFrame:
    """Per genre: how users' mean scores and external scores of the same movies go together.

    Only ratings from 0 to 5 and external scores above 0 and up to 10 count. The
    correlation is NULL where either score has fewer than two distinct values.
    """
    users = ratings.where(F.col("rating").between(0, 5)).groupBy("movieId").agg(F.avg("rating").alias("_user"))
    external = movies.where(F.col("imdbRating") != NOT_AVAILABLE).select(
        "movieId", text.numeric_prefix(F.col("imdbRating")).alias("_external")
    )
    scored = external.where((F.col("_external") > 0) & (F.col("_external") <= 10)).join(users, "movieId")
    varied = (F.min("_user") < F.max("_user")) & (F.min("_external") < F.max("_external"))
    return (
        scored.join(named_links, "movieId")
        .groupBy("genre_name")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.avg("_user").alias("mean_user_score"),
            F.avg("_external").alias("mean_external_score"),
            F.when(varied, F.round(F.corr("_user", "_external"), 4)).alias("correlation"),
        )
    )


def genre_plot_keywords(movies: DataFrame, min_movies: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` words of each genre's plots that are most over-represented against all plots.

    A movie counts once per word and genre. Each movie is also counted under a
    NULL genre, which stands for all movies, so the plots are split only once.
    The lift is rounded in whole numbers, halves away from zero.
    """
    plots = movies.where(~F.col("Plot").isin("", NOT_AVAILABLE))
    groups = F.array_append(F.array_distinct(text.genre_token_array(F.col("genres"))), F.lit(None).cast("string"))
    runs = F.regexp_extract_all("Plot", F.lit(r"(\p{L}+)"), F.lit(1))
    words = F.array_distinct(F.split(fold_case(F.array_join(runs, " ")), " "))
    every = F.col("genre_name").isNull()
    counts = (
        plots.select(groups.alias("_groups"), F.explode(words).alias("word"))
        .where("word <> ''")
        .select(F.explode("_groups").alias("genre_name"), "word")
        .groupBy("genre_name", "word")
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .withColumn("_with_word", F.max(F.when(every, F.col("movie_count"))).over(Window.partitionBy("word")))
    )
    sizes = (
        plots.select(F.explode(groups).alias("genre_name"))
        .groupBy("genre_name")
        .agg(F.count(F.lit(1)).alias("_in_genre"))
        .withColumn("_movies", F.max(F.when(every, F.col("_in_genre"))).over(Window.partitionBy(F.lit(0))))
    )
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("movie_count", "_with_word", "_in_genre", "_movies")}
    lifted = (
        counts.where(F.col("movie_count") >= min_movies)
        .join(sizes, "genre_name")
        .withColumn("_over", whole["movie_count"] * whole["_movies"])
        .withColumn("_under", whole["_in_genre"] * whole["_with_word"])
        .withColumn("lift", F.expr("(20000 * _over + _under) div (2 * _under)") / 10000)
    )
    best = Window.partitionBy("genre_name").orderBy(F.desc("lift"), F.desc("movie_count"), "word")
    ranked = lifted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("genre_name", "rank", "word", "movie_count", "lift")
