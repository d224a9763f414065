"""Run the nine standard reports over stored tables and write each result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.ratings import movie_totals
from cinemetric.plans import reports
from cinemetric.session import stored

log = logging.getLogger(__name__)

SUITE_SCHEMA = "report string, status string, row_count long"


def report_inputs(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The frames the reports read, derived once from the four stored tables."""
    named = tables["movie_genres"].join(tables["genres"], "genre_id").select(
        F.col("movie_id").alias("movieId"), "genre_name"
    )
    return {
        "movies": tables["movies"],
        "totals": stored(movie_totals(tables["ratings"]), "suite-totals"),
        "named_links": stored(named, "suite-links"),
    }


def build_reports(tables: dict[str, DataFrame]) -> dict[str, "callable"]:
    x = report_inputs(tables)
    return {
        "top_rated_movie": lambda: reports.top_rated_movie(x["movies"], x["totals"]),
        "top_genres": lambda: reports.top_genres(x["totals"], x["named_links"]),
        "top_director": lambda: reports.top_director(x["movies"]),
        "ratings_by_year": lambda: reports.ratings_by_year(x["movies"], x["totals"]),
        "most_rated_movies": lambda: reports.most_rated_movies(x["movies"], x["totals"]),
        "genres_by_decade": lambda: reports.genres_by_decade(x["movies"], x["named_links"]),
        "top_external_scores": lambda: reports.top_external_scores(x["movies"]),
        "table_counts": lambda: reports.table_counts(tables),
        "enrichment_coverage": lambda: reports.enrichment_coverage(x["movies"]),
    }


def run_report_suite(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every report under ``out_dir/<report>``; one status row per report.

    A report that fails is recorded as ``failed`` with a NULL row count, its
    error is logged, and the others still run.
    """
    status = []
    for name, build in build_reports(tables).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        try:
            build().coalesce(1).write.mode("errorifexists").parquet(path)
            rows = spark.read.parquet(path).count()
            status.append((name, "ok", rows))
        except Exception:
            log.exception("report %s failed", name)
            status.append((name, "failed", None))
    return spark.createDataFrame(status, SUITE_SCHEMA)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose the stored tables as temporary views for ad hoc SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
