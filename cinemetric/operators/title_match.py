"""Metadata for movies whose exact title and year found none, from replies under a similar title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.functions import text
from cinemetric.operators import enrich
from cinemetric.operators.clusters import fold_case
from cinemetric.schemas import LOOKUP_FIELDS

_YEAR = r"\(([0-9]{4})\)\z"
_NOTE = r"\([^()]*\)\z"
_SPACES = r"\p{IsWhite_Space}+"
_ARTICLE = r"(?s)\A(.*), (the|a|an)\z"


def title_year(title: Column) -> Column:
    """The year in parentheses that ends a title, once its edges are stripped."""
    digits = F.regexp_extract(text.strip_edges(title), _YEAR, 1)
    return F.when(digits != "", digits.cast("int"))


def plain_title(title: Column) -> Column:
    """A title without its year and one final note in parentheses, in one case, and with its article in front.

    A title of which nothing is left is NULL.
    """
    bare = text.strip_edges(F.regexp_replace(text.strip_edges(title), _YEAR, ""))
    bare = text.strip_edges(F.regexp_replace(bare, _NOTE, ""))
    even = text.strip_edges(F.regexp_replace(text.strip_edges(fold_case(bare)), _SPACES, " "))
    return F.nullif(text.strip_edges(F.regexp_replace(even, _ARTICLE, "$2 $1")), F.lit(""))


def match_titles(movies: DataFrame, replies: DataFrame) -> DataFrame:
    """The closest successful reply for each of ``movies(movieId, title, lookup_title, lookup_year)`` without one.

    Plain titles must be equal and years both missing or at most 1 apart. The
    smallest gap wins, then the smallest ``t``, then the smallest ``y`` with NULL
    last. Each movie is joined on its own and the two neighbouring years, with at
    most one reply for each, so a frequent title forms no pairs.
    """
    latest = enrich.latest_replies(replies).drop("fetched_at")
    hits = enrich.decode_replies(latest).where("hit").drop("hit")
    found = hits.select(F.col("t").alias("_t"), F.col("y").alias("_y"))
    exact = (F.col("lookup_title") == F.col("_t")) & F.col("lookup_year").eqNullSafe(F.col("_y"))
    missed = movies.where(F.col("lookup_title").isNotNull()).join(found, exact, "left_anti")

    order = F.struct("t", F.col("y").isNull(), "y")
    reply = F.struct("t", "y", *LOOKUP_FIELDS)
    offered = (
        hits.select(plain_title(F.col("t")).alias("plain"), F.coalesce("y", title_year(F.col("t"))).alias("_year"), order.alias("_order"), reply.alias("reply"))
        .where(F.col("plain").isNotNull())
        .groupBy("plain", F.coalesce(F.col("_year").cast("string"), F.lit("")).alias("at"))
        .agg(F.min_by("reply", "_order").alias("reply"), F.min("_order").alias("_order"))
    )
    year = title_year(F.col("title"))
    gaps = F.when(year.isNull(), F.array(F.lit(0))).otherwise(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    wanted = missed.select("movieId", plain_title(F.col("title")).alias("plain"), year.alias("_own"), F.explode(gaps).alias("_gap"))
    wanted = wanted.withColumn("at", F.coalesce((F.col("_own") + F.col("_gap")).cast("string"), F.lit("")))
    best = F.min_by("reply", F.struct(F.abs("_gap"), "_order"))
    return wanted.join(offered, ["plain", "at"]).groupBy("movieId").agg(best.alias("reply")).select("movieId", "reply.*")
