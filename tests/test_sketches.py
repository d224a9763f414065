"""Approximate queries against exact brute-force results, and the rating model."""

from __future__ import annotations

import math
import pathlib
import random

from pyspark.sql import functions as F

from cinemetric import jobs
from cinemetric.operators import sketches


def test_heavy_hitters_bounds(spark, data_root):
    ratings = jobs.read_inputs(spark, f"{data_root}/sf0.01").user_ratings.repartition(5)
    keyed = ratings.where(F.col("movieId").isNotNull())
    n = keyed.count()
    exact = {r[0]: r[1] for r in keyed.groupBy("movieId").count().collect()}
    got = {r[0]: r[1] for r in sketches.heavy_hitters(ratings, "movieId").collect()}
    for movie, count in exact.items():
        if count >= 0.01 * n:
            assert movie in got
    for movie, est in got.items():
        assert exact[movie] >= 0.005 * n
        assert abs(est - exact[movie]) <= 0.001 * n


def test_distinct_raters_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r[0]: r[1] for r in jobs.approx_distinct_raters(spark, base).collect()}
    load = jobs.catalog_load(spark, base)
    exact = {
        r[0]: r[1]
        for r in load.ratings.where(F.col("userId").isNotNull()).groupBy("movieId").agg(F.count_distinct("userId")).collect()
    }
    assert got.keys() == exact.keys()
    errs = [(got[m] - exact[m]) / exact[m] for m in exact]
    assert max(abs(e) for e in errs) <= 0.10
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.03


def test_sketches_of_few_values_hold_only_these(spark):
    """Counts of rare keys are then exact, and there may be many such keys."""
    rows = spark.range(60_000).select((F.col("id") % 400).alias("movieId"), (F.col("id") * 7919).alias("userId"))
    assert {r["raters"] for r in sketches.approx_distinct(rows, "movieId", "userId").collect()} == {150}


def test_quartiles_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = jobs.approx_rating_quantiles(spark, base).collect()
    load = jobs.catalog_load(spark, base)
    values = (
        load.ratings.where(F.col("rating").isNotNull()).join(load.named_links, "movieId").groupBy("genre_name")
        .agg(F.collect_list("rating").alias("v")).collect()
    )
    by_genre = {r[0]: r[1] for r in values}
    for row in got:
        v = by_genre[row["genre_name"]]
        n = len(v)
        for q, x in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            assert sum(1 for a in v if a < x) <= q * n + 0.01 * n
            assert sum(1 for a in v if a <= x) >= q * n - 0.01 * n


def test_stratified_sample_counts(spark, data_root):
    base = f"{data_root}/sf0.01"
    ratings = jobs.read_inputs(spark, base).user_ratings
    sample = jobs.stratified_rating_sample(spark, base)
    assert sample.exceptAll(ratings).count() == 0
    strata = {r[0]: r[1] for r in ratings.groupBy("rating").count().collect()}
    drawn = {r[0]: r[1] for r in sample.groupBy("rating").count().collect()}
    for value, n in strata.items():
        assert abs(drawn.get(value, 0) - 0.01 * n) <= 3 * math.sqrt(n * 0.01 * 0.99) + 1


def test_rating_model_beats_movie_means(spark, data_root):
    base = f"{data_root}/sf0.01"
    load = jobs.catalog_load(spark, base)
    labelled = jobs.labelled_ratings(load)
    train = labelled.where(F.col("timestamp") < jobs.TRAIN_BEFORE)
    test = labelled.join(jobs.rating_prediction(spark, base), ["userId", "movieId"])
    model = test.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
    means = train.groupBy("movieId").agg(F.avg("rating").alias("m"))
    baseline = test.join(means, "movieId").agg(F.sqrt(F.avg((F.col("m") - F.col("rating")) ** 2))).first()[0]
    assert model <= 0.97 * baseline
    assert test.agg(F.min("prediction"), F.max("prediction")).first() >= (0.5,)


def test_recommendations_exclude_rated_movies(spark, data_root):
    base = f"{data_root}/sf0.001"
    recs = jobs.user_recommendations_topk(spark, base)
    load = jobs.catalog_load(spark, base)
    assert recs.join(load.ratings, ["userId", "movieId"], "left_semi").count() == 0
    assert recs.groupBy("userId").count().agg(F.max("count")).first()[0] <= 10
