"""Joins spread frequent keys over more tasks as they grow, and give the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinemetric.operators import ratings, skew
from cinemetric.operators.skew import dealt_by_key, frequent_keys, salted_join
from cinemetric.plans import reports


def half_on_one_movie(spark, n):
    movie = F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 10 == 1, None).otherwise(F.col("id") % 97 + 2)
    return spark.range(n).select(movie.cast("long").alias("movieId"), F.col("id").alias("userId"))


@pytest.mark.parametrize("n", [20_000, 80_000])
def test_buckets_follow_the_rows_of_a_key(spark, n):
    assert frequent_keys(half_on_one_movie(spark, n), "movieId", 1_000) == {1: n // 2_000}


@pytest.mark.parametrize("n", [20_000, 80_000])
def test_no_bucket_gets_a_whole_key(spark, n):
    rows = half_on_one_movie(spark, n)
    hot = frequent_keys(rows, "movieId", 1_000)
    salts = spark.range(1).select(F.lit(1).cast("long").alias("movieId"))
    plan = salted_join(rows, salts, "movieId", "inner", hot)
    assert plan.count() == n // 2
    dealt = rows.where("movieId = 1").groupBy(F.pmod(F.xxhash64("movieId", "userId"), F.lit(hot[1]))).count()
    assert dealt.agg(F.max("count")).first()[0] < 1_300


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_a_plain_join(spark, how):
    rows = half_on_one_movie(spark, 5_000)
    known = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "movieId long, name string")
    for hot in ({1: 7, 3: 2}, {}, None):
        got = salted_join(rows, known, "movieId", how, hot)
        plain = rows.join(known, "movieId", how)
        assert got.columns == plain.columns
        assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


@pytest.mark.parametrize("hint", ["merge", "shuffle_hash"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_joined_rows_stay_in_their_part(spark, how, hint):
    """One shuffle of each side serves the join and a next step that works by part."""
    rows = half_on_one_movie(spark, 5_000)
    known = spark.createDataFrame([(m, m % 3) for m in range(1, 60)] + [(None, 9)], "movieId long, kind long").hint(hint)
    part = F.pmod(F.xxhash64("movieId"), F.lit(12))
    for hot in ({1: 7}, None):
        got, plain = salted_join(rows, known, "movieId", how, hot, (part, 12)), rows.join(known, "movieId", how)
        assert got.columns == plain.columns
        assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0
        assert got._jdf.queryExecution().executedPlan().toString().count("- Exchange ") == 2
        tasks = got.where("movieId > 1").select(part.alias("part"), F.spark_partition_id().alias("task")).distinct().collect()
        assert len(tasks) > 5 and all(r["part"] == r["task"] for r in tasks)
        assert got.where("movieId = 1").select(F.spark_partition_id()).distinct().count() == (7 if hot else 1)


def rated(spark, n=6_000):
    user = F.when(F.col("id") % 50 == 0, None).otherwise(F.col("id") % 83)
    time = F.when(F.col("id") % 70 == 1, None).otherwise(F.col("id") * 7_919_000 % 900_000_000)
    return spark.range(n).select(user.alias("userId"), (F.col("id") % 41).alias("movieId"), (F.col("id") % 10 / 2).alias("rating"), time.alias("timestamp"))


def named_links(spark):
    return spark.createDataFrame([(m, g) for m in range(40) for g in ("Drama", "Crime", "War")[: m % 4]], "movieId long, genre_name string")


GROUPINGS = {
    "rating_sessions": lambda rows, links, parts: ratings.rating_sessions(rows, parts=parts),
    "monthly_activity": lambda rows, links, parts: ratings.monthly_activity(rows, parts),
    "genre_affinity": lambda rows, links, parts: reports.user_genre_affinity(rows, links, None, parts),
    "genre_trend": lambda rows, links, parts: reports.genre_trend_by_rating_year(rows, links, None, parts),
}


@pytest.mark.parametrize("name", GROUPINGS)
def test_grouped_parts_follow_the_rows(spark, monkeypatch, name):
    """A larger table is grouped in more parts, not in larger ones, and gives the same rows."""
    monkeypatch.setattr(skew, "ROWS_PER_PART", 500)
    rows, links = rated(spark), named_links(spark)
    parts = skew.part_count(rows)
    assert parts == 12 and skew.part_count(rated(spark, 12_000)) == 24
    dealt, plain = GROUPINGS[name](rows, links, parts), GROUPINGS[name](rows, links, None)
    assert ", 12)" in dealt._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, dealt.collect())) == sorted(map(str, plain.collect())) != []


def test_rows_of_a_key_lie_together(spark):
    """Only a frequent key is spread, and equal rows still meet."""
    rows = spark.createDataFrame([(m, u) for m in range(30) for u in range(50)] * 2, "movieId long, userId long")
    for hot, parts_of_7 in ((None, 1), ({7: 4}, 4)):
        dealt = dealt_by_key(rows, "movieId", "userId", hot)
        tasks = dealt.select("*", F.spark_partition_id().alias("task")).distinct()
        assert dealt.count() == 3000 and tasks.count() == 1500
        counts = dict(dealt.select("movieId", *dealt.columns[2:]).distinct().groupBy("movieId").count().collect())
        assert counts.pop(7) == parts_of_7 and set(counts.values()) == {1}
