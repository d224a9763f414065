"""Each query with reference SQL returns the same rows as DuckDB at two scales."""

from __future__ import annotations

import pytest

from cinemetric import jobs
from cinemetric.plans import oracle
from tests.compare import assert_same, duckdb_rows, spark_rows

# Queries whose rows come out in a defined order.
ORDERED = {"ratings_by_year", "most_rated_movies", "genres_by_decade", "top_external_scores", "top_genres", "top_rated_movie"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", oracle.available())
def test_matches_reference_sql(spark, data_root, name, scale):
    base = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, base)
    assert_same(spark_rows(df), duckdb_rows(base, oracle.query_sql(name)), ordered=name in ORDERED)


@pytest.mark.parametrize("name", oracle.available())
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    base = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, base)
    assert_same(spark_rows(df), duckdb_rows(base, oracle.query_sql(name)), ordered=name in ORDERED)
