"""Stored loads: reload equality, rejected loads, deletes and change feeds."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cinemetric import schemas
from cinemetric.operators.catalog import accepted_catalog
from cinemetric.operators.changes import valid_changes, winning_changes
from cinemetric.plans import loads
from cinemetric.plans.etl import CatalogLoad, load_violations
from cinemetric.plans.lookups import stored_service
from cinemetric.plans.warehouse import LoadRejected, Warehouse
from cinemetric.sources.tables import RawInputs, read_inputs
from tests.golden import golden_inputs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, repr(v)) for v in r))


def test_reload_gives_identical_tables(spark, scratch, data_root):
    load = CatalogLoad(read_inputs(spark, f"{data_root}/sf0.001"))
    first, second = Warehouse(spark, f"{scratch}/a"), Warehouse(spark, f"{scratch}/b")
    loads.run_catalog_load(load, first)
    loads.run_catalog_load(CatalogLoad(load.inputs), second)
    loads.run_catalog_load(CatalogLoad(load.inputs), second)
    assert second.current_version() == 2
    for name in loads.STORED_TABLES:
        assert rows(loads.stored_table(first, name)) == rows(loads.stored_table(second, name))


def test_rejected_load_keeps_previous_version(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    loads.run_catalog_load(CatalogLoad(golden_inputs(spark)), wh, min_year_share=None)
    before = rows(wh.read("movies"))
    broken = CatalogLoad(golden_inputs(spark))
    duplicated = broken.movies.unionByName(broken.movies.where("movieId = 1"))
    monkeypatch.setattr(CatalogLoad, "movies", property(lambda self: duplicated))
    with pytest.raises(LoadRejected):
        loads.run_catalog_load(broken, wh, min_year_share=None)
    assert wh.current_version() == 1
    assert rows(wh.read("movies")) == before


def test_cascade_delete_of_movie_one(spark, scratch):
    wh = Warehouse(spark, scratch)
    loads.run_catalog_load(CatalogLoad(golden_inputs(spark)), wh, min_year_share=None)
    loads.cascade_delete(wh, [1, 12345], [])
    got = {r["table_name"]: r["record_count"] for r in loads.stored_counts(wh).collect()}
    assert got == {"Movies": 6, "Ratings": 63, "Genres": 4, "Movie-Genre Relationships": 5}


def test_change_feed_is_idempotent_and_keeps_genre_ids(spark, scratch, data_root):
    inputs = read_inputs(spark, f"{data_root}/sf0.01")
    wh = Warehouse(spark, scratch)
    loads.run_catalog_load(CatalogLoad(inputs), wh)
    old_ids = rows(wh.read("genres"))
    service = stored_service(inputs.lookup_replies, F.current_timestamp())
    loads.refresh_warehouse(wh, inputs.catalog_changes, service)
    once, files = rows(loads.movies_with_counts(wh)), wh.manifest()["ratings"]
    loads.refresh_warehouse(wh, inputs.catalog_changes, service)
    assert rows(loads.movies_with_counts(wh)) == once
    assert wh.manifest()["ratings"] == files
    new_ids = rows(wh.read("genres"))
    assert set(old_ids) <= set(new_ids)
    assert sorted(i for i, _ in new_ids) == list(range(1, len(new_ids) + 1))
    deleted = inputs.catalog_changes.where("op = 'delete'").select("movieId").distinct()
    survivors = loads.stored_table(wh, "movies").select("movieId")
    remaining = wh.read("ratings").join(deleted.join(survivors, "movieId", "left_anti"), "movieId", "left_semi")
    assert remaining.count() == 0


def test_refresh_equals_a_full_load_of_the_changed_catalog(spark, scratch, data_root):
    inputs = read_inputs(spark, f"{data_root}/sf0.001")
    wh, full = Warehouse(spark, f"{scratch}/a"), Warehouse(spark, f"{scratch}/b")
    loads.run_catalog_load(CatalogLoad(inputs), wh)
    loads.refresh_warehouse(wh, inputs.catalog_changes, stored_service(inputs.lookup_replies, F.current_timestamp()))
    # The current raw titles and genres: accepted catalog rows without changes, and winning upserts.
    wins = winning_changes(valid_changes(inputs.catalog_changes))
    kept = accepted_catalog(inputs.movie_catalog).join(wins, "movieId", "left_anti")
    current = kept.unionByName(wins.where("op = 'upsert'").select("movieId", "title", "genres"))
    loads.run_catalog_load(CatalogLoad(replace(inputs, movie_catalog=current)), full)
    assert rows(loads.movies_with_counts(wh)) == rows(loads.movies_with_counts(full))
    assert rows(loads.stored_table(wh, "ratings")) == rows(loads.stored_table(full, "ratings"))
    assert wh.row_counts()["ratings"] == full.row_counts()["ratings"] == wh.read("ratings").count()
    links = [w.read("movie_genres").join(w.read("genres"), "genre_id").select("movie_id", "genre_name") for w in (wh, full)]
    assert rows(links[0]) == rows(links[1])


def test_ratings_append_is_restartable(spark, scratch, data_root):
    load = CatalogLoad(read_inputs(spark, f"{data_root}/sf0.001"))
    ratings = load.inputs.user_ratings
    cut = ratings.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    wh = Warehouse(spark, scratch)
    loads.append_new_ratings(wh, ratings.where(F.col("received_at") <= F.lit(cut)), load.movie_ids)
    loads.append_new_ratings(wh, ratings, load.movie_ids)
    loads.append_new_ratings(wh, ratings, load.movie_ids)
    stored = rows(wh.read("ratings", loads.RATINGS))
    expected = rows(load.ratings)
    assert stored == expected


def test_strict_load_splits_accepted_and_rejected(spark, scratch):
    load = CatalogLoad(golden_inputs(spark))
    wh = Warehouse(spark, scratch)
    loads.strict_ratings_load(wh, load.inputs.user_ratings, load.movie_ids)
    assert wh.read("ratings_strict").count() == 142
    reasons = {r["reason"]: r["count"] for r in wh.read("ratings_rejected").groupBy("reason").count().collect()}
    assert reasons == {"null_field": 1, "unknown_movie": 3}


def test_empty_inputs(spark):
    golden = golden_inputs(spark)
    empty = RawInputs(*(df.limit(0) for df in (golden.movie_catalog, golden.user_ratings, golden.lookup_replies, golden.catalog_changes)))
    load = CatalogLoad(empty)
    from cinemetric.plans import reports

    assert reports.top_rated_movie(load.movies_base, load.totals).count() == 0
    assert [tuple(r) for r in reports.enrichment_coverage(load.movies).collect()] == [(None, None, None)]


@pytest.mark.parametrize("known,version", [(8, 0), (9, 1)])
def test_load_stops_when_too_few_years_are_known(spark, scratch, known, version):
    golden = golden_inputs(spark)
    titles = [(k, f"Film {k} (2000)" if k < known else f"Film {k}", "Drama") for k in range(10)]
    inputs = replace(golden, movie_catalog=spark.createDataFrame(titles, schemas.MOVIE_CATALOG))
    wh = Warehouse(spark, scratch)
    if version:
        loads.run_catalog_load(CatalogLoad(inputs), wh)
    else:
        with pytest.raises(LoadRejected, match="8 of 10"):
            loads.run_catalog_load(CatalogLoad(inputs), wh)
        assert not os.listdir(scratch)
    assert wh.current_version() == version


def test_checks_read_each_table_once(spark, scratch):
    """The broken tables are made up for the test; genres are read once per key."""
    tables = {
        "movies": ([(1, "A"), (1, "A"), (None, "B"), (None, None), (2, None)], "movieId long, title string"),
        "genres": ([(1, "War"), (1, "Crime"), (2, "War"), (3, None)], "genre_id int, genre_name string"),
        "movie_genres": ([(1, 1), (1, 1), (None, 1), (2, None), (None, None)], "movie_id long, genre_id int"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{scratch}/{name}")
    found = load_violations({name: spark.read.parquet(f"{scratch}/{name}") for name in tables})
    assert dict(map(tuple, found.collect())) == {
        "movies_key": 2, "movies_title_not_null": 3,
        "genres_key": 1, "genres_name_unique": 1, "genres_name_not_null": 1,
        "movie_genres_key": 1, "movie_genres_not_null": 3,
    }
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 4
    empty = load_violations({name: spark.createDataFrame([], schema) for name, (_, schema) in tables.items()})
    assert sorted(r["violations"] for r in empty.collect()) == [0] * 7


def test_counts_equal_the_stored_rows(spark, scratch):
    source, target = Warehouse(spark, f"{scratch}/a"), Warehouse(spark, f"{scratch}/b")
    loads.run_catalog_load(CatalogLoad(golden_inputs(spark)), source, min_year_share=None)
    loads.cascade_delete(source, [1], [2])
    loads.store_with_layout(source, target)
    for warehouse in (source, target):
        counts = loads.stored_counts(warehouse)
        assert dict(map(tuple, counts.collect())) == {label: warehouse.read(name).count() for label, name in loads.TABLE_LABELS}
        assert not counts.inputFiles()


def test_ratings_are_stored_by_movie_and_by_user(spark, scratch):
    source, target = Warehouse(spark, f"{scratch}/a"), Warehouse(spark, f"{scratch}/b")
    loads.run_catalog_load(CatalogLoad(golden_inputs(spark)), source, min_year_share=None)
    loads.store_with_layout(source, target)
    stored = rows(loads.stored_table(source, "ratings"))
    assert rows(loads.stored_table(target, "ratings")) == stored
    assert rows(target.read(loads.RATINGS_BY_USER)) == stored
