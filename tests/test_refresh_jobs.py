"""Daily gated loads, refresh previews and merged movies on made-up catalogs."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from cinemetric import jobs, schemas
from cinemetric.plans import daily_load, loads
from cinemetric.plans.etl import CatalogLoad
from cinemetric.plans.lookups import stored_service
from cinemetric.plans.warehouse import Warehouse
from cinemetric.sources.tables import RawInputs


def warehouse_of(spark, root, catalog, ratings=()):
    inputs = RawInputs(
        spark.createDataFrame(catalog, schemas.MOVIE_CATALOG),
        spark.createDataFrame([(*r, 0, dt.datetime(2026, 1, 1)) for r in ratings], schemas.USER_RATINGS),
        spark.createDataFrame([], schemas.LOOKUP_REPLIES),
        spark.createDataFrame([], schemas.CATALOG_CHANGES),
    )
    warehouse = Warehouse(spark, root)
    loads.run_catalog_load(CatalogLoad(inputs), warehouse)
    return warehouse, stored_service(inputs.lookup_replies, F.current_timestamp())


def test_days_are_applied_whole_or_held_back(spark, scratch, caplog):
    warehouse, service = warehouse_of(spark, scratch, [(1, "One (2000)", "A"), (2, "Two (2000)", "B")])

    def feed(*rows):
        return spark.createDataFrame([(m, t, "A", op, dt.datetime(2026, 7, day, 12)) for day, m, t, op in rows], schemas.CATALOG_CHANGES)

    first = [(1, 3, "Three (2001)", "upsert"), (2, 4, "Four", "upsert"), (2, 1, None, "delete"), (3, 9, None, "odd")]
    later = [(4, 1, None, "delete"), (4, 2, None, "delete"), (4, 3, None, "delete"), (5, 1, None, "delete")]
    with caplog.at_level(logging.WARNING):
        daily_load.load_days(warehouse, feed(*first), service)
    assert "2026-07-02 held back" in caplog.text
    version = warehouse.current_version()
    daily_load.load_days(warehouse, feed(*first), service)
    assert warehouse.current_version() == version
    ledger = daily_load.load_days(warehouse, feed(*first, *later), service)
    assert [tuple(r)[1:] for r in ledger.orderBy("day").collect()] == [
        (1, 1, 1, True, 3), (2, 1, 0, False, 3), (1, 0, 0, True, 3), (3, 0, 0, False, 3), (1, 0, 0, True, 2),
    ]
    assert {r["movieId"] for r in warehouse.read("movies").collect()} == {2, 3}
    assert warehouse.read(daily_load.HELD_BACK).count() == 5


def test_preview_leads_from_the_old_state_to_the_new(spark, data_root):
    base = f"{data_root}/sf0.001"
    changed = {(r["movieId"], r["field"]): (r["old_value"], r["new_value"]) for r in jobs.refresh_preview(spark, base).collect()}
    new = {r["movieId"]: r.asDict() for r in jobs.warehouse_refresh(spark, base).collect()}
    assert changed and all(old != value for old, value in changed.values())
    for (movie, field), (_, value) in changed.items():
        current = new.get(movie, {}).get(field)
        assert value == (None if current is None else str(current))
    added = {movie for (movie, field), (old, _) in changed.items() if field == "title" and old is None}
    old = {r["movieId"] for r in jobs.catalog_etl(spark, base).collect()}
    assert added == new.keys() - old


@pytest.mark.parametrize("state,expected", [((1, "a", None), []), ((1, "b", 5), [(1, "s", "a", "b"), (1, "n", None, "5")])])
def test_changed_values(spark, state, expected):
    before, after = (spark.createDataFrame([row], "movieId long, s string, n int") for row in ((1, "a", None), state))
    assert [tuple(r) for r in loads.changed_values(before, after).collect()] == expected
