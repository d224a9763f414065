"""The stored history of movies, extended step by step, against one pass over all changes."""

from __future__ import annotations

from datetime import datetime

from cinemetric.operators import changes as ch
from cinemetric.plans import movie_history
from cinemetric.plans.warehouse import Warehouse
from cinemetric.session import new_work_dir


def at(day: int) -> datetime:
    return datetime(2025, 3, day, 12)


# Made up for the test: (movieId, op, title, genres, changed_at), with a repeated row and two changes at one time.
CHANGES = [
    (1, "upsert", "Harbour (2001)", "Drama", at(1)), (1, "upsert", "Harbour (2001)", "Drama", at(1)),
    (2, "delete", None, None, at(1)), (2, "upsert", "Lost", None, at(1)), (3, "rename", "Ignored", "War", at(1)),
    (1, "delete", None, None, at(2)), (4, "upsert", None, None, at(2)), (4, "upsert", "New (2020)", "War", at(3)),
    (1, "upsert", "Harbour again", "Drama", at(4)), (5, "delete", None, None, at(4)),
]


def test_merges_in_steps_equal_one_pass(spark):
    movies = spark.createDataFrame([(k, f"Film {k}", "War") for k in (1, 2, 3)], "movieId long, title string, genres string")
    feed = spark.createDataFrame(CHANGES, "movieId long, op string, title string, genres string, changed_at timestamp")
    warehouse = Warehouse(spark, new_work_dir(spark, "history-test"))
    movie_history.start(warehouse, movies)
    closed: list[str] = []
    for day in (1, 2, 4):
        movie_history.merge(warehouse, feed.where(feed.changed_at <= at(day)))
        folders = warehouse.manifest()[movie_history.CLOSED]
        assert folders[: len(closed)] == closed and len(folders) > len(closed)
        closed = folders
    found = set(map(tuple, movie_history.read(warehouse).collect()))
    assert found == set(map(tuple, ch.history(movies, ch.valid_changes(feed)).collect()))
    assert (1, "Harbour (2001)", "Drama", at(1), at(2), False) in found and len(found) == 7

    version = warehouse.current_version()
    assert set(map(tuple, movie_history.merge(warehouse, feed).collect())) == found
    assert warehouse.current_version() == version
