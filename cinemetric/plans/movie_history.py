"""The versions of every movie, stored in a warehouse and extended by later changes.

A closed version never changes, so a merge only appends the newly closed ones. The
open versions, at most one per movie, are a table of their own that each merge rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators import changes as ch
from cinemetric.plans.warehouse import Warehouse
from cinemetric.session import stored

OPEN, CLOSED = "open_movie_versions", "closed_movie_versions"
VERSIONS = "movieId long, title string, genres string, valid_from timestamp, valid_to timestamp"
_COLUMNS = ["movieId", "title", "genres", "valid_from", "valid_to"]


def start(warehouse: Warehouse, movies: DataFrame) -> None:
    """Begin the history with movies(movieId, title, genres) as they are loaded now."""
    tx = warehouse.begin()
    unknown = F.lit(None).cast("timestamp")
    tx.replace(OPEN, movies.select("movieId", "title", "genres", unknown.alias("valid_from"), unknown.alias("valid_to")))
    tx.replace(CLOSED, warehouse.spark.createDataFrame([], VERSIONS))
    tx.commit()


def read(warehouse: Warehouse) -> DataFrame:
    """All versions; ``is_current`` marks those that haven't ended."""
    versions = warehouse.read(CLOSED).unionByName(warehouse.read(OPEN))
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def merge(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Add all changes made after the latest one merged so far, and return all versions.

    The whole feed may be given again: what is merged already is skipped. A feed must
    be complete up to its latest change, as earlier ones that arrive afterwards count
    as merged.
    """
    tx = warehouse.begin()
    later = ch.valid_changes(changes)
    if tx.marks.get(CLOSED):
        later = later.where(F.col("changed_at") > F.timestamp_micros(F.lit(int(tx.marks[CLOSED]))))
    later = stored(later, "later-changes")
    latest = later.agg(F.max(F.unix_micros("changed_at"))).first()[0]
    if latest is None:
        return read(warehouse)
    changed, current = later.select("movieId").distinct(), tx.staged(OPEN)
    timeline = stored(ch.history(current.join(changed, "movieId", "left_semi"), later), "changed-versions").select(*_COLUMNS)
    tx.append(CLOSED, timeline.where("valid_to is not null"))
    untouched = current.join(changed, "movieId", "left_anti").select(*_COLUMNS)
    tx.replace(OPEN, untouched.unionByName(timeline.where("valid_to is null")))
    tx.set_mark(CLOSED, str(latest))
    tx.commit()
    return read(warehouse)
