"""Even shards by balanced label propagation, with SQL functions only.

Documents of one group, such as copies of a text, are linked. Each starts with the
label of a shard of its own. In each round the documents of a group take over the
label that most of them have, among those of shards with room for all of them. A
shard accepts the largest groups first until its quota is used up, and the others
try again in the next round, until none can move. Documents without links fill what
room is left. A group is cut only where no shard has room for all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.llm.tables import stored

_BUCKETS = 1024
#: Groups that are sorted together when a shard has more applicants than room.
GROUPS_PER_TASK = 100_000


def _numbered(rows: DataFrame, group: str, name: str, id_col: str = "doc_id") -> DataFrame:
    """Number the rows of each group from 0 without gaps, bucket by bucket of id_col."""
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(id_col), F.lit(_BUCKETS)))
    counts = rows.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_bucket").orderBy(id_col)
    ranked = rows.withColumn("_rank", F.row_number().over(within) - 1)
    return ranked.join(starts, [group, "_bucket"]).withColumn(name, F.col("_start") + F.col("_rank")).drop(
        "_bucket", "_start", "_rank"
    )


def _sums(groups: DataFrame, shards: int) -> list[int]:
    """Rows of the groups of each shard."""
    found = {r["shard"]: r["n"] for r in groups.groupBy("shard").agg(F.sum("size").alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def propagate(groups: DataFrame, room: list[int]) -> tuple[DataFrame, DataFrame]:
    """Move groups(group, size, labels) to shards with room for so many rows; room is used up in place.

    labels holds the shards that a group's documents start in, the most frequent
    one first. Returns the groups with their shard, and those that fit nowhere:
    there are fewer of them than shards.
    """
    shards, turn, buckets = len(room), 0, None
    settled, waiting = groups.withColumn("shard", F.lit(0)).limit(0), groups
    while True:
        free = F.array(*(F.lit(r).cast("long") for r in room))
        size = F.col("size")
        near = F.filter("labels", lambda s: free[s] >= size)
        fitting = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: free[s] >= size)
        drawn = F.pmod(F.xxhash64("group", F.lit(turn)), F.size(fitting)).cast("int")
        wish = F.when(F.size(near) > 0, F.get(near, 0)).when(F.size(fitting) > 0, F.get(fitting, drawn))
        applied = stored(waiting.withColumn("shard", wish.cast("int")), "applicants")
        wanted, number = _sums(applied, shards), applied.where("shard is not null").count()
        if not number:
            return settled, waiting
        buckets = 1 if buckets == 0 else -(-number // (shards * GROUPS_PER_TASK))
        # A crowded shard's quota is dealt out to buckets by what their groups need.
        spread = applied.withColumn("_bucket", F.pmod(F.xxhash64("group"), F.lit(buckets)))
        own = Window.partitionBy("shard", "_bucket")
        total = F.array(*(F.lit(max(w, 1)).cast("long") for w in wanted))[F.col("shard")]
        quota = F.floor(F.sum("size").over(own) * free[F.col("shard")] / total)
        upto = F.sum("size").over(own.orderBy(F.desc("size"), "group"))
        crowded = F.array(*(F.lit(w > r) for w, r in zip(wanted, room)))[F.col("shard")]
        calm = spread.where(~crowded).withColumn("moves", F.lit(True))
        tight = spread.where(crowded).withColumn("moves", upto <= quota)
        judged = stored(calm.unionByName(tight).drop("_bucket"), "moves")
        moved = judged.where("moves").drop("moves")
        taken = _sums(moved, shards)
        if not any(taken):
            if buckets == 1:
                # The largest applicant of each shard fits by itself.
                first = F.row_number().over(Window.partitionBy("shard").orderBy(F.desc("size"), "group")) == 1
                moved = stored(judged.withColumn("_first", first).where("_first").drop("_first", "moves"), "moves")
                taken = _sums(moved, shards)
            else:
                buckets = 0
                continue
        for s, n in enumerate(taken):
            room[s] -= n
        settled = settled.unionByName(moved)
        stays = applied.join(moved.select("group"), "group", "left_anti").drop("shard")
        waiting, turn = stored(stays, "waiting"), turn + 1


def cut(size: int, room: list[int]) -> list[tuple[int, int, int]]:
    """Ranges (begin, end, shard) of a group that no shard has room for; the emptiest shards come first."""
    ranges, begin = [], 0
    while begin < size:
        shard = max(range(len(room)), key=room.__getitem__)
        end = min(size, begin + room[shard])
        ranges.append((begin, end, shard))
        room[shard] -= end - begin
        begin = end
    return ranges


def balanced_shards(docs: DataFrame, group: Column, shards: int) -> DataFrame:
    """Add shard, from 0 to shards - 1, and slot, gapless from 0 in each shard, to docs.

    Documents with an equal, non-null group are linked. Shards differ by at most
    one row; a group is in one shard unless no shard has room for it. docs needs
    doc_id, which may be null or repeated: every row gets its own slot. Other
    columns pass through, but for the names shard, slot and group.
    """
    rows = stored(docs.drop("shard", "slot", "group").withColumn("group", group), "rows")
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    sizes = list(room)
    start = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(shards)).cast("int").alias("label")
    labels = rows.where("group is not null").groupBy("group", start).agg(F.count(F.lit(1)).alias("n"))
    ordered = F.transform(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "label"))), lambda x: x["label"])
    groups = labels.groupBy("group").agg(F.sum("n").alias("size"), ordered.alias("labels")).where("size > 1")
    groups = stored(groups, "groups")
    # Fewer groups than shards can be larger than a shard. They are cut first, while whole shards are free.
    ranges = []
    for large in groups.where(F.col("size") > max(room)).orderBy(F.desc("size"), "group").collect():
        ranges += [(large["group"], *part) for part in cut(large["size"], room)]
    settled, left = propagate(groups.where(F.col("size") <= max(sizes)), room)
    for small in left.orderBy(F.desc("size"), "group").collect():
        ranges += [(small["group"], *part) for part in cut(small["size"], room)]
    placed = rows.join(settled.select("group", "shard"), "group", "left")
    if ranges:
        kind = rows.schema["group"].dataType.simpleString()
        parts = F.broadcast(docs.sparkSession.createDataFrame(ranges, f"group {kind}, _begin long, _end long, _shard int"))
        numbered = _numbered(rows.join(parts.select("group").distinct(), "group", "left_semi"), "group", "_at")
        parted = numbered.join(parts, "group").where("_at >= _begin and _at < _end")
        placed = placed.join(parts.select("group").distinct(), "group", "left_anti").unionByName(
            parted.select(*rows.columns, F.col("_shard").alias("shard"))
        )
    # Linked documents take the first slots of their shard; the others fill the rest.
    placed = stored(_numbered(placed.withColumn("shard", F.coalesce("shard", F.lit(-1))), "shard", "slot"), "placed")
    ends = [sum(room[: s + 1]) for s in range(shards)]
    home = sum(((F.col("slot") >= end).cast("int") for end in ends[:-1]), F.lit(0))
    shift = F.array(*(F.lit(sizes[s] - ends[s]).cast("long") for s in range(shards)))
    free = placed.where("shard = -1").withColumn("shard", home)
    free = free.withColumn("slot", F.col("slot") + F.element_at(shift, F.col("shard") + 1))
    both = placed.where("shard >= 0").unionByName(free)
    return both.drop("group").withColumn("slot", F.col("slot").cast("long"))
