"""Shards of equal row counts that keep linked documents together.

Documents that are equal in a link column, such as a digest of the text, are
linked. Balanced label propagation finds the shards:

1. Linked documents start in shards drawn by hash.
2. In each round, every one of them looks for the shard that holds most of its
   neighbours. As many may move as the shards have room for; those that leave
   make room for those that come. A shard that had to turn most of them away
   is closed from then on, so a group that is larger than a shard fills
   several of them, one after the other.
3. Documents without links even out the row counts. Should a shard still hold
   too many documents, the last ones fill the gaps of others.

Row counts differ by one at most. All steps are joins and aggregations; the
driver sees one number for each pair of shards. Neighbours are counted for each link value and
shard, so a value that a third of all rows share costs no more than others.

Null is not a link value. Rows that repeat a document, or its id, are documents of their
own. An empty table gives an empty result. Columns named ``shard`` and
``slot`` are replaced; others are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewgate.llm.tables import read
from reviewgate.session import materialized

SHARDS, ROUNDS = 8, 8
#: Rows that are numbered in one group; also the share of moves (one in so many) below which rounds end.
GROUP_ROWS, FEW_MOVES = 2_000, 1_000
#: A shard that can take less than this share of those that want to come is closed.
LEAST_ACCEPTED = 0.2
#: How far linked documents may fill a shard beyond its capacity until the counts are evened out.
SLACK = 0.1


def _share(*columns: Column | str) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def _accepted(moves: dict[tuple[int, int], int], capacity: list[int]) -> list[float]:
    """For each shard, the share of the documents that want to come which it can take.

    ``moves`` counts linked documents by the shard they are in and the one they want.
    """
    shards = range(len(capacity))
    held = [sum(n for (a, _), n in moves.items() if a == s) for s in shards]
    coming = [sum(n for (a, b), n in moves.items() if b == s != a) for s in shards]
    share = [1.0] * len(capacity)
    for _ in range(100):
        leaving = [sum(n * share[b] for (a, b), n in moves.items() if a == s != b) for s in shards]
        room = [(1 + SLACK) * capacity[s] - held[s] + leaving[s] for s in shards]
        found = [min(share[s], max(room[s], 0) / coming[s]) if coming[s] else 1.0 for s in shards]
        if max(a - b for a, b in zip(share, found)) < 1e-4:
            break
        share = found
    return share


def _wanted(linked: DataFrame, keys: list[str], closed: list[bool]) -> DataFrame:
    """Adds ``target``: the shard with most neighbours among the open ones and the document's own."""
    shards = F.sequence(F.lit(0), F.lit(len(closed) - 1))
    counts = []
    for key in keys:
        held = linked.where(F.col(key).isNotNull()).groupBy(key, "shard").agg(F.count("*").alias("held"))
        table = held.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("shard", "held"))).alias(f"at {key}"))
        linked = linked.join(table, key, "left")
        counts.append(F.col(f"at {key}"))
    shut = F.array(*[F.lit(c) for c in closed])

    def choice(shard: Column) -> Column:
        neighbours = sum((F.coalesce(F.try_element_at(c, shard), F.lit(0)) for c in counts), F.lit(0))
        votes = F.when(F.get(shut, shard) & (shard != F.col("shard")), -1).otherwise(neighbours)
        return F.struct(votes.alias("votes"), F.xxhash64(F.coalesce(*keys), shard).alias("tie"), shard.alias("shard"))

    best = F.array_max(F.transform(shards, choice))
    return linked.withColumn("target", best["shard"]).drop(*[f"at {key}" for key in keys])


def _propagated(linked: DataFrame, keys: list[str], capacity: list[int], rounds: int) -> DataFrame:
    """The linked documents after all rounds, each in its ``shard``."""
    closed = [False] * len(capacity)
    for turn in range(rounds):
        wanted = materialized(_wanted(linked, keys, closed))
        moves = {(r[0], r[1]): r[2] for r in wanted.groupBy("shard", "target").count().collect()}
        share = _accepted(moves, capacity)
        goes = _share("row", F.lit(turn)) < F.get(F.array(*[F.lit(s) for s in share]), F.col("target"))
        linked = wanted.withColumn("shard", F.when(goes, F.col("target")).otherwise(F.col("shard"))).drop("target")
        moved = sum(n * share[b] for (a, b), n in moves.items() if a != b)
        before, closed = closed, [c or s < LEAST_ACCEPTED for c, s in zip(closed, share)]
        if moved * FEW_MOVES <= sum(moves.values()) and closed == before:
            break
    return linked


def _numbered(rows: DataFrame, total: int) -> DataFrame:
    """Adds ``place``: the number of each row in its shard from 0, neighbours side by side and rows without links last.

    Rows are numbered in small groups, to which the sizes of those before are added.
    """
    groups = total // GROUP_ROWS + 1
    group = ["shard", "alone", "group", "part"]
    parts = F.ceil(F.coalesce("members", F.lit(1)) / GROUP_ROWS)
    rows = (rows.withColumn("alone", F.col("members").isNull())
            .withColumn("group", F.pmod(F.xxhash64("near"), F.lit(groups)))
            .withColumn("part", F.when(parts > 1, F.pmod(F.xxhash64("row"), parts)).otherwise(F.lit(0))))
    sizes = rows.groupBy(*group).agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("shard").orderBy(*group[1:]).rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(*group, F.coalesce(before, F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy(*group).orderBy("near", "row"))
    return rows.withColumn("own", own).join(starts, group).withColumn("place", F.col("start") + F.col("own") - 1)


def assign_shards(docs: DataFrame, links: list[str], shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """The rows of ``docs`` with their ``shard`` and their ``slot`` in it, both from 0.

    ``links`` names the columns of which equal values link documents. All
    columns are stored and shuffled, so leave out long texts and join them later.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    keys = [f"key{i}" for i in range(len(links))]
    rows = materialized(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), F.monotonically_increasing_id().alias("row"),
        *[F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(f"`{c}`")).alias(k) for c, k in zip(links, keys)]))
    total = rows.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]

    linked = rows.select("row", *keys)
    for key in keys:
        shared = linked.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(f"n {key}")).where(F.col(f"n {key}") > 1)
        linked = linked.join(shared, key, "left")
    members = F.greatest(*[f"n {k}" for k in keys], F.lit(None).cast("bigint"))
    linked = materialized(linked.withColumn("members", members).where("members is not null")
                          .withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
                          .drop(*[f"n {k}" for k in keys]))
    found = _propagated(linked, keys, capacity, rounds).select("row", "members", "shard", F.coalesce(*keys).alias("near"))

    placed = rows.select("doc", "row").join(found, "row", "left").select(
        "doc", "row", "members", F.coalesce("near", "row").alias("near"),
        F.coalesce("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")).alias("shard"))
    placed = materialized(_numbered(placed, total).select("doc", "shard", "place"))
    held = dict(placed.groupBy("shard").count().collect())

    # Rows beyond a shard's capacity are numbered through all shards and fill the free places in that order.
    number, shard, slot = F.lit(None).cast("bigint"), F.lit(None).cast("int"), F.lit(None).cast("bigint")
    over = free = 0
    for s in range(shards):
        extra = held.get(s, 0) - capacity[s]
        if extra > 0:
            number = F.when(F.col("shard") == s, F.col("place") - capacity[s] + over).otherwise(number)
            over += extra
    for s in range(shards):
        gap = capacity[s] - held.get(s, 0)
        if gap > 0:
            here = F.col("number").between(free, free + gap - 1)
            shard = F.when(here, F.lit(s)).otherwise(shard)
            slot = F.when(here, F.col("number") - free + held.get(s, 0)).otherwise(slot)
            free += gap
    stays = F.col("place") < F.get(F.array(*[F.lit(c).cast("bigint") for c in capacity]), F.col("shard"))
    return placed.withColumn("number", number).select(
        "doc.*", F.when(stays, F.col("shard")).otherwise(shard).alias("shard"),
        F.when(stays, F.col("place")).otherwise(slot).alias("slot"))


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, documents with equal texts together where they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return assign_shards(docs, ["text_hash"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
