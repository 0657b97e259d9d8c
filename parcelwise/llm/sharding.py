"""Place rows in a tree of regions, racks and shards by weighted hash draws.

At each level every child draws a number from a hash of the row's id and its own
name, scaled by its weight, and the smallest wins: the row goes down that way.
Nothing but the id and the weights decides, and a child's draw does not depend
on the others. When a weight grows, rows only move into that subtree; when it
shrinks, only out of it. A new shard in a region of its own therefore takes rows
only into itself.

A row with a null id is placed like any other, all of them in one shard.
Repeated ids share a shard. All work is done by DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.running import with_running_total

Tree = Sequence[Sequence[Sequence[float]]]


def even_tree(regions: int, racks: int, shards: int) -> list[list[list[float]]]:
    """Equal weights: ``regions`` of ``racks`` of ``shards``."""
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def _draw(key: str, path: Column, weights: Column) -> Column:
    """Index (from 0) of the child of ``path`` that wins the row; children without weight never do."""
    def bid(weight: Column, i: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(key, path, i), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct(F.when(weight > 0, -F.log(uniform) / weight).otherwise(float("inf")).alias("bid"), i.alias("i"))

    return F.array_min(F.transform(weights, bid))["i"]


def place(rows: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """``rows`` with column ``name``: the number of the row's shard, counted through the tree from 0."""
    doubles = lambda values: F.array(*[F.lit(float(v)) for v in values])
    regions = doubles([sum(map(sum, region)) for region in tree])
    racks = F.array(*[doubles([sum(rack) for rack in region]) for region in tree])
    shards = F.array(*[F.array(*[doubles(rack) for rack in region]) for region in tree])
    first, firsts = 0, []
    for region in tree:
        firsts.append([])
        for rack in region:
            firsts[-1].append(first)
            first += len(rack)
    begin = F.array(*[F.array(*[F.lit(n) for n in region]) for region in firsts])
    rows = rows.withColumn("_region", _draw(key, F.lit("region"), regions))
    rows = rows.withColumn("_rack", _draw(key, F.concat_ws("/", F.lit("rack"), "_region"), racks[F.col("_region")]))
    rows = rows.withColumn("_shard", _draw(key, F.concat_ws("/", F.lit("shard"), "_region", "_rack"), shards[F.col("_region")][F.col("_rack")]))
    return rows.withColumn(name, begin[F.col("_region")][F.col("_rack")] + F.col("_shard")).drop("_region", "_rack", "_shard")


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for each row, and ``grown_shard`` under a second tree.

    The slot numbers a shard's rows from 0 without gaps, in random order. The
    size is the text's bytes plus 16 for the row itself.
    """
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    rows = place(rows, "doc_id", tree, "shard")
    rows = place(rows, "doc_id", grown, "grown_shard") if grown else rows.withColumn("grown_shard", F.lit(None).cast("int"))
    rows = rows.withColumns({"_place": F.xxhash64("doc_id", "text_crc32"), "_one": F.lit(1)})
    rows = with_running_total(rows, "shard", "_place", "_one", "slot", ["doc_id"])
    return rows.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
