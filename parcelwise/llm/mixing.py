"""Mix sources to target weights, in DataFrame operations only.

Every source gets a share of the words wanted by its weight, but no more than a
given number of passes over its text; what a small source can't give is shared
among the others. A source's documents lie in a random order and are read from
its beginning, again from the beginning in the next pass, until its target is
met to the word. That stretch is cut into blocks of equal length.

The blocks are dealt to output shards by a splitting tree: at each node the
blocks of all sources are put in random order, and one half of the shards gets
exactly its share of them. The number of a source's blocks that go either way so
follows the multivariate hypergeometric law, and each block lands in one shard.
Within a shard, pieces are ordered at random.

Null and blank texts have no words and are never taken. A null source is a
source of its own, last in order. Repeated rows count each by itself. All order
comes from hashes of ids and texts, so a rerun takes the same words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm.running import with_running_total
from parcelwise.sources.tables import staged

WORD = r"[^\x20\x09-\x0D]+"
SEED = 17


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """``sizes`` (source, source_size) with the words wanted of each source.

    Sources in code point order take the ``weights`` in turn. Sources are filled
    in the order in which they run out, so one look at the running sums finds
    the level at which all others stay within their limit.
    """
    everything = Window.partitionBy(F.lit(1))
    in_order = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
    s = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(passes))
    filling = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    s = s.withColumn("level", (F.sum("source_size").over(everything) * float(share) - full) / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))
    s = s.withColumn("found", F.min(fits).over(everything)["level"])
    return s.select("source", "source_size", F.least("most", F.coalesce(F.col("found") * F.col("weight"), "most")).alias("target"))


def deal_blocks(targets: DataFrame, shards: int, blocks: int) -> DataFrame:
    """``(source, block, shard)``: each source's blocks, dealt by the splitting tree.

    About ``blocks`` in all, in proportion to the targets, and at least one for
    each source that gives anything. ``shards`` is a power of two.
    """
    count = F.greatest(F.lit(1), F.round(F.col("target") * blocks / F.sum("target").over(Window.partitionBy(F.lit(1))))).cast("int")
    dealt = (targets.where("target >= 1").withColumn("blocks", count)
             .select("source", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")).withColumn("shard", F.lit(0)))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("shard")
        draw = F.row_number().over(node.orderBy(F.xxhash64("source", "block", F.lit(SEED + level)), "source", "block"))
        # An odd block goes left or right by turns of the node's number.
        left = F.floor((F.count("*").over(node) + F.col("shard") % 2) / 2)
        dealt = dealt.withColumn("right", (draw > left).cast("int")).withColumn("shard", F.col("shard") * 2 + F.col("right")).drop("right")
    return dealt


def draw_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, passes: int = 2,
             shards: int = 16, blocks: int = 4096) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, source, text).

    Returns doc_id, row_hash, source, size in words, source_size, target, taken
    (words, repeats counted) and ``draws``: pass, shard and number of words,
    counted from the document's beginning. ``share`` is the length of the mix as
    a multiple of all words.
    """
    rows = staged(docs.select("doc_id", F.xxhash64("doc_id", "text", F.lit(SEED)).alias("row_hash"), "source",
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = staged(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, passes))
    dealt = staged(deal_blocks(targets, shards, blocks))
    lengths = dealt.groupBy("source").agg(F.count("*").alias("blocks"))
    plan = targets.join(lengths, targets["source"].eqNullSafe(lengths["source"]), "left").select(
        targets["source"].alias("_source"), "source_size", "target", F.coalesce("blocks", F.lit(0)).alias("blocks"))
    drawn = with_running_total(rows, "source", "row_hash", "size", "before", ["doc_id"])
    drawn = drawn.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    for k in range(passes):
        begin = F.col("before") + k * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - begin))
        block = F.when(words > 0, F.least(F.floor(begin * F.col("blocks") / F.col("target")), F.col("blocks") - 1).cast("int"))
        one = dealt.select(F.col("source").alias("_source"), F.col("block").alias("_block"), F.col("shard").alias(f"_shard{k}"))
        drawn = (drawn.withColumn(f"_at{k}", block)
                 .join(one, F.col("source").eqNullSafe(F.col("_source")) & (F.col(f"_at{k}") == F.col("_block")), "left")
                 .withColumn(f"_words{k}", F.when(F.col(f"_shard{k}").isNotNull(), words).otherwise(F.lit(0)))
                 .drop("_source", "_block", f"_at{k}"))
    draws = F.array(*[F.struct(F.lit(k).alias("pass"), F.col(f"_shard{k}").alias("shard"), F.col(f"_words{k}").alias("words")) for k in range(passes)])
    taken = reduce(lambda a, b: a + b, [F.col(f"_words{k}") for k in range(passes)])
    return drawn.select("doc_id", "row_hash", "source", "size", "source_size", "target", taken.alias("taken"),
                        F.filter(draws, lambda d: d.words > 0).alias("draws"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for each draw, shard by shard in random order, with the same columns.

    A document at the end of its source's target is cut after the last word
    taken. ``n_chars``, if there is one, counts the text as it is then.
    """
    plan = (draw_mix(docs, **options).where("taken > 0").dropDuplicates(["doc_id", "row_hash"])
            .select(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"), F.col("size").alias("_size"), F.explode("draws").alias("_draw")))
    out = docs.withColumn("_row", F.xxhash64("doc_id", "text", F.lit(SEED))).join(
        plan, (F.col("_row") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    # Words with the white space after them; joined again they give the text as it was.
    words = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    out = out.withColumn("text", F.when(F.col("_draw.words") < F.col("_size"), F.array_join(
        F.slice(words, F.lit(1), F.col("_draw.words").cast("int") + leading), "")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return (out.withColumn("_place", F.xxhash64("_row", "_draw.pass")).repartition("_draw.shard", F.pmod("_place", F.lit(64)))
            .sortWithinPartitions("_draw.shard", "_place").select(docs.columns))
