"""Near-copy groups: documents whose word shingles overlap by a given share, found exactly.

The set of a document is its distinct five-word shingles. Two documents link
when their sets' Jaccard similarity reaches the threshold, and a group is what
links connect. No linked pair is missed:

1. Equal sets share one id, so copies cost nothing further.
2. Shingles are ordered from rare to common, by counts over the whole corpus in
   a table of fixed size. Two sets that link must share one of their first few
   shingles in that order. Documents that share such a shingle and have sizes
   that can link meet in a tile (shingle, size band).
3. In each tile every set is compared with one pivot: the set whose shingles are
   the most common, as the copies that were changed least are closest to all
   others. What these links connect is one group already; only sets of different
   groups in the same tile are then compared with each other, and of their links
   one for each two groups is kept. A tile of thousands of near copies so costs
   one comparison for each, not one for each pair.
4. In a large group of near copies all sets share most shingles, so sharing one says
   little. But a set that does not link with the pivot can only link with sets that
   differ from the pivot in some of the same shingles. There, partners are looked up
   by the rarest shingles in which they differ from the pivot.
5. A comparison first takes hashed bitmaps of the sets: bits that differ bound
   the overlap from above. Only for pairs that pass are the shingles themselves
   read again, and settled by intersecting them in sorted order.

Rows with a null, empty or blank text have an empty set and link with nothing.
Repeated rows are linked to each other like any copies; a null id never becomes
a group's name unless all ids of the group are null. Columns other than the id
and the text are ignored.

Sets and shingles are told apart by 64-bit hashes: among ten billion different
sets about three pairs are expected to be mistaken for copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm.words import distinct, find_words, mix, shingle_sets, text_slices
from parcelwise.operators.graph import connected_components
from parcelwise.sources.tables import staged

BUCKETS = 1 << 20
_PART = 1 << 14
_MEMBER_BITS = 1 << 24
_BAND = 1.25
_FEW = 8
_SLICE = 1 << 20
_REMEMBERED = 200_000


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """Slices of a batch: first row, shingle sets, and an id for each set (0 if empty)."""
    for low, _, data, offsets in text_slices(batch.column("text"), _SLICE):
        sets = shingle_sets(find_words(data, offsets), width)
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        total = np.zeros(ends[-1] + 1, np.uint64)
        np.cumsum(mix(np.concatenate(sets) + np.uint64(1)), out=total[1:])
        yield low, sets, np.where(sizes > 0, mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)), 0)


def _summaries(docs: DataFrame, width: int) -> DataFrame:
    """Set id and size of each row, and with them each task's shingle counts by bucket."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, set_id long, n_shingles long, part int, counts binary"

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        kind = None
        for batch in batches:
            ids, sizes = [], []
            for _, sets, set_ids in _sets(batch, width):
                ids.append(set_ids)
                sizes += map(len, sets)
                counts += np.bincount((np.concatenate(sets) % BUCKETS).astype(np.int64), minlength=BUCKETS)
            n, kind = batch.num_rows, batch.column("doc_id").type
            ids = np.concatenate([np.zeros(0, np.uint64), *ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids.view(np.int64), mask=ids == 0), pa.array(sizes, pa.int64()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], ["doc_id", "set_id", "n_shingles", "part", "counts"])
        if kind is not None:
            parts = BUCKETS // _PART
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(parts, kind), pa.nulls(parts, pa.int64()), pa.nulls(parts, pa.int64()),
                 pa.array(range(parts), pa.int32()), pa.array([c.tobytes() for c in counts.reshape(parts, _PART)], pa.binary())],
                ["doc_id", "set_id", "n_shingles", "part", "counts"])

    return docs.select("doc_id", "text").mapInArrow(summarise, schema)


def _bucket_counts(summaries: DataFrame) -> np.ndarray:
    """Shingle counts by bucket over the corpus: ``BUCKETS`` numbers, whatever the corpus' size."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    some = summaries.where("part is not null").select("part", "counts", (F.spark_partition_id() / 256).cast("int").alias("tasks"))
    some = some.groupBy("part", "tasks").applyInArrow(add, "part int, counts binary")
    total = np.zeros((BUCKETS // _PART, _PART), np.int64)
    for row in some.groupBy("part").applyInArrow(add, "part int, counts binary").collect():
        total[row.part] = np.frombuffer(row.counts, np.int64)
    return np.minimum(total.ravel(), (1 << 24) - 1).astype(np.uint32)


def _rare_shingles(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as two linked sets can't both do without."""
    held = docs.sparkSession.sparkContext.broadcast(counts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = held.value, set()
        for batch in batches:
            for _, sets, ids in _sets(batch, width):
                out, owners, sizes, central = [], [], [], []
                if len(seen) > _REMEMBERED:  # Sets met again later are only told apart by the shuffle.
                    seen.clear()
                for shingles, set_id in zip(sets, ids.view(np.int64).tolist()):
                    n = len(shingles)
                    if not n or set_id in seen:
                        continue
                    seen.add(set_id)
                    k = n - (percent * n + 99) // 100 + 1
                    times = common[shingles % BUCKETS]
                    order = times.astype(np.uint64) << np.uint64(40) | shingles >> np.uint64(24)
                    out.append(np.sort(np.partition(order, k - 1)[:k] if k < n else order))
                    owners.append(set_id)
                    sizes.append(n)
                    central.append(np.log2(np.maximum(times, 1)).mean())
                if out:
                    times = [len(x) for x in out]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(out).view(np.int64)), pa.array(np.repeat(np.array(owners, np.int64), times)),
                         pa.array(np.repeat(np.array(sizes, np.int32), times)),
                         pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in times])),
                         pa.array(np.repeat(np.array(central, np.float32), times))], ["shingle", "set_id", "size", "place", "central"])

    # Narrow rows: these are the most that any step shuffles.
    about = "shiftleft(cast(4 * central as long), 56) | shiftleft(cast(size as long), 28) | place"
    return (docs.select("text").mapInArrow(choose, "shingle long, set_id long, size int, place int, central float")
            .select("shingle", "set_id", F.expr(about).alias("about")))


def _tiles(rare: DataFrame, percent: int) -> DataFrame:
    """Sets that share a rare shingle, in the tile of their size band and, for larger partners, of the next."""
    w = Window.partitionBy("shingle")
    number = lambda shift, bits: F.expr(f"cast(shiftright(about, {shift}) & {(1 << bits) - 1} as int)")
    shared = (rare.withColumns({"low": F.min("set_id").over(w), "high": F.max("set_id").over(w)})
              .where("low <> high")
              .select("shingle", "set_id", number(28, 28).alias("size"), number(0, 28).alias("place"), number(56, 7).alias("central")))
    step = np.log(100 / percent) if percent < 100 else np.log(_BAND)
    band = F.floor(F.log(F.col("size")) / F.lit(float(step)) + 1e-9).cast("int")
    return (shared.withColumn("own", band)
            .select("shingle", "set_id", "size", "place", "central", "own", F.explode(F.array("own", F.col("own") + 1)).alias("band"))
            .withColumn("home", F.expr("own = band")).drop("own").distinct())


def _members(sets: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds at least every ``set_id``."""
    place = F.pmod("set_id", F.lit(_MEMBER_BITS))
    words = (sets.select(place.alias("p"))
             .groupBy(F.expr("p div 64").cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits")))
    out = np.zeros(_MEMBER_BITS // 64, np.int64)
    for row in words.toLocalIterator():
        out[row.word] = row.bits
    return out


def _bitmap(shingles: np.ndarray) -> bytes:
    """One bit for whether an odd number of shingles falls on each of about twice as many places."""
    places = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(24) & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """Places where two bitmaps differ, the larger folded to the smaller: never more than elements that differ."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _described_sets(docs: DataFrame, members: np.ndarray, width: int, describe: Callable[[np.ndarray], bytes]) -> DataFrame:
    """``(set_id, n, data)``: size and description of the sets that ``members`` holds, each once."""
    held = docs.sparkSession.sparkContext.broadcast(members)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = held.value, set()
        for batch in batches:
            for _, sets, ids in _sets(batch, width):
                at = ids.view(np.int64) % _MEMBER_BITS
                wanted = (bits[at // 64] >> (at % 64) & 1).astype(bool) & (ids != 0)
                rows = []
                for i in np.flatnonzero(wanted).tolist():
                    if (set_id := int(ids.view(np.int64)[i])) not in seen:
                        seen.add(set_id)
                        rows.append((set_id, len(sets[i]), describe(sets[i])))
                if len(seen) > _REMEMBERED:
                    seen.clear()
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["set_id", "n", "data"])

    return docs.select("text").mapInArrow(read, "set_id long, n long, data binary").dropDuplicates(["set_id"])


def _linked(pairs: DataFrame, bitmaps: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the similarity."""
    def enough(overlap: int, both: int) -> bool:
        return 100 * overlap >= percent * (both - overlap)

    def can_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            columns = [t.column(c).to_pylist() for c in ("x", "y", "n", "m")]
            keep = [enough((n + m - differing_bits(x, y)) // 2, n + m) for x, y, n, m in zip(*columns)]
            yield t.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def do_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            keep = []
            for x, y in zip(t.column("x"), t.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                keep.append(enough(int(np.count_nonzero(y[at] == x)), len(x) + len(y)))
            yield t.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def both_sides(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        one = sets.select(F.col("set_id").alias("a"), "n", F.col("data").alias("x"))
        other = sets.select(F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("data").alias("y"))
        return pairs.join(one, "a").join(other, "b")

    possible = staged(both_sides(pairs, bitmaps).mapInArrow(can_link, "a long, b long"))
    members = _members(possible.select(F.explode(F.array("a", "b")).alias("set_id")))
    sets = staged(_described_sets(docs, members, width, np.ndarray.tobytes))
    return both_sides(possible, sets).mapInArrow(do_link, "a long, b long")


def _differing_alike(near: DataFrame, docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets near one pivot that can link although ``a`` does not link with the pivot.

    ``near`` has ``pivot``, ``set_id`` and ``far``: whether the two don't link. Sets link
    if at most a certain share of their shingles differ. With D(x) for the shingles in
    which x differs from the pivot, a and b differ in ``|D(a)| + |D(b)| - 2 |D(a) & D(b)|``.
    This bounds the overlap of D(a) and D(b) from below, and so how many of the
    rarest shingles of each can be unknown to the other.
    """
    held = docs.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = held.value
        for t in batches:
            out = [(np.zeros(0, np.uint64), 0, 0, False, 0, 0)]
            for x, y, pivot, set_id, far in zip(t.column("x"), t.column("y"), *(t.column(c).to_pylist() for c in ("pivot", "set_id", "far"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                differ = np.setxor1d(x, y, assume_unique=True)
                # The more sets have one of the pivot's shingles, the fewer differ in it.
                times, most = common[differ % BUCKETS], common[y % BUCKETS].max()
                times = np.where(np.isin(differ, y, assume_unique=True), most - times, times).astype(np.uint64)
                differ = differ[np.argsort(times << np.uint64(40) | differ >> np.uint64(24))]
                # What x shares of these with any partner, and with one that does not link with the pivot.
                shared = max(1, -(((100 - percent) * len(x) - percent * len(differ)) // percent))
                with_far = ((100 + percent) * len(differ) + (100 - percent) * (len(y) - len(x))) // (2 * (100 + percent)) + 1
                out.append((differ[:len(differ) - max(shared, with_far) + 1], pivot, set_id, False, len(x), len(differ)))
                if far:
                    out.append((differ[:len(differ) - shared + 1], pivot, set_id, True, len(x), len(differ)))
            shingles, *rest = zip(*out)
            times = [len(s) for s in shingles]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), *(pa.array(np.repeat(np.array(r), times)) for r in rest),
                                              pa.array(np.concatenate([np.arange(n) for n in times]))],
                                             ["shingle", "pivot", "set_id", "far", "size", "differ", "place"])

    own = _described_sets(docs, _members(near.select(F.explode(F.array("pivot", "set_id")).alias("set_id")).distinct()), width, np.ndarray.tobytes)
    sets = staged(own).select("set_id", F.col("data").alias("x"))
    both = near.join(sets, "set_id").join(sets.select(F.col("set_id").alias("pivot"), F.col("x").alias("y")), "pivot")
    found = staged(both.mapInArrow(rarest, "shingle long, pivot long, set_id long, far boolean, size long, differ long, place long"))
    # Where two sets first differ alike, the rest of the shorter list bounds how much they do.
    fits = (f"2 * {100 + percent} * least(one.differ - one.place, other.differ - other.place) "
            f">= {100 + percent} * (one.differ + other.differ) - {100 - percent} * (one.size + other.size)")
    pairs = found.where("far").alias("one").join(found.where("not far").alias("other"), F.expr(
        f"one.pivot = other.pivot and one.shingle = other.shingle and one.set_id <> other.set_id and {fits}"))
    return pairs.select(_pair("one.set_id", "other.set_id")).distinct()


def _pair(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _groups(docs: DataFrame, summaries: DataFrame, width: int, percent: int) -> DataFrame:
    """``(set_id, component)`` for every set that links with another."""
    # Where two sets meet for the first time, what is left of the smaller rest bounds their overlap.
    fits = (f"(100 + {percent}) * least(one.size - one.place, other.size - other.place) >= {percent} * (one.size + other.size) "
            f"and 100 * least(one.size, other.size) >= {percent} * greatest(one.size, other.size)")
    counts = _bucket_counts(summaries)
    tiles = staged(_tiles(_rare_shingles(docs, counts, width, percent), percent))
    bitmaps = staged(_described_sets(docs, _members(tiles), width, _bitmap))

    w = Window.partitionBy("shingle", "band")
    with_pivot = tiles.select(F.struct("set_id", "size", "place").alias("one"),
                              F.max(F.expr("if(home, struct(central, set_id, size, place), null)")).over(w).alias("other"))
    pivots = staged(with_pivot.where(f"one.set_id <> other.set_id and {fits}").select(_pair("one.set_id", "other.set_id")).distinct())
    links = staged(_linked(pivots, bitmaps, docs, width, percent))

    known = staged(connected_components(links, "a", "b").select(F.col("node").alias("set_id"), "component"))
    rows = tiles.join(known, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    top = F.max(F.expr("if(home, struct(central, set_id), null)")).alias("top")
    largest = (rows.groupBy("shingle", "band", "component").agg(F.count("*").alias("n"), top)
               .groupBy("shingle", "band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"), F.max("top").alias("top"),
                                               F.max("n").alias("most"), (F.sum("n") - F.max("n")).alias("others"))
               .where("groups > 1 and top is not null")
               .select("shingle", "band", "largest", F.col("top.set_id").alias("pivot"), F.expr(f"others > {_FEW} and others < most").alias("alike")))
    undecided = staged(rows.join(largest, ["shingle", "band"]))
    near = undecided.where("alike and set_id <> pivot").select("pivot", "set_id").distinct()
    linked = links.select(F.explode(F.array(F.struct(F.col("a").alias("pivot"), F.col("b").alias("set_id")),
                                            F.struct(F.col("b").alias("pivot"), F.col("a").alias("set_id")))).alias("l")).select("l.*", F.lit(False).alias("far"))
    near = staged(near.join(linked, ["pivot", "set_id"], "left").withColumn("far", F.coalesce("far", F.lit(True))))
    undecided = undecided.where("not alike")
    rest = undecided.where("component <> largest").alias("one").join(
        undecided.alias("other"),
        F.expr(f"one.shingle = other.shingle and one.band = other.band and one.component <> other.component "
               f"and (one.home or other.home) and (other.component = other.largest or one.set_id < other.set_id) "
               f"and {fits}"))
    rest = rest.select(_pair("one.set_id", "other.set_id"))
    if not near.isEmpty():
        rest = rest.unionByName(_differing_alike(near, docs, counts, width, percent))
    rest = rest.distinct().join(pivots, ["a", "b"], "left_anti")
    between = _linked(rest, bitmaps, docs, width, percent)
    for end in ("a", "b"):
        own = known.select(F.col("set_id").alias(end), F.col("component").alias("own"))
        between = between.join(own, end, "left").withColumn(end, F.coalesce("own", end)).drop("own")
    united = connected_components(between.distinct(), "a", "b")
    first = known.withColumnRenamed("component", "node").join(united, "node", "left")
    alone = united.join(known, F.col("node") == F.col("set_id"), "left_anti").select(F.col("node").alias("set_id"), "component")
    return first.select("set_id", F.coalesce("component", "node").alias("component")).unionByName(alone)


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row: its set's size and the smallest id of its group.

    ``docs`` has ``doc_id`` and ``text``; ``width`` is the shingles' length in
    words, ``percent`` the similarity from which two documents link.
    """
    docs = docs.select("doc_id", "text")
    summaries = staged(_summaries(docs, width))
    groups = _groups(docs, summaries, width, percent)
    rows = summaries.where("part is null").select("doc_id", "set_id", "n_shingles")
    sets = (rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
            .join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    names = sets.groupBy("component").agg(F.min("first").alias("component_id"))
    named = sets.join(names, "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.expr("if(set_id is null, doc_id, component_id)").alias("component_id"))
