"""Ranked search for the documents that best match the words of a question.

``build_index`` turns documents into segments of a few thousand documents. A
segment lists, for each term, the documents that hold it and how often, in
compressed blocks. ``search`` finds the best documents of each item:

* The lists of an item's terms are opened by falling bound of what a term can add
  to a score. Once the bounds of the lists left add up to less than the score of
  the current k-th best, no document found only there can enter the result.
* The lists left only complete the scores of documents already found. Each
  block's own bound rejects most of these before the block is decompressed.
* The best of one segment raise the bar for the next in the same task, and the
  tasks' best are merged at the end.

A term is a longest stretch of letters, digits and characters beyond ASCII; A-Z
count as a-z. With N documents that hold a term, L terms in all of them, df
documents that hold term t, tf occurrences in a document of n terms, a document
scores ``sum(w * (10^9 * tf div (1000 * tf + 20 * m)))`` over the item's
distinct terms, where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and
``m = 50 + 50 * n * N div L``, in whole numbers.

Null and empty texts hold no term: such documents are never found, and such items
find nothing. Repeated rows count and are found each by itself. Ids are whole
numbers; a missing one comes last among equal scores. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm.words import LOWER, text_slices
from parcelwise.sources.tables import staged

SEGMENT_BYTES = 16 << 20
ITEM_TERMS = 200_000
_BLOCK = 128
_NO_ID = np.iinfo(np.int64).max

_TERM_BYTES = np.where([b > 127 or chr(b).isalnum() for b in range(256)], LOWER, 32).astype(np.uint8)
_SEGMENT = {"doc_ids": "array<long>", "sizes": "array<int>", "terms": "array<string>", "holders": "array<int>",
            "first_doc": "array<int>", "most": "array<int>", "shortest": "array<int>",
            "gap_bytes": "binary", "gaps": "binary", "time_bytes": "binary", "times": "binary"}


def find_terms(texts: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Slices of a column: first row, all terms in order, and how many each text has."""
    for low, high, data, offsets in text_slices(texts):
        plain = pa.LargeStringArray.from_buffers(high - low, pa.py_buffer(offsets), pa.py_buffer(_TERM_BYTES[data]))
        split = pc.ascii_split_whitespace(plain)
        terms = split.flatten().cast(pa.string())
        filled = pc.greater(pc.binary_length(terms), 0)
        upto = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)
        yield low, terms.filter(filled), np.diff(upto[ends], prepend=0)


def _packed(values: np.ndarray, blocks: np.ndarray) -> tuple[bytes, bytes]:
    """Each block's numbers in as few bytes as its largest needs: the width of every block, and the data."""
    largest = np.maximum.reduceat(values, blocks)
    width = 1 + sum((largest >= 1 << 8 * k).astype(np.uint8) for k in (1, 2, 3))
    each = np.repeat(width, np.diff(blocks, append=len(values)))
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return width.astype(np.uint8).tobytes(), data[np.arange(4) < each[:, None]].tobytes()


def _segment(ids: list[pa.Array], terms: list[pa.Array], sizes: list[np.ndarray]) -> pa.RecordBatch:
    """One segment: lists by term, cut into blocks that keep their highest count and shortest document."""
    coded, n = pa.concat_arrays(terms).dictionary_encode(), np.concatenate(sizes)
    doc = np.repeat(np.arange(len(n)), n)
    held = np.sort(coded.indices.to_numpy().astype(np.int64) * len(n) + doc)
    first = np.flatnonzero(np.diff(held, prepend=-1))
    times, held = np.diff(first, append=len(held)), held[first]
    term, doc = np.divmod(held, len(n))
    holders = np.bincount(term, minlength=len(coded.dictionary))
    place = np.arange(len(doc)) - np.repeat(np.cumsum(holders) - holders, holders)
    blocks = np.flatnonzero(place % _BLOCK == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[blocks] = 0
    arrays = [pa.concat_arrays(ids), n, coded.dictionary, holders,
              doc[blocks], np.maximum.reduceat(times, blocks), np.minimum.reduceat(n[doc], blocks)]
    kinds = [pa.int64(), pa.int32(), pa.string(), *[pa.int32()] * 4]
    lists = [pa.ListArray.from_arrays([0, len(a)], a.cast(k) if isinstance(a, pa.Array) else pa.array(a, k)) for a, k in zip(arrays, kinds)]
    data = [pa.array([b], pa.binary()) for values in (gaps, times) for b in _packed(values, blocks)]
    return pa.RecordBatch.from_arrays([*lists, *data], list(_SEGMENT))


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """One row for each segment. Store it to search it more than once."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, sizes, held = [], [], [], 0
        for batch in batches:
            for low, some, n in find_terms(batch.column("text")):
                # Documents without terms can't be found and don't count.
                ids.append(batch.column("doc_id").slice(low, len(n)).filter(pa.array(n > 0)))
                terms.append(some)
                sizes.append(n[n > 0])
                held += some.nbytes
                if held >= segment_bytes:
                    yield _segment(ids, terms, sizes)
                    ids, terms, sizes, held = [], [], [], 0
        if sum(map(len, terms)):
            yield _segment(ids, terms, sizes)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, ", ".join(f"{c} {t}" for c, t in _SEGMENT.items()))


class Lists:
    """The lists of one segment, decompressed block by block."""

    def __init__(self, row: dict[str, pa.Scalar], mean_size: tuple[int, int]):
        number = lambda c: row[c].values.to_numpy()
        self.doc_ids = row["doc_ids"].values.fill_null(_NO_ID).to_numpy()
        self.terms, self.first_doc = row["terms"].values, number("first_doc")
        documents, total = mean_size
        length = lambda n: 20 * (50 + 50 * n.astype(np.int64) * documents // total)
        self.length = length(number("sizes"))
        holders = number("holders").astype(np.int64)
        blocks = -(-holders // _BLOCK)
        self.blocks = np.concatenate([[0], np.cumsum(blocks)])
        self.count = np.full(self.blocks[-1], _BLOCK)
        self.count[self.blocks[1:] - 1] = holders - _BLOCK * (blocks - 1)
        # What a term of weight 1 can add in each block, and in each list.
        self.bound = self.value(number("most").astype(np.int64), length(number("shortest")))
        self.highest = np.maximum.reduceat(self.bound, self.blocks[:-1])
        self.packed = {}
        for name, width in (("gaps", "gap_bytes"), ("times", "time_bytes")):
            width = np.frombuffer(row[width].as_buffer(), np.uint8).astype(np.int64)
            self.packed[name] = np.frombuffer(row[name].as_buffer(), np.uint8), width, np.cumsum(width * self.count) - width * self.count

    @staticmethod
    def value(times: np.ndarray, length: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times // (1000 * times + length)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks of a list, and what a term of weight 1 adds to each."""
        count = self.count[blocks]
        begins = np.cumsum(count) - count
        place = np.arange(count.sum()) - np.repeat(begins, count)
        out = []
        for data, width, start in self.packed.values():
            wide = np.repeat(width[blocks], count)
            at = np.repeat(start[blocks], count) + place * wide
            values = data[at].astype(np.int64)
            for k in range(1, int(wide.max())):
                more = wide > k
                values[more] |= data[at[more] + k].astype(np.int64) << 8 * k
            out.append(values)
        gaps, times = out
        gaps[begins] = self.first_doc[blocks] - np.concatenate([[0], np.add.reduceat(gaps, begins)[:-1] + self.first_doc[blocks][:-1]])
        docs = np.cumsum(gaps)
        return docs, self.value(times, self.length[docs])


def best_of_segment(lists: Lists, terms: np.ndarray, weights: np.ndarray, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that may be among the ``k`` best, given that ``bar`` must be reached, and their scores."""
    bounds = weights * lists.highest[terms]
    order = np.argsort(-bounds, kind="stable")
    terms, weights, bounds = terms[order], weights[order], bounds[order]
    left = np.append(np.cumsum(bounds[::-1])[::-1], 0)
    score = np.zeros(len(lists.doc_ids), np.int64)
    at = 0
    while at < len(terms) and left[at] >= bar:
        docs, values = lists.read(np.arange(lists.blocks[terms[at]], lists.blocks[terms[at] + 1]))
        score[docs] += weights[at] * values
        at += 1
        if len(score) > k:
            bar = max(bar, int(np.partition(score, -k)[-k]))
    found = np.flatnonzero((score > 0) & (score + left[at] >= bar))
    for i in range(at, len(terms)):
        own = np.arange(lists.blocks[terms[i]], lists.blocks[terms[i] + 1])
        block = np.searchsorted(lists.first_doc[own], found, "right") - 1
        most = np.where(block >= 0, weights[i] * lists.bound[own[block]], 0)
        keep = score[found] + most + left[i + 1] >= bar
        found, block = found[keep], block[keep]
        wanted = np.unique(block[block >= 0])
        if len(wanted):
            docs, values = lists.read(own[wanted])
            at_doc = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            score[found] += np.where(docs[at_doc] == found, weights[i] * values[at_doc], 0)
    found = found[(score[found] >= bar) & (score[found] > 0)]
    return lists.doc_ids[found], score[found]


def _search(index: DataFrame, items: list[tuple[int, list[str]]], weight: dict[str, int], mean_size: tuple[int, int], k: int) -> DataFrame:
    """The best documents of each task, for some items."""
    names = pa.array(list(weight), pa.string())
    place = {t: i for i, t in enumerate(weight)}
    weights = np.array(list(weight.values()), np.int64)
    wanted = [(item, np.array([place[t] for t in terms if t in place], np.int64)) for item, terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for i in range(len(wanted))}
        for batch in batches:
            for row in range(batch.num_rows):
                lists = Lists({c: batch.column(c)[row] for c in batch.schema.names}, mean_size)
                where = pc.index_in(names, lists.terms).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                for i, (_, terms) in enumerate(wanted):
                    terms = terms[where[terms] >= 0]
                    ids, scores = best[i]
                    more = best_of_segment(lists, where[terms], weights[terms], k, int(scores[k - 1]) if len(scores) == k else 0)
                    ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
                    top = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[top], scores[top]
        for i, (ids, scores) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([wanted[i][0]] * len(ids), pa.int64()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                                                 ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def search(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents with a score above 0 for each row of ``items``.

    ``index`` comes from ``build_index``; ``items`` has ``item_id``, each once, and
    ``text``. Items are taken in blocks of a bounded number of terms, each of which
    passes over the index once.
    """
    def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, terms, n in find_terms(batch.column("text")):
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), terms)
                yield pa.RecordBatch.from_arrays([batch.column("item_id").slice(low, len(n)), lists], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    asked = staged(items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(item_terms, "item_id long, terms array<string>")
                   .select("item_id", F.array_distinct("terms").alias("terms")))
    documents, total = index.agg(F.sum(F.size("sizes")), F.sum(F.expr("aggregate(sizes, 0L, (a, n) -> a + n)"))).first()
    terms = asked.select(F.explode("terms").alias("term")).distinct()
    held = (index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), "t.holders")
            .join(terms, "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("df")))
    weight = F.expr(f"cast(floor(1000 * ln((2 * {documents or 0}D + 2) / (2 * df + 1))) as long)")
    weighted = staged(held.select("term", weight.alias("weight")).where("weight > 0"))

    def best_for(some: list[tuple[int, list[str]]]) -> DataFrame:
        own = asked.sparkSession.createDataFrame([(t,) for t in sorted({t for _, ts in some for t in ts})], "term string")
        return _search(index, some, {r.term: r.weight for r in weighted.join(own, "term").collect()}, (documents or 0, total or 1), k)

    found, some, size = [], [], 0
    for row in asked.where("size(terms) > 0").toLocalIterator():
        some.append((row.item_id, row.terms))
        size += len(row.terms)
        if size >= ITEM_TERMS:
            found.append(best_for(some))
            some, size = [], 0
    if some or not found:
        found.append(best_for(some))
    best = reduce(DataFrame.unionByName, found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")
