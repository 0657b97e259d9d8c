"""Find stretches of words that repeat with a fixed period, and drop the repeats.

A run is a stretch of consecutive words in which words one period apart are
identical, that no neighbouring word continues, and that is long enough: at
least ``min_words`` words and ``min_repeats`` periods.

Where a run begins, the text one period later reads the same for the rest of the
run. So the suffixes of a text are put in order, and classes of suffixes are
united by falling length of their common beginning. Each class keeps its
positions sorted. Two positions that become neighbours in a class, no further
apart than what they have in common, repeat with that distance as their smallest
period; where the word before them differs, a run begins. Only positions whose
next few words occur again in the same text take part, as no other position can
begin a run; most texts have none.

Null texts count as empty. Repeated rows and ids are each treated by themselves,
and columns other than the id and the text are ignored. Texts are worked on
whole, a few MB at a time.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parcelwise.llm.words import mix, text_slices

_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column, and where each text's words begin (one more than there are texts)."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    upto = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)
    return words.filter(filled), np.concatenate([[0], upto[ends]])


def _again(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Positions whose next ``width`` words occur more than once in their text."""
    n = len(words) - width + 1
    if n < 2:
        return np.zeros(0, np.int64)
    own = mix(text.astype(np.uint64) << np.uint64(32) | words.astype(np.uint64))
    rolled = np.zeros(n, np.uint64)
    for j in range(width):
        rolled *= _ODD
        rolled += own[j:j + n]
    rolled = mix(rolled)
    ordered = np.sort(rolled)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(twice, rolled), len(twice) - 1)
    return np.flatnonzero(twice[at] == rolled)


def _common_beginnings(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of all suffixes, and how many symbols each two have in common.

    No suffix may be the beginning of another.
    """
    n = len(symbols)
    ranks = [np.unique(symbols, return_inverse=True)[1]]
    while int(ranks[-1].max()) < n - 1:
        step = 1 << (len(ranks) - 1)
        later = np.zeros(n, np.int64)
        later[:n - step] = ranks[-1][step:]
        ranks.append(np.unique(ranks[-1] * n + later, return_inverse=True)[1])
    order = np.empty(n, np.int64)
    order[ranks.pop()] = np.arange(n)
    one, other, common = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        rank = ranks[k]
        common += (rank[np.minimum(one + common, n - 1)] == rank[np.minimum(other + common, n - 1)]).astype(np.int64) << k
    return one, other, common


def _new_neighbours(one: list[int], other: list[int], common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Unite classes of positions along the links; yields positions that become neighbours, with the link's length."""
    home: dict[int, list[int]] = {}
    for a, b, shared in zip(one, other, common):
        large, small = home.get(a) or [a], home.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        cuts = [bisect(large, x) for x in small]
        last = len(small) - 1
        for i, (x, cut) in enumerate(zip(small, cuts)):
            if cut and (i == 0 or cuts[i - 1] != cut):
                yield large[cut - 1], x, shared
            if cut < len(large) and (i == last or cuts[i + 1] != cut):
                yield x, large[cut], shared
        for x, cut in zip(reversed(small), reversed(cuts)):
            large.insert(cut, x)
            home[x] = large
        home[a] = home[b] = large


def word_runs(words: np.ndarray, begins: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """``(position, length, period)`` of every run, by position and period; words are numbers, texts start at ``begins``."""
    least = min(max(min_words - q, (min_repeats - 1) * q, 1) for q in range(1, min_words + 2))
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    again = _again(words, text, least)
    if not len(again):
        return np.zeros((0, 3), np.int64)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + least, -1)
    at = np.flatnonzero(np.cumsum(covered[:-1]))
    # A symbol of its own ends each stretch, so nothing in common reaches beyond it.
    ends = np.append(np.flatnonzero((np.diff(at) != 1) | (np.diff(text[at]) != 0)) + 1, len(at))
    size = int(words.max()) + 1
    stop = size * (len(begins) - 1) + np.arange(len(ends))
    one, other, common = _common_beginnings(np.insert(text[at] * size + words[at], ends, stop))
    at = np.insert(at, ends, -1)
    order = np.argsort(-common, kind="stable")
    order = order[:np.count_nonzero(common >= least)]
    links = (at[one[order]].tolist(), at[other[order]].tolist(), common[order].tolist())
    found = np.array([(x, shared + y - x, y - x) for x, y, shared in _new_neighbours(*links)
                      if shared >= (min_repeats - 1) * (y - x) and shared + y - x >= min_words], np.int64).reshape(-1, 3)
    x, period = found[:, 0], found[:, 2]
    found = found[(x == begins[text[x]]) | (words[x - 1] != words[x - 1 + period])]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """``(doc_id, text, runs)``: each text without its repeats, and its runs by start and period.

    Of each run the first period stays. The words left are joined by single
    blanks. ``runs`` counts in words of the text as given: start, length, period.
    ``min_repeats`` is 2 or more.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats at least once: min_repeats must be 2 or more")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, _, _ in text_slices(batch.column("text")):
                words, begins = split_words(batch.column("text").slice(low, high - low))
                runs = word_runs(words.dictionary_encode().indices.to_numpy(), begins, min_words, min_repeats)
                start, length, period = runs.T
                first = np.searchsorted(start, begins)
                if len(runs):
                    repeats = np.zeros(len(words) + 1, np.int64)
                    np.add.at(repeats, start + period, 1)
                    np.add.at(repeats, start + length, -1)
                    keep = np.cumsum(repeats[:-1]) == 0
                    start = start - np.repeat(begins[:-1], np.diff(first))
                    words, begins = words.filter(pa.array(keep)), np.concatenate([[0], np.cumsum(keep)])[begins]
                lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), words)
                spans = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(_RUN))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pc.binary_join(lists, " "),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans)], ["doc_id", "text", "runs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {kind}, text string, runs array<struct<start:bigint,length:bigint,period:bigint>>")
