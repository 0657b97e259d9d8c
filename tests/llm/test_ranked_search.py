"""Ranked search against a search that scores every document for every item."""

import math
import random
import re

import pytest

from parcelwise.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " -- ", "one", "ONE-two_2", "é ß漢字 🙂\x00x", "far " * 30_000]


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_search(docs, items, k):
    held = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    out = []
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in held) + 1))) for t in set(terms(text))}
        scores = []
        for i, d in held:
            m = 50 + 50 * len(d) * n_docs // total
            score = sum(w * (10**9 * d.count(t) // (1000 * d.count(t) + 20 * m)) for t, w in weight.items() if t in d)
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        out += [(item, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("k,segment_bytes", [(3, 4_000), (50, 1 << 20), (1, 60_000)])
def test_best_documents_match_a_plain_search(spark, monkeypatch, k, segment_bytes):
    monkeypatch.setattr(ranked_search, "ITEM_TERMS", 60)
    rng = random.Random(k)
    vocabulary = [f"w{int(rng.paretovariate(0.5)) % 3000}" for _ in range(5000)]
    texts = ODD + [" ".join(rng.choices(vocabulary, k=rng.choice([3, 40, 400]))) for _ in range(700)]
    docs = list(enumerate(texts * 2, -5))[:-3] + [(None, texts[20]), (None, texts[20]), (1, texts[21])]
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(12)] + [(20, None), (21, "nowhere"), (22, "one, FAR é"), (23, texts[30])]
    index = ranked_search.build_index(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, terms string"), segment_bytes)
    got = ranked_search.search(index, spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, rank int"), k)
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(docs, items, k)


def test_blocks_are_left_closed():
    """Once good documents are known, lists of frequent terms are not read through."""
    import numpy as np
    import pyarrow as pa

    ids, texts = [pa.array(range(20_000))], ["rare rare common" if i % 997 == 0 else "common" for i in range(20_000)]
    _, found, n = next(ranked_search.find_terms(pa.array(texts)))
    segment = ranked_search._segment(ids, [found], [n])
    lists = ranked_search.Lists({c: segment.column(c)[0] for c in segment.schema.names}, (20_000, len(found)))
    opened, read = [], lists.read
    lists.read = lambda blocks: opened.append(len(blocks)) or read(blocks)
    places = np.array([lists.terms.to_pylist().index(t) for t in ("rare", "common")])
    docs, _ = ranked_search.best_of_segment(lists, places, np.array([6000, 1]), 10, 0)
    assert set(docs) == set(range(0, 20_000, 997)) and sum(opened) < len(lists.count) / 4


def test_search_of_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    as_items = lambda docs: docs.withColumnRenamed("doc_id", "item_id")
    for docs, items in ((nothing, some), (some, nothing), (nothing, nothing)):
        assert ranked_search.search(ranked_search.build_index(docs), as_items(items)).count() == 0
