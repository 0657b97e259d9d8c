"""Runs of words against a search that compares every two positions."""

import random

import numpy as np
import pytest

from parcelwise.llm.repeated_runs import collapse_runs, word_runs

ODD = [None, "", " \n\t ", "one", "é ß 漢字 🙂 x\ty", "word " * 30_000]


def plain_runs(words, min_words, min_repeats):
    out, seen = [], set()
    for q in range(1, len(words)):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(min_words, min_repeats * q) and (start, length) not in seen:
                    seen.add((start, length))
                    out.append([start, length, q])
                start = i + 1
    return sorted(out)


@pytest.mark.parametrize("min_words,min_repeats", [(24, 3), (6, 2), (4, 4), (1, 2)])
def test_runs_match_a_plain_search(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(200):
        texts = []
        for _ in range(rng.randrange(1, 5)):
            words = []
            while len(words) < rng.choice([0, 5, 40, 90]):
                block = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 12))]
                words += block * rng.choice([1, 1, 2, 3, 5, 9])
            texts.append(words)
        begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        got = word_runs(np.array([w for t in texts for w in t], np.int32), begins, min_words, min_repeats).tolist()
        assert got == [[s + b, length, q] for t, b in zip(texts, begins.tolist()) for s, length, q in plain_runs(t, min_words, min_repeats)]


def test_repeats_are_dropped_from_texts(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD)] + [(None, "a  b c " * 10 + "d", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    got = [(r.doc_id, r.text, [tuple(s) for s in r.runs]) for r in collapse_runs(docs).collect()]
    assert got == [(0, "", []), (1, "", []), (2, "", []), (3, "one", []), (4, "é ß 漢字 🙂 x y", []), (5, "word", [(0, 30_000, 1)])] \
        + [(None, "a b c d", [(0, 30, 3)])] * 2


def test_runs_of_nothing(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
