"""Text quality learned from trusted good documents and unlabelled ones.

Bad documents take endless forms, so the model does not learn them from labels.
It minimises the non-negative risk of positive-unlabelled learning: trusted good
documents stand for their class, the unlabelled corpus for the mixture, and the
estimated share of good documents separates the two. A document is described by
how its kinds of characters follow one another, how often its words repeat, and
its words' lengths; language, source and ids play no part.

Fitting reads a sample of bounded size; scoring reads every whole text.
Null, empty and blank texts are scored like any other, by features that are all
zero. Repeated rows get equal scores; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.words import distinct, find_words, text_slices

SAMPLE_ROWS = 10_000

_KIND = np.full(256, 6, np.uint8)
_KIND[list(b"abcdefghijklmnopqrstuvwxyz")] = 0
_KIND[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
_KIND[list(b"0123456789")] = 2
_KIND[list(b" \t\r\x0b\x0c")] = 3
_KIND[list(b"\n")] = 4
_KIND[list(b".,;:'\"()?-")] = 5
_KIND[128:] = 7
N_FEATURES = 64 + 5


def features(column: pa.Array) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers for each text."""
    out = [np.zeros((0, N_FEATURES), np.float32)]
    for _, _, data, offsets in text_slices(column, 1 << 20):
        n = len(offsets) - 1
        words = find_words(data, offsets)
        kinds = _KIND[data].astype(np.int64)
        owner = np.repeat(np.arange(n), np.diff(offsets))
        inside = owner[1:] == owner[:-1]
        follow = (owner[1:] * 64 + kinds[:-1] * 8 + kinds[1:])[inside]
        follow = np.bincount(follow, minlength=n * 64).reshape(n, 64)
        follow = np.sqrt(follow / np.maximum(follow.sum(1, keepdims=True), 1))
        hashes = words.hashes()
        counts = np.diff(words.first)
        kept = np.array([len(distinct(hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])])
        again = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])[:len(hashes) + 1]
        letters = np.diff(np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.first])
        many = np.maximum(counts, 1)
        repeats = np.maximum(again[np.maximum(words.first[1:] - 1, 0)] - again[np.minimum(words.first[:-1], len(again) - 1)], 0)
        out.append(np.column_stack([follow, np.log1p(counts) / 5, kept / many, kept / np.sqrt(many) / 10,
                                    repeats / many, np.log1p(letters / many)]).astype(np.float32))
    return np.concatenate(out)


@dataclass
class QualityModel:
    """A linear score over standardised features; ``cut`` is where a document counts as good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    threshold: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale).clip(-6, 6) @ self.weights[:-1] + self.weights[-1]

    def score(self, x: np.ndarray) -> np.ndarray:
        shift = np.log(self.threshold / (1 - self.threshold))
        return 1 / (1 + np.exp(-np.clip(self.raw(x) - self.cut + shift, -50, 50)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, threshold: float = 0.7, steps: int = 600) -> QualityModel:
    """Minimise ``prior * R(good as 1) + max(0, R(unlabelled as 0) - prior * R(good as 0))``.

    ``prior`` is the share of good documents among the unlabelled. The cut lies
    where that share of the unlabelled sample scores higher: in the widest gap
    between scores within the share's sampling error. It is lower if it would cost
    more than 0.5% of the trusted documents, and is mapped to ``threshold``.
    """
    both = np.concatenate([good, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    p, u = (np.column_stack([((x - mean) / scale).clip(-6, 6), np.ones(len(x))]) for x in (good, unlabelled))
    w = np.zeros(p.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        gp, gu = 1 / (1 + np.exp(-p @ w)), 1 / (1 + np.exp(-u @ w))
        negative = np.log1p(np.exp(u @ w)).mean() - prior * np.log1p(np.exp(p @ w)).mean()
        down = (gu @ u) / len(u) - prior * (gp @ p) / len(p)
        up = prior * ((gp - 1) @ p) / len(p)
        g = up + down + 1e-3 * w if negative >= 0 else -down
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.03 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    model = QualityModel(mean, scale, w, 0.0, threshold)
    error = 2 * math.sqrt(prior * (1 - prior) / min(len(good), len(unlabelled)))
    low, high = (int(len(u) * min(max(1 - prior + e, 0), 1)) for e in (-error, error))
    near = np.sort(model.raw(unlabelled))[max(low - 1, 0):high + 1]
    gap = int(np.argmax(np.diff(near))) if len(near) > 1 else 0
    model.cut = float(min(near[gap:gap + 2].mean(), np.quantile(model.raw(good), 0.005)))
    return model


def share_of_good(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimated share of good documents among the unlabelled, from examples of good ones alone.

    Above any score lie at least that share of the trusted documents' part: the ratio of the two
    parts is smallest where only good documents score higher. That score is chosen by an upper
    confidence bound of the ratio. Each half of the rows is counted by scores fitted on the other.
    """
    if min(len(good), len(unlabelled)) < 2:
        return 0.5
    shares = []
    for half in (0, 1):
        model = fit(good[half::2], unlabelled[half::2], 0.5)
        g, u = np.sort(model.raw(good[1 - half::2])), np.sort(model.raw(unlabelled[1 - half::2]))
        above_g, above_u = np.arange(len(g), 0, -1) / len(g), 1 - np.searchsorted(u, g) / len(u)
        slack = math.sqrt(math.log(40) / 2) * (len(g) ** -0.5 + len(u) ** -0.5)
        best = int(np.argmin((above_u + slack) / above_g))
        shares.append(above_u[best] / above_g[best])
    return float(np.clip(np.mean(shares), 0.01, 0.99))


def _flat_model(threshold: float) -> QualityModel:
    """Without examples there is no ground to reject anything: every score is the threshold."""
    return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES + 1), 0.0, threshold)


def learn_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on up to ``sample_rows`` documents labelled good and as many unlabelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); only its good rows are
    used, and the share of good documents is estimated. Which rows are sampled depends on their ids alone, so fitting again gives the same model.
    """
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("doc_id is not null and quality is not null")
    by_id = F.xxhash64("doc_id")
    good = known.where("quality = 1").select("doc_id").orderBy(by_id, "doc_id").limit(sample_rows)
    some = docs.select("doc_id").dropna().orderBy(by_id, "doc_id").limit(sample_rows)
    ids = (good.withColumn("good", F.lit(1)).unionByName(some.withColumn("good", F.lit(0)))
           .groupBy("doc_id").agg(F.max("good").alias("good"), F.min("good").alias("only_good")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            x = features(t.column("text"))
            yield pa.RecordBatch.from_arrays([t.column("good"), t.column("only_good"), pa.array([r.tobytes() for r in x], pa.binary())],
                                             ["good", "only_good", "x"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").drop("doc_id")
            .mapInArrow(describe, "good int, only_good int, x binary").orderBy("x").limit(4 * sample_rows).collect())
    x = np.array([np.frombuffer(r.x, np.float32) for r in rows]).reshape(-1, N_FEATURES).astype(float)
    is_good, unlabelled = (np.array([v == k for v in col], bool) for col, k in (([r.good for r in rows], 1), ([r.only_good for r in rows], 0)))
    if not is_good.any() or not unlabelled.any():
        return _flat_model(threshold)
    return fit(x[is_good], x[unlabelled], share_of_good(x[is_good], x[unlabelled]), threshold)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for each row: near 1 for good texts, near 0 for bad ones."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            yield pa.RecordBatch.from_arrays([t.column("doc_id"), pa.array(model.score(features(t.column("text"))))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores at least the model's threshold, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            yield t.filter(pa.array(model.score(features(t.column("text"))) >= model.threshold))

    return docs.mapInArrow(keep, docs.schema)


def fold(parts: int) -> Column:
    """A fixed fold of each document, by its id."""
    return F.expr(f"crc32(cast(doc_id as string)) % {parts}")
