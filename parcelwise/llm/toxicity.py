"""Toxic spans found by a linear-chain conditional random field, and document scores from them.

Documents are labelled as a whole. Words, and beginnings of words, that occur in
toxic documents far more often than chance allows label the tokens of a bounded
sample; the field learns from those how a token's own evidence and its
neighbours' states go together. Forward-backward gives each token's probability
of being toxic. Runs of likely tokens are the offending spans. A document's
score grows with the expected number of toxic tokens and falls with its length,
as a long clean text may hold a word that looks toxic by chance.

Only words count, not language, source or ids. Null, empty and blank texts have
no tokens and score near 0. Repeated rows get equal scores; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.words import Words, distinct, find_words, mix, shingle_sets, text_slices

SAMPLE_ROWS = 20_000
FIELD_ROWS = 500
LENGTHS = (4, 5, 6, 7, None)


def token_features(words: Words) -> np.ndarray:
    """For each token: hashes of its beginnings and of the whole word, one row for each kind."""
    return mix(words.beginnings(LENGTHS) + np.arange(1, len(LENGTHS) + 1, dtype=np.uint64)[:, None])


def _scan(own: np.ndarray, pass_on: np.ndarray, start: np.ndarray, first: np.ndarray, flip: bool) -> np.ndarray:
    """Forward (or, flipped, backward) messages for a stream of tokens, scaled freely at each token.

    The stream is cut into lanes that advance together, each for both states it
    may begin in; then the lanes' true beginnings are filled in, one after another.
    """
    n = len(own)
    steps = max(1, int(np.sqrt(n)))
    lanes = -(-n // steps)
    pad = lanes * steps - n
    own = np.concatenate([own, np.ones((pad, 2))]).reshape(lanes, steps, 2)
    start = np.concatenate([start, np.ones(pad, bool)]).reshape(lanes, steps)
    now = np.tile(np.eye(2), (lanes, 1, 1))
    held = np.empty((steps, lanes, 2, 2))
    for t in range(steps - 1, -1, -1) if flip else range(steps):
        if flip:
            held[t] = now
            weighed = now * own[:, t, None, :]
            now = np.where(start[:, t, None, None], (weighed @ first)[..., None], weighed @ pass_on.T)
        else:
            now = np.where(start[:, t, None, None], now.sum(2, keepdims=True) * first, now @ pass_on) * own[:, t, None, :]
        now /= now.sum((1, 2), keepdims=True)
        if not flip:
            held[t] = now
    begin = np.empty((lanes, 2))
    at = np.array([0.5, 0.5])
    for k in range(lanes - 1, -1, -1) if flip else range(lanes):
        begin[k] = at
        at = at @ now[k]
        at = at / at.sum()
    return np.einsum("lb,tlbs->lts", begin, held).reshape(-1, 2)[:n]


def marginals(own: np.ndarray, start: np.ndarray, pass_on: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's probability of state 1, with the forward and backward messages.

    ``own`` weighs both states by the token itself, ``start`` marks a text's
    first token, ``pass_on[s, t]`` weighs state t after s, ``first`` the first state.
    """
    forward, backward = _scan(own, pass_on, start, first, False), _scan(own, pass_on, start, first, True)
    both = forward * backward
    return both[:, 1] / both.sum(1), forward, backward


@dataclass
class ToxicityModel:
    """Weights of the lexicon's features, the field's transitions and the document score."""

    lexicon: np.ndarray
    weights: np.ndarray
    pass_on: np.ndarray
    first: np.ndarray
    slope: float
    length: float
    offset: float

    def __post_init__(self):
        self.known = np.zeros(1 << 20, bool)
        self.known[self.lexicon >> np.uint64(44)] = True

    def evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Tokens with features of the lexicon, and those features' places in it."""
        found = token_features(words)
        kind, token = np.nonzero(self.known[found >> np.uint64(44)])
        if not len(self.lexicon):
            return token[:0], token[:0]
        values = found[kind, token]
        at = np.minimum(np.searchsorted(self.lexicon, values), len(self.lexicon) - 1)
        hit = self.lexicon[at] == values
        return token[hit], at[hit]

    def own(self, n: int, token: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """How much each of ``n`` tokens by itself speaks for either state."""
        total = np.bincount(token, weights=self.weights[feature], minlength=n)
        return np.column_stack([np.ones(n), np.exp(np.clip(total, -30, 30))])

    def tokens(self, words: Words) -> np.ndarray:
        """Each token's probability of being toxic; 0 in texts that hold nothing of the lexicon."""
        out = np.zeros(len(words.starts))
        token, feature = self.evidence(words)
        if not len(token):
            return out
        counts = np.diff(words.first)
        suspect = np.bincount(np.searchsorted(words.first, token, "right") - 1, minlength=len(counts)) > 0
        inside = np.repeat(suspect, counts)
        place = np.cumsum(inside) - 1
        start = np.zeros(len(out), bool)
        start[words.first[:-1][suspect]] = True
        out[inside] = marginals(self.own(int(inside.sum()), place[token], feature), start[inside], self.pass_on, self.first)[0]
        return out

    def score(self, expected: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Document scores from their expected numbers of toxic tokens and their numbers of tokens."""
        return 1 / (1 + np.exp(-np.clip(_amounts(expected, n) @ [self.slope, self.length, self.offset], -50, 50)))


def _amounts(expected: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log(expected + 1e-4), np.log1p(n), np.ones(len(n))])


def _per_text(words: Words, values: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return np.maximum(np.diff(total[words.first]), 0)


def _without_copies(sample: DataFrame) -> DataFrame:
    """One document of those with the same smallest shingle, so that copies don't count as evidence of their own."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            least = [int(s[0]) if len(s) else 0 for _, _, data, offsets in text_slices(t.column("text"))
                     for s in shingle_sets(find_words(data, offsets), 5)]
            yield pa.RecordBatch.from_arrays([*t.columns, pa.array(np.array(least, np.uint64).view(np.int64))], [*t.schema.names, "least"])

    return sample.mapInArrow(mark, "text string, toxic int, least long").dropDuplicates(["toxic", "least"]).drop("least")


def _lexicon(sample: DataFrame, share: float, rows_read: int) -> tuple[np.ndarray, np.ndarray]:
    """Features that toxic documents hold beyond chance, with their log-odds, sorted.

    About a hundred features are new in each document, so the bar rises with the rows read. Each
    feature that passes occurs in several toxic documents of the sample, whose size bounds their number.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            toxic = np.array(t.column("toxic").to_pylist())
            for low, high, data, offsets in text_slices(t.column("text")):
                words = find_words(data, offsets)
                found = token_features(words)
                rows = [distinct(found[:, a:b].ravel()) for a, b in zip(words.first[:-1], words.first[1:])]
                values, at = np.unique(np.concatenate(rows), return_inverse=True)
                of = np.repeat(toxic[low:high], [len(r) for r in rows])
                bad = np.bincount(at, weights=of, minlength=len(values))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(bad.astype(np.int64)),
                     pa.array(np.bincount(at, minlength=len(values)).astype(np.int64))], ["feature", "bad", "n"])

    counts = sample.mapInArrow(count, "feature long, bad long, n long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    good = F.col("n") - F.col("bad")
    surprise = (F.col("bad") * F.log(F.col("bad") / F.col("n") / share)
                + F.when(good > 0, good * F.log(good / F.col("n") / (1 - share))).otherwise(0.0))
    odds = F.log((F.col("bad") + 0.5) / (good + 0.5)) - float(np.log(share / (1 - share)))
    chance = float(np.log(100 * rows_read) + 1)
    rows = (counts.where(F.col("bad") > 2 * share * F.col("n")).select("feature", surprise.alias("surprise"), odds.alias("odds"))
            .where(f"surprise > {chance} and odds > 2").collect())
    features = np.array([r.feature for r in rows], np.int64).view(np.uint64)
    order = np.argsort(features)
    return features[order], np.array([r.odds for r in rows])[order]


def _fit_field(texts: pa.Array, toxic: np.ndarray, lexicon: np.ndarray, odds: np.ndarray, steps: int = 25) -> ToxicityModel:
    """Maximise the likelihood of the token labels, then fit the document score."""
    model = ToxicityModel(lexicon, odds.copy(), np.array([[1.0, 0.01], [1.0, 0.1]]), np.array([1.0, 0.01]), 2.0, 0.0, 0.0)
    slices, expected, lengths = [], np.zeros(len(toxic)), np.zeros(len(toxic))
    for low, high, data, offsets in text_slices(texts):
        words = find_words(data, offsets)
        counts = np.diff(words.first)
        token, feature = model.evidence(words)
        start = np.zeros(len(words.starts), bool)
        start[words.first[:-1][counts > 0]] = True
        truth = np.zeros(len(start))
        truth[token] = 1
        truth *= np.repeat(toxic[low:high], counts)
        if len(truth):
            slices.append((token, feature, start, truth))
    log_pass, log_first = np.log(model.pass_on), np.log(model.first)
    size = [np.zeros_like(x) for x in (model.weights, log_pass, log_first)]
    for _ in range(steps):
        g = [-1e-2 * (model.weights - odds), np.zeros((2, 2)), np.zeros(2)]
        for token, feature, start, truth in slices:
            own = model.own(len(truth), token, feature)
            p, forward, backward = marginals(own, start, model.pass_on, model.first)
            np.add.at(g[0], feature, (truth - p)[token])
            pair = forward[:-1, :, None] * model.pass_on * (own * backward)[1:, None, :]
            pair /= pair.sum((1, 2), keepdims=True)
            inner = ~start[1:]
            seen = np.bincount((truth[:-1] * 2 + truth[1:]).astype(int)[inner], minlength=4).reshape(2, 2)
            g[1] += seen - pair[inner].sum(0)
            g[2] += [np.sum((p - truth)[start]), np.sum((truth - p)[start])]
        for x, d, s in zip((model.weights, log_pass, log_first), g, size):
            s += d * d
            x += 0.5 * d / (np.sqrt(s) + 1e-8)
        model.pass_on, model.first = np.exp(log_pass.clip(-12, 12)), np.exp(log_first.clip(-12, 12))
    for low, high, data, offsets in text_slices(texts):
        words = find_words(data, offsets)
        expected[low:high] = _per_text(words, model.tokens(words))
        lengths[low:high] = np.diff(words.first)
    # Toxic documents without any known feature can't show how much evidence makes a document toxic.
    telling = (toxic == 0) | (expected > 0)
    x, toxic = _amounts(expected, lengths)[telling], toxic[telling]
    w = np.array([0.5, 0.0, 0.5])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3), x.T @ (toxic - p) - 1e-2 * w)
    model.slope, model.length, model.offset = float(max(w[0], 1e-3)), float(min(w[1], 0.0)), float(w[2])
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, field_rows: int = FIELD_ROWS) -> ToxicityModel:
    """Fit on up to ``sample_rows`` labelled documents; the field itself on up to ``field_rows`` toxic and as many others.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The sample depends on ids alone.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    n, bad = known.agg(F.count("*"), F.sum("toxic")).first()
    none = np.zeros(0, np.uint64)
    if not bad or bad == n:
        return ToxicityModel(none, np.zeros(0), np.ones((2, 2)), np.array([1.0, 1e-6]), 1.0, 0.0, -1.0)
    words, odds = _lexicon(_without_copies(sample.select("text", F.col("toxic").cast("int").alias("toxic"))), bad / n, n)
    if not len(words):
        return ToxicityModel(none, np.zeros(0), np.ones((2, 2)), np.array([1.0, 1e-6]), 1.0, 0.0, -1.0)
    some = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(field_rows) for k in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(some[0].unionByName(some[1])), "doc_id").orderBy("doc_id").limit(4 * field_rows).toArrow()
    return _fit_field(rows["text"].combine_chunks(), np.array(rows["toxic"].to_pylist(), float), words, odds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, spans)`` for each row; spans are code point offsets ``(start, end)`` of toxic runs of words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            scores, spans = [], []
            for _, _, data, offsets in text_slices(t.column("text")):
                words = find_words(data, offsets)
                p = model.tokens(words)
                scores.append(model.score(_per_text(words, p), np.diff(words.first)))
                spans += _spans(words, p >= 0.5)
            yield pa.RecordBatch.from_arrays(
                [t.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores])),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, spans array<struct<start: long, end: long>>")


def _spans(words: Words, toxic: np.ndarray) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in words.offsets[1:]]
    hits = np.flatnonzero(toxic)
    if not len(hits):
        return out
    owner = np.searchsorted(words.first, hits, "right") - 1
    new = np.concatenate([[True], (hits[1:] != hits[:-1] + 1) | (owner[1:] != owner[:-1])])
    last = np.concatenate([new[1:], [True]])
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    for text, low, high in zip(owner[new].tolist(), words.starts[hits[new]], words.ends[hits[last]]):
        base = points[words.offsets[text]]
        out[text].append({"start": int(points[low] - base), "end": int(points[high] - base)})
    return out
