"""Secrets in whole texts: known forms, and strings too random to be words.

Three known forms are always reported: assignments to names like ``password``,
access key ids, and long hexadecimal strings. Every other long unbroken string
goes through a battery of randomness tests over the alphabet its encoding seems
to use: chi-squared uniformity of its characters, runs above and below the
middle of the alphabet, and correlation of neighbours. Ordinary text of the same
length would be uneven by an amount that grows with the length; how unlikely it
is to look this even gives each string a p-value. The cut-off controls the false
discovery rate over the strings of the whole corpus.

Offsets count code points, ends are exclusive. Null and empty texts hold no
secrets. Repeated rows are scanned like any others.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.words import text_slices

KINDS = ("assign", "access", "hex", "random")
SHORTEST = 20
MASK = "[secret]"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: ``=`` only pads the end of a string; elsewhere it parts a name from its value.
LONG = re.compile(rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}(?:=+(?![A-Za-z0-9+/_=-]))?")

_NAMES = ("passw", "secret", "token", "key")
_IN_LONG = np.zeros(256, bool)
_IN_LONG[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")] = True

#: Encodings by the characters they use, narrowest first, and how uneven ordinary text is over each:
#: the excess of the sum of squared shares over a uniform alphabet's, times its size.
ENCODINGS = (
    ("0123456789", 0.3),
    ("0123456789abcdef", 0.8),
    ("0123456789ABCDEF", 0.8),
    ("abcdefghijklmnopqrstuvwxyz", 0.7),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.1),
    ("0123456789abcdefghijklmnopqrstuvwxyz", 1.3),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1.3),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 3.1),
)
_SETS = [(frozenset(a), {c: i for i, c in enumerate(a)}, uneven) for a, uneven in ENCODINGS]


def randomness(text: str) -> tuple[float, float]:
    """``(p_text, p_random)``: how likely ordinary text is this even, and a random string this uneven."""
    text = text.rstrip("=")
    used = set(text)
    places, uneven = next(((p, u) for s, p, u in _SETS if used <= s), (None, 0.0))
    n = len(text)
    if places is None or n < SHORTEST:
        return 1.0, 0.0
    size = len(places)
    values = np.array([places[c] for c in text])
    counts = np.bincount(values, minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    shift = n * uneven
    p_text = _below((chi - (size - 1 + shift)) / math.sqrt(2 * (size - 1 + 2 * shift)))
    spread = (chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n)
    high = values >= size / 2
    above = int(high.sum())
    expected = 2 * above * (n - above) / n + 1
    runs = (1 + int((high[1:] != high[:-1]).sum()) - expected) / math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 0.25))
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9)) * math.sqrt(n)
    p_random = min(1.0, 3 * min(1 - _below(spread), *(2 * _below(-abs(z)) for z in (runs, serial))))
    return p_text, p_random


def _below(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def _texts(column: pa.Array) -> Iterator[tuple[str, bool]]:
    """Each text, and whether it holds an unbroken string long enough to be tested."""
    for low, high, data, offsets in text_slices(column):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IN_LONG[data]
        before, after = inside[:-1], inside[1:]
        # Texts lie side by side: a string ends where its text does.
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        starts = np.flatnonzero(after & (~before | cut))
        ends = np.flatnonzero(before & (~after | cut))
        marked = np.zeros(high - low, bool)
        marked[np.searchsorted(offsets, starts[ends - starts >= SHORTEST], "right") - 1] = True
        yield from zip(column.slice(low, high - low).to_pylist(), marked.tolist())


def _known(text: str, long: bool) -> list[tuple[int, int, int]]:
    """Spans of the known forms: start, kind, end."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if long:
        for run in LONG.finditer(text):
            found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, *run.span()) if m.end() - m.start() >= 32]
    return sorted(found)


def _candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, float]]:
    """Long strings outside the known spans that pass as random, with their p-values as text."""
    for m in LONG.finditer(text):
        if not any(a < m.end() and m.start() < b for a, _, b in known):
            p_text, p_random = randomness(m[0])
            yield m.start(), m.end(), p_text if p_random > 0.001 else 1.0


def _bin(p: float) -> int:
    return min(300, int(-10 * math.log10(max(p, 1e-30))))


def random_cutoff(docs: DataFrame, rate: float = 0.01) -> int:
    """Smallest strength (tenths of a decimal order of p) whose discoveries hold at most ``rate`` false ones.

    Strings of the whole corpus are counted by strength, in 301 counts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(301, np.int64)
        for t in batches:
            for text, long in _texts(t.column("text")):
                if text and long:
                    for _, _, p in _candidates(text, _known(text, True)):
                        counts[_bin(p)] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(301), pa.int32()), pa.array(counts)], ["strength", "n"])

    rows = docs.select("text").mapInArrow(count, "strength int, n long").groupBy("strength").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(301, np.int64)
    for row in rows:
        counts[row.strength] = row.n
    found, total = np.cumsum(counts[::-1])[::-1], counts.sum()
    passing = np.flatnonzero(10.0 ** (-np.arange(301) / 10) * total <= rate * found)
    return int(passing[0]) if len(passing) and total else 301


def _spans(text: str | None, long: bool, cutoff: int) -> list[tuple[int, int, int]]:
    if not text:
        return []
    known = _known(text, long)
    if long:
        return sorted(known + [(a, 3, b) for a, b, p in _candidates(text, known) if _bin(p) >= cutoff])
    return known


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """``(doc_id, spans)`` for each row; spans have ``kind``, ``start`` and ``end``, ordered by start, then kind."""
    cutoff = random_cutoff(docs, rate)
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in _spans(text, long, cutoff)]
                     for text, long in _texts(t.column("text"))]
            yield pa.RecordBatch.from_arrays([t.column("doc_id"), pa.array(found, span)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")


def mask_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask; other columns and rows stay."""
    cutoff = random_cutoff(docs, rate)
    at = docs.columns.index("text")

    def clean(text: str | None, long: bool) -> str | None:
        out, end = [], 0
        for a, _, b in (spans := _spans(text, long, cutoff)):
            if b > end:
                if a >= end:
                    out += [text[end:a], MASK]
                end = b
        return "".join([*out, text[end:]]) if spans else text

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            cleaned = pa.array([clean(text, long) for text, long in _texts(t.column("text"))], t.column("text").type)
            yield t.set_column(at, t.schema.field(at), cleaned)

    return docs.mapInArrow(scan, docs.schema)
