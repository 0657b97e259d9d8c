"""Document fingerprints that add up, in DataFrame operations only.

Each paragraph (a line, or a sentence within it) is hashed to a wide vector of 64
lanes. A document's fingerprint is the sum of its paragraphs' vectors, lane by
lane, modulo powers of two. The order of paragraphs does not matter, equal texts
have equal fingerprints, and adding or removing a paragraph adds or subtracts
its vector without reading the rest.

Lanes hold one bit of the hash for each paragraph. Around their mean of half the
paragraphs they are a random projection of the document's paragraphs, so the
cosine of two fingerprints estimates the share of paragraphs in common.

Null and empty texts have no paragraphs and a fingerprint of zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARAGRAPH_END = r"\n+|(?<=[.!?]) +"
_PAIR = (1 << 32) | 1


def with_lanes(rows: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """``(*key, lanes)`` for each distinct key: the number of paragraphs, then 32 sums of two lanes each."""
    pieces = rows.select(*key, F.explode_outer(F.split(text, PARAGRAPH_END)).alias("_piece"))
    pieces = pieces.select(*key, F.when(F.char_length("_piece") > 0, F.xxhash64("_piece")).alias("_hash"))
    bits = [F.coalesce(F.sum(F.shiftrightunsigned("_hash", k).bitwiseAND(F.lit(_PAIR))), F.lit(0)).alias(f"_{k}") for k in range(32)]
    return (pieces.groupBy(*key).agg(F.count("_hash").alias("_n"), *bits)
            .select(*key, F.array("_n", *[f"_{k}" for k in range(32)]).alias("lanes")))


def fingerprint(lanes: str) -> Column:
    """The fingerprint as text: each number modulo 2**16 (of a pair of lanes: each of the two) in hexadecimal."""
    low = F.transform(F.col(lanes), lambda x: F.concat(
        F.lpad(F.hex(F.shiftright(x, 32).bitwiseAND(F.lit(65535))), 4, "0"), F.lpad(F.hex(x.bitwiseAND(F.lit(65535))), 4, "0")))
    return F.lower(F.array_join(low, ""))


def likeness(one: str, other: str) -> Column:
    """Estimated share of paragraphs in common, from 0 to 1; exactly 1 for equal fingerprints."""
    def centred(lanes: str) -> Column:
        n = F.col(lanes)[0]
        half = lambda x, by: (2 * F.shiftright(x, by).bitwiseAND(F.lit((1 << 32) - 1)) - n).cast("double")
        tail = F.slice(F.col(lanes), 2, 32)
        return F.concat(F.transform(tail, lambda x: half(x, 0)), F.transform(tail, lambda x: half(x, 32)))

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    a, b = centred(one), centred(other)
    size = F.sqrt(dot(a, a) * dot(b, b))
    return (F.when(F.col(one) == F.col(other), 1.0).when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(a, b) / size)))
            .otherwise(0.0))
