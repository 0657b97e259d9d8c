"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are dealt at random into groups of a few MB of text, and each group is
packed by itself. A document longer than a sequence fills whole sequences first;
what remains of each document is placed by first-fit decreasing: longest piece
first, into the first open sequence with room. A tournament tree over the
sequences' free space finds that sequence in logarithmic time.

Each word's ids are looked up once per worker process, as the tokenizer never
joins text across white space. Null texts count as empty; every document ends
with the closing id, so an empty one is a piece of length 1. Repeated rows are
packed each by itself; other columns are ignored.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 16 << 20
_KNOWN_WORDS = 500_000
_ENCODERS: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Ids of whole texts, from the ids of their distinct words."""

    #: Words that the tokenizer only lower-cases and never splits.
    PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
    CLOSING_MARKS = ".,;:!?*%&$#|"
    AS_WRITTEN = r"<\||[\x{300}-\x{36f}]"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Byte-level models write each byte as a printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in printable]
        self.letters = {b: 256 + i for i, b in enumerate(other)}
        self.forget()

    @classmethod
    def at(cls, path: str) -> "WordEncoder":
        """This process' encoder for a tokenizer file."""
        if path not in _ENCODERS:
            _ENCODERS[path] = cls(path)
        return _ENCODERS[path]

    def forget(self) -> None:
        self.parts: dict[str, bytes] = {}
        self.words = pa.array([], pa.string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def part(self, text: str) -> bytes:
        found = self.parts.get(text)
        if found is None:
            if self.PLAIN.fullmatch(text):
                shown = text.lower().encode().decode("latin-1").translate(self.letters)
                ids = [t.id for t in self.model.tokenize(shown)]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            found = self.parts[text] = np.array(ids, np.uint32).tobytes()
        return found

    def word(self, word: str) -> bytes:
        """Ids of a word; marks that close it are always tokenised apart."""
        core = word.rstrip(self.CLOSING_MARKS)
        if len(core) < len(word) and core and core[-1].isalnum():
            return self.part(core) + self.part(word[len(core):])
        return self.part(word)

    def lowered(self, words: pa.Array) -> pa.Array:
        """Words in small letters, unless that could change their ids."""
        # Some marks only join small letters, and control tokens are only known by their exact spelling.
        return pc.if_else(pc.match_substring_regex(words, self.AS_WRITTEN), words, pc.ascii_lower(words))

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each word stands in ``ids`` and ``sizes``, after learning the new ones."""
        if len(self.parts) > _KNOWN_WORDS or len(self.words) > 2 * _KNOWN_WORDS:
            self.forget()
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(at)).unique()
        if len(new):
            found = [self.word(w) for w in new.to_pylist()]
            self.words = pa.concat_arrays([self.words, new])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
            self.sizes = np.concatenate([self.sizes, np.array([len(x) // 4 for x in found], np.int64)])
            at = pc.index_in(words, value_set=self.words)
        return at.to_numpy(zero_copy_only=False).astype(np.int64)

    def encode(self, texts: pa.Array, closing: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin (one more than there are texts)."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().dictionary_encode()
        places = self.places(self.lowered(coded.dictionary))
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
        word = np.insert(places[coded.indices.to_numpy(zero_copy_only=False)], ends, len(self.sizes))
        sizes = np.append(self.sizes, 1)
        begins = np.cumsum(sizes) - sizes
        times = sizes[word]
        upto = np.cumsum(times)
        ids = np.append(self.ids, np.uint32(closing))[np.repeat(begins[word] - upto + times, times) + np.arange(times.sum())]
        return ids, np.concatenate([[0], upto[ends + np.arange(len(ends))]]).astype(np.int64)


def first_fit(sizes: list[int], room: int) -> list[tuple[int, int]]:
    """``(bin, offset)`` for each size, in the given order: always the first bin with enough room left."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [room] * (2 * leaves)
    out = []
    for size in sizes:
        at = 1
        while at < leaves:
            at *= 2
            if free[at] < size:
                at += 1
        out.append((at - leaves, room - free[at]))
        free[at] -= size
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
    return out


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, closing: int = 1, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row for each piece of a document: where it comes from, where it goes, and its ids.

    ``tokenizer`` is a tokenizer file that every executor can read. Returns
    doc_id, start (ids of the document before the piece), length, doc_tokens,
    sequence_id, offset in the sequence, and ids as little-endian 32-bit numbers.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    groups = int(total // group_bytes) + 1
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, at = WordEncoder.at(tokenizer).encode(table["text"].combine_chunks(), closing)
        tokens = np.diff(at)
        doc, start = [], []
        for i, n in enumerate(tokens.tolist()):
            for s in range(0, n, length):
                doc.append(i)
                start.append(s)
        doc, start = np.array(doc, np.int64), np.array(start, np.int64)
        size = np.minimum(tokens[doc] - start, length)
        order = np.argsort(-size, kind="stable")
        doc, start, size = doc[order], start[order], size[order]
        whole = int((size == length).sum())
        placed = np.array([(k, 0) for k in range(whole)] + [(whole + b, o) for b, o in first_fit(size[whole:].tolist(), length)])
        low = at[doc] + start
        group = int(table["part"][0].as_py())
        return pa.table({
            "doc_id": table["doc_id"].combine_chunks().take(pa.array(doc)), "start": start, "length": size, "doc_tokens": tokens[doc],
            "sequence_id": placed[:, 0] * groups + group, "offset": placed[:, 1],
            "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(low.tolist(), (low + size).tolist())], pa.binary())})

    part = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(7)), F.lit(groups)).cast("int")
    return texts.withColumn("part", part).groupBy("part").applyInArrow(
        pack, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
