"""Token ids of whole texts in compressed files from which single documents can be read.

Documents lie in order of their ids, each compressed by itself. Short texts
compress badly alone, so all share one zstandard dictionary, trained on a sample
of ids as they are stored. A table of tokens is a folder with three Parquet tables:

``dictionary``
    The dictionary and its hash. Every block names the hash it was written with.
``blocks``
    About a megabyte of consecutive documents each: their compressed ids end to
    end, and an index of their ids, lengths and offsets. Parquet's statistics on a
    block's first and last id lead to the blocks of a document.
``parts``
    How many ids come before each file's first document.

Ids take two bytes where the vocabulary allows, else four. Null texts count as
empty; every document ends with the closing id. Rows without an id come first,
and rows with equal ids follow each other. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.llm.packing import WordEncoder
from parcelwise.llm.words import text_slices
from parcelwise.sources.tables import staged

BLOCK_BYTES = 1 << 20
_LEVEL = 3


def _stored_ids(texts: pa.Array, tokenizer: str, closing: int) -> Iterator[tuple[int, list[bytes], int]]:
    """Slices of a column: first row, each text's ids as stored, and the bytes of an id."""
    encoder = WordEncoder.at(tokenizer)
    kind = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size() - 1, closing) < 1 << 16 else "<u4")
    for low, high, _, _ in text_slices(texts):
        ids, at = encoder.encode(texts.slice(low, high - low), closing)
        data, at = ids.astype(kind).tobytes(), (at * kind.itemsize).tolist()
        yield low, [data[a:b] for a, b in zip(at, at[1:])], kind.itemsize


def train_dictionary(docs: DataFrame, tokenizer: str, closing: int, size: int = 64 << 10,
                     sample: int = 2000, longest: int = 16 << 10) -> bytes:
    """A dictionary of up to ``size`` bytes from at most ``sample`` texts of up to ``longest`` bytes, chosen by hash.

    It only decides how small the files get. Empty if there are no such texts.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [x for b in batches for _, some, _ in _stored_ids(b.column("text"), tokenizer, closing) for x in some]
        try:
            data = zstandard.train_dictionary(size, ids).as_bytes()
        except (zstandard.ZstdError, ValueError):
            data = b"".join(ids)[-size:]  # Too few texts to train on serve as they are.
        yield pa.RecordBatch.from_arrays([pa.array([data])], ["data"])

    short = docs.select("text").where(F.octet_length("text").between(1, longest))
    # Of a large table only about twice the sample is sorted.
    every = max(1, short.count() // (2 * sample))
    drawn = short.withColumn("place", F.xxhash64(F.monotonically_increasing_id())).where(F.col("place") % every == 0)
    chosen = drawn.orderBy("place").limit(sample).select("text")
    found = chosen.coalesce(1).mapInArrow(train, "data binary").first()
    return bytes(found.data) if found else b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def _compressed(docs: DataFrame, tokenizer: str, closing: int, dictionary: bytes) -> DataFrame:
    """``(doc_id, row, n_tokens, width, frame)``: every document compressed by itself."""
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = _dictionary(dictionary)
        if shared:
            shared.precompute_compress(level=_LEVEL)
        packer = zstandard.ZstdCompressor(level=_LEVEL, dict_data=shared)
        for batch in batches:
            for low, ids, width in _stored_ids(batch.column("text"), tokenizer, closing):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(low, len(ids)) for c in ("doc_id", "row")),
                     pa.array([len(x) // width for x in ids], pa.int64()), pa.array([width] * len(ids), pa.int32()),
                     pa.array(map(packer.compress, ids), pa.binary())], ["doc_id", "row", "n_tokens", "width", "frame"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return rows.mapInArrow(compress, f"doc_id {kind}, row long, n_tokens long, width int, frame binary")


def _blocks(ordered: DataFrame, dictionary: str) -> DataFrame:
    """Consecutive documents of a file put together, with an index; ``start`` counts from the file's first document."""
    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            upto = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("frame")).to_numpy(), dtype=np.int64)])
            low = 0
            while low < batch.num_rows:
                high = min(max(low + 1, int(np.searchsorted(upto, upto[low] + BLOCK_BYTES, "right")) - 1), batch.num_rows)
                some = batch.slice(low, high - low)
                ids, tokens = some.column("doc_id"), some.column("n_tokens")
                bounds = pc.min_max(ids)
                yield pa.RecordBatch.from_arrays(
                    [some.column("part")[:1], pa.array([start]), pa.array([bounds["min"]], ids.type), pa.array([bounds["max"]], ids.type),
                     pa.array([dictionary]), some.column("width")[:1], pa.ListArray.from_arrays([0, len(ids)], ids),
                     pa.ListArray.from_arrays([0, len(ids)], tokens), pa.array([upto[low:high + 1] - upto[low]], pa.list_(pa.int64())),
                     pa.array([b"".join(some.column("frame").to_pylist())])],
                    ["part", "start", "first_doc", "last_doc", "dictionary", "width", "doc_ids", "n_tokens", "offsets", "frames"])
                start += pc.sum(tokens).as_py()
                low = high

    kind = ordered.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(put_together, f"""part int, start long, first_doc {kind}, last_doc {kind}, dictionary string, width int,
        doc_ids array<{kind}>, n_tokens array<long>, offsets array<long>, frames binary""")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, closing: int = 2) -> None:
    """Write the ids of all texts to a new folder ``path``.

    ``tokenizer`` is a tokenizer file that every executor can read.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer, closing)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "hash string, data binary").write.parquet(f"{path}/dictionary")
    # Only compressed ids are sorted; with the row's number, one frequent id spreads over several files.
    ordered = (staged(_compressed(docs, tokenizer, closing, dictionary))
               .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row"))
    _blocks(ordered.withColumn("part", F.spark_partition_id()), name).write.parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, b) -> a + b)")).alias("n"))
    before = F.sum("n").over(Window.partitionBy(F.lit(1)).orderBy("part")) - F.col("n")
    sizes.select("part", before.alias("before")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str, doc_ids: Sequence | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of all documents, or of those named.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    32-bit numbers. Only blocks that can hold a named document are read, and of
    these only the named documents are decompressed.
    """
    saved = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.parquet(f"{path}/blocks")
    if doc_ids is not None:
        near = F.lit(False)
        for doc_id in doc_ids:
            near |= (F.col("first_doc") <= F.lit(doc_id)) & (F.col("last_doc") >= F.lit(doc_id))
        blocks = blocks.where(near)
    name, data, wanted = saved.hash, bytes(saved.data), None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(data))
        for batch in batches:
            for i in range(batch.num_rows):
                block = {c: batch.column(c)[i] for c in batch.schema.names}
                if block["dictionary"].as_py() != name:
                    raise ValueError(f"a block of {path} was written with another dictionary")
                docs, tokens = block["doc_ids"].values, np.array(block["n_tokens"].as_py(), np.int64)
                starts = block["start"].as_py() + np.cumsum(tokens) - tokens
                frames, at = memoryview(block["frames"].as_buffer()), block["offsets"].as_py()
                rows = range(len(docs)) if wanted is None else [r for r, d in enumerate(docs.to_pylist()) if d in wanted]
                kind = f"<u{block['width'].as_py()}"
                ids = [np.frombuffer(unpacker.decompress(frames[at[r]:at[r + 1]]), kind).astype("<u4").tobytes() for r in rows]
                rows = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays([docs.take(rows), pa.array(starts).take(rows), pa.array(tokens).take(rows), pa.array(ids, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    kind = blocks.schema["first_doc"].dataType.simpleString()
    placed = blocks.join(spark.read.parquet(f"{path}/parts"), "part").withColumn("start", F.col("start") + F.col("before"))
    return (placed.select("start", "dictionary", "width", "doc_ids", "n_tokens", "offsets", "frames")
            .mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids binary"))
