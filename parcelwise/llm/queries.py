"""The operators applied to whole tables, with the parameters used in production.

Each query reads its table from ``data_dir`` and sums up what its operator
returns (spans, ids, texts) in columns that are easy to compare.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import mixing, near_duplicates, neighbours, packing, quality, ranked_search, secret_scan, sharding, token_files, toxicity
from parcelwise.session import shared_dir
from parcelwise.sources.tables import read_table, staged

TOKENIZER = "word_bpe_49k.json"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    drawn = mixing.draw_mix(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, passes=2)
    return drawn.select("doc_id", "size", "source_size", "target", "taken", "source", "draws")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for evaluation."""
    docs, held_out = read_table(spark, data_dir, "documents"), quality.fold(5) == 0
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens. The tokenizer folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), path, length=2048, closing=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 40 shards, and where it would be with one shard more."""
    tree = sharding.even_tree(2, 4, 5)
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), tree, [*tree, [[1.0]]])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out for evaluation."""
    docs, held_out = read_table(spark, data_dir, "documents"), quality.fold(4) == 2
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels").where(~held_out), threshold=0.7)
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_copy_groups(read_table(spark, data_dir, "documents"), width=5, percent=80)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets: counts, a digest of the known forms, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s.kind != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined("spans").alias("spans"))


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids lie among all ids in token files, and their checksum, as read back from the files."""
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = staged(ranked_search.build_index(read_table(spark, data_dir, "documents")))
    return ranked_search.search(index, read_table(spark, data_dir, "benchmark"), k=50)
