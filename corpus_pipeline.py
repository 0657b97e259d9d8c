"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before kept. ``run`` writes every stage's
result to the cluster's shared folder and reads it back, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import mixing, near_duplicates, packing, quality, secret_scan
from parcelwise.llm.queries import TOKENIZER
from parcelwise.sources.tables import read_table, staged


def drop_bad_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.learn_quality(docs, read_table(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id. Blank texts are copies of nothing and stay."""
    # Ids may be missing or repeated; with its text's hash, an id tells rows apart that are not exact copies.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    groups = staged(near_duplicates.near_copy_groups(docs.select(row.alias("doc_id"), "text")).where("n_shingles > 0"))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row")).distinct()
    repeated = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_row")).count().where("count > 1").select("_row")
    docs_by_row = docs.withColumn("_row", row)
    once = docs_by_row.join(copies.unionByName(repeated), "_row", "left_anti")
    again = docs_by_row.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return once.unionByName(again).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by a mask; no document is lost."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that the sources meet their target weights; a document may come twice."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5, passes=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality", drop_bad_text),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
