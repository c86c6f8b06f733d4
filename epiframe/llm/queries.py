"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm import (exact_dedup, line_dedup, mixing, near_duplicates, packing, permutation_index, quality,
                          repeats, secrets, token_counts, training_order)
from epiframe.session import work_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict per document."""
    return quality.quality_rules(documents(spark, data_dir))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return permutation_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing 100-byte strings that occur earlier leaves of each document."""
    return repeats.remove_repeats(documents(spark, data_dir)).drop("spans")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document under links of similarity 0.8 on four-word shingles."""
    classes = near_duplicates.near_duplicates(documents(spark, data_dir), width=4)
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.pack_documents(documents(spark, data_dir), vocabulary("word_bpe_49k.json"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count per document, and whether it exceeds 1,024."""
    counts = token_counts.token_counts(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"),
                                       work_path(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards in training order and return the index of sequences."""
    return training_order.write_training_order(documents(spark, data_dir), vocabulary("word_bpe_49k.json"),
                                               work_path(spark, "shards"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more, by whole sentences, that an earlier document holds."""
    return line_dedup.drop_repeated_units(documents(spark, data_dir), "sentence", least_words=20, joined=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of every document when no source is read more than four times."""
    return mixing.mix_sources(documents(spark, data_dir))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the three basic kinds, their digest, and all spans."""
    found = secrets.scan_secrets(documents(spark, data_dir), work_path(spark, "secret-ledger"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(_listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stands for its text, equal but for white space."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))
