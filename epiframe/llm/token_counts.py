"""Token counts of whole texts, kept in a cache table by content and tokenizer digests."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.token_cache import piece_cache

CACHE = "content string, tokenizer string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file, so that a changed vocabulary never meets old counts."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts, or none where the table does not exist yet."""
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def _count(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = piece_cache(path).encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64())],
                                             names=["content", "n_tokens"])
    return run


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str,
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (doc_id, text, ...).

    Only distinct contents that ``cache_path`` does not hold for this tokenizer version
    are encoded; their counts are appended to it.  A repeated append after a failed run is
    harmless, as equal keys hold equal counts.  ``normalise`` may fold texts whose counts are known to be
    equal; by default each exact text is its own content.  A null text is empty.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    contents = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), normalise(text).alias("text"))
    contents = contents.withColumn("content", F.sha2("text", 256))
    known = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    # Copies are reduced where they are read, before any text is shuffled.
    misses = (contents.groupBy("content").agg(F.first("text").alias("text"))
              .join(known, "content", "left_anti"))
    (misses.mapInArrow(_count(tokenizer_path), "content string, n_tokens long")
     .select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path))
    counts = (read_cache(spark, cache_path).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
              # Dealt anew before the join, so that the rows of one common content need not stay in one task.
              .hint("rebalance"))
    return contents.select("doc_id", "n_bytes", "content").join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
