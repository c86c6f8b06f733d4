"""From raw documents to packed training sequences, in five stored stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.mixing import mix_sources
from epiframe.llm.near_duplicates import near_duplicates
from epiframe.llm.packing import pack_documents
from epiframe.llm.quality import quality_rules
from epiframe.llm.queries import vocabulary
from epiframe.llm.secrets import redacted, scan_secrets
from epiframe.llm.shared import stored
from epiframe.session import work_path


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.join(quality_rules(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, and of rows that share a doc_id."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    # Merging deals the texts by doc_id, so that dropping repeated ids needs no further shuffle.
    return docs.hint("merge").join(first, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; the documents stay."""
    clean = redacted(docs, scan_secrets(docs, work_path(spark, "secret-ledger")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, to level the sources' weights."""
    return docs.join(mix_sources(docs, repetitions=2.0).select("doc_id"), "doc_id").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 4,096 tokens."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [("quality rules", keep_sound), ("near-duplicates", keep_distinct), ("secrets", redact_secrets),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``, each on what the one before has stored.

    Rows without a doc_id are left out: no stage could tell them apart.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
