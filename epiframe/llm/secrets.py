"""Secret scans through a ledger of contents: each distinct text meets each rule version once."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
LEDGER = "blob string, rules string, spans array<struct<kind:string,start:int,end:int>>"
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Kind, pattern, and the group and length that a match needs; in the order in which spans of one start are listed.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*-----END [A-Z ]*PRIVATE KEY-----"), 0, 0),
    ("signed_token", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"), 0, 0),
)
RULES_VERSION = hashlib.sha256(repr([(k, p.pattern, p.flags, g, n) for k, p, g, n in RULES]).encode()).hexdigest()


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, by start and then by rule."""
    folded = text.lower()
    spans = []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        if kind == "assign" and not any(word in folded for word in KEYWORDS):
            continue
        spans += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPAN)], names=["blob", "spans"])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Findings of the current rules by content, or none where the ledger does not exist yet."""
    try:
        ledger = spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = spark.createDataFrame([], LEDGER)
    return ledger.where(F.col("rules") == RULES_VERSION)


def scan_secrets(docs: DataFrame, ledger_path: str) -> DataFrame:
    """(doc_id, spans) of every row of ``docs`` (doc_id, text, ...): secrets by code point.

    Only contents that the ledger does not hold under the current rules are scanned, and
    appended to it.  A null text is empty.  Appending the same contents twice is harmless.
    """
    text = F.coalesce("text", F.lit(""))
    paths = docs.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))
    # Copies are reduced where they are read, before any text is shuffled.
    unseen = (paths.groupBy("blob").agg(F.first("text").alias("text"))
              .join(read_ledger(docs.sparkSession, ledger_path), "blob", "left_anti"))
    (unseen.mapInArrow(_scan, "blob string, spans array<struct<kind:string,start:int,end:int>>")
     .select("blob", F.lit(RULES_VERSION).alias("rules"), "spans").write.mode("append").parquet(ledger_path))
    found = read_ledger(docs.sparkSession, ledger_path).where("size(spans) > 0").dropDuplicates(["blob"])
    return (paths.select("doc_id", "blob").join(found.select("blob", "spans"), "blob", "left")
            .select("doc_id", F.coalesce("spans", F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)"))
                    .alias("spans")))


def redacted(docs: DataFrame, found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret of ``found`` (doc_id, spans) replaced by ``mask``; overlapping ones share it."""
    # Going through the spans by start, keep the text before each and skip what an earlier one covered.
    parts = F.aggregate(
        "_secrets", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.when(s["start"] >= done["at"], F.concat(
                done["text"], F.expr("text").substr(done["at"] + 1, s["start"] - done["at"]), F.lit(mask)))
            .otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["text"], F.expr("text").substr(done["at"] + 1, F.length("text"))))
    secrets = found.where("size(spans) > 0").dropDuplicates(["doc_id"]).select("doc_id", F.col("spans").alias("_secrets"))
    return (docs.join(secrets, "doc_id", "left")
            .withColumn("text", F.when(F.col("_secrets").isNotNull(), parts).otherwise(F.col("text"))).select(*docs.columns))
