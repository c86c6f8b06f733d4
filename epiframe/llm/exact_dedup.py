"""Groups of documents with equal texts, found by content digest and confirmed on the texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.shared import stored

BLANKS = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs`` (doc_id, text, ...).

    Texts are equal when they agree once every run of white space is one space; a
    null text is empty.  Of equal texts the row with the smallest doc_id is kept
    (every one of them, should several rows share that id; a null id counts as largest).

    ``digest`` (128 bits by default) deals the texts to groups, and the aggregate tells
    apart texts of one digest byte for byte.  Copies are reduced before the shuffle, so that a
    text with a large share of the rows is no burden.  Rows find their group again by both
    digests, without their texts.
    """
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " ")
    texts = docs.select("doc_id", normal.alias("normal"))
    keys = [digest(F.col("normal")).alias("digest"), F.sha2("normal", 256).alias("text_sha256")]
    copies = (texts.select("doc_id", "normal", keys[0])
              .groupBy("digest", "normal").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").select("digest", keys[1], "keep_id", "group_size"))
    # Stored, the groups meet the rows in a join of its own, whose hot keys adaptive execution can split.
    found = (texts.select("doc_id", *keys).join(stored(copies, "equal-texts"), ["digest", "text_sha256"], "left")
             .withColumns({"group_size": F.coalesce("group_size", F.lit(1).cast("long")),
                           "keep_id": F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))}))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")
