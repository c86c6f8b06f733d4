"""Exact duplicates against a plain grouping of small made-up texts, with colliding digests."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from epiframe.llm.exact_dedup import exact_duplicates

TEXTS = ["a b", "a  b", "a\n\tb", " a b", "a b ", None, "", " ", "\x0b\x0c", "a b", "a b", "x" * 200_000 + " y",
         "x" * 200_000 + "\ny", "é", "é", "A b", "ab"]
SCHEMA = "doc_id long, text string, digest string, keep_id long"


@pytest.mark.parametrize("digest", [F.md5, lambda text: F.length(text) % 2, lambda text: F.lit(0)])
def test_matches_plain_grouping(spark, digest):
    rows = [(100 - i, t, "clash", 7) for i, t in enumerate(TEXTS * 3)]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", t or "")].append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), digest).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


def test_odd_ids_and_empty_table(spark):
    rows = [(None, "a"), (2, "a"), (2, "a"), (None, "b"), (None, "c"), (None, "c"), (3, "d"), (3, "e")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 1, True), (0, 0, 2, True), (0, 0, 2, True), (0, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True),
        (3, 3, 1, True), (3, 3, 1, True)]
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
