"""Removal of lines or paragraphs that a corpus holds already."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.shared import stored

UNITS = {"line": re.compile(r"[^\n]+"), "paragraph": re.compile(r"[^\n]+(?:\n(?!\s*\n)[^\n]+)*"),
         "sentence": re.compile(r"[^\n.!?]+[.!?]*")}
UNIT = "doc_id long, start int, end int, digest binary, again boolean"


def _digest(text: bytes) -> bytes:
    return hashlib.blake2b(text, digest_size=16).digest()


def _runs(words: list[int], least: int) -> list[tuple[int, int]]:
    """First and last of every shortest run of units that holds ``least`` words, from its first or from its last on.

    Both are needed: of a passage that returns, some run begins with its first unit and another ends with its last.
    """
    total, runs, first = [0, *accumulate(words)], set(), 0
    for last in range(len(words)):
        # ``first`` is the first unit from which no run ends before ``last``.
        while first <= last and total[last + 1] - total[first] >= least:
            runs.add((first, last))
            first += 1
        if first:  # the latest unit from which a run reaches this one
            runs.add((first - 1, last))
    return sorted(runs)


def _units(unit: str, least_words: int, joined: bool):
    def found(text: str) -> Iterator[tuple[int, int, bytes]]:
        """Start, end and digest of every unit, or of every run of units, that has enough words."""
        units = []
        for match in UNITS[unit].finditer(text):
            words = match[0].casefold().split()
            if joined and words or len(words) >= max(least_words, 1):
                units.append((*match.span(), _digest(" ".join(words).encode()), len(words)))
        if not joined:
            yield from (u[:3] for u in units)
            return
        for first, last in _runs([u[3] for u in units], least_words):
            yield units[first][0], units[last][1], _digest(b"".join(u[2] for u in units[first:last + 1]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ends: dict[bytes, int] = {}
                for start, end, digest in found(text or ""):
                    # A run that overlaps its own first occurrence is a part of it.
                    rows.append((doc_id, start, end, digest, ends.setdefault(digest, end) <= start))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()))],
                names=["doc_id", "start", "end", "digest", "again"])
    return run


def _merged(spans: list[dict]) -> list[dict]:
    """Sorted spans, those that overlap or touch made one."""
    whole: list[dict] = []
    for span in spans:
        if whole and span["start"] <= whole[-1]["end"]:
            whole[-1]["end"] = max(whole[-1]["end"], span["end"])
        else:
            whole.append(dict(span))
    return whole


def _without_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], [spans and _merged(spans) for spans in batch.column(2).to_pylist()]
        for text, spans in zip(batch.column(1).to_pylist(), removed):
            at, parts = 0, []
            for span in spans or ():
                parts.append((text or "")[at:span["start"]])
                at = span["end"] + (text[span["end"]:span["end"] + 1] == "\n")  # with its line break
            kept.append(text if not spans else "".join(parts) + text[at:])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(removed, batch.column(2).type)],
                                         names=["doc_id", "text", "removed"])


def drop_repeated_units(docs: DataFrame, unit: str = "line", least_words: int = 8, joined: bool = False) -> DataFrame:
    """(doc_id, text, removed) of every document of ``docs`` (doc_id, text, ...).

    Of all lines (or paragraphs, which end at a blank line, or sentences, which also end with their line) that are
    equal but for case and white space, the one in the document of smallest doc_id stays, and there the first.
    Units of fewer than ``least_words`` words always stay.  With ``joined``, each unit is instead compared together
    with those behind it, up to ``least_words`` words: a short line that returns by chance stays, one within
    a longer passage that returns goes.

    ``removed`` lists [start, end) of what went in the original text, in code points.  A null text stays null.
    ``doc_id`` must be unique.
    """
    texts = docs.select("doc_id", "text")
    units = stored(texts.mapInArrow(_units(unit, least_words, joined), UNIT), "text-units")
    first = (units.groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("copies"))
             .where("copies > 1").select("digest", "keeper"))
    # Stored, the keepers meet the units in a join of its own, whose hot keys adaptive execution can split.
    removed = (units.join(stored(first, "first-units"), "digest").where("again or doc_id <> keeper").groupBy("doc_id")
               .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")))
    return (texts.join(removed, "doc_id", "left").select("doc_id", "text", "removed")
            .mapInArrow(_without_spans, "doc_id long, text string, removed array<struct<start:int,end:int>>"))
