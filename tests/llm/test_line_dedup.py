"""Removal of repeated passages against a plain version, on small made-up texts."""

import random
import re

import pytest

from epiframe.llm.line_dedup import drop_repeated_units

SCHEMA = "doc_id long, text string, start int, digest string"


def plain(texts, least):
    """Texts by id -> the code points that lie in a later copy of a run of sentences."""
    first, removed = {}, {}
    for doc, text in sorted(texts.items()):
        units = [(m.start(), m.end(), m[0].casefold().split()) for m in re.finditer(r"[^\n.!?]+[.!?]*", text or "")]
        units, gone = [u for u in units if u[2]], set()
        words = lambda i, j: sum(len(u[2]) for u in units[i:j + 1])
        pairs = [(i, j) for i in range(len(units)) for j in range(i, len(units)) if words(i, j) >= least]
        for i, j in pairs:  # the shortest of those with the same first or the same last unit
            if words(i, j - 1) < least or words(i + 1, j) < least:
                owner, end = first.setdefault(tuple(tuple(u[2]) for u in units[i:j + 1]), (doc, units[j][1]))
                if owner != doc or end <= units[i][0]:
                    gone.update(range(units[i][0], units[j][1]))
        removed[doc] = gone
    return removed


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(8)
    words = ["".join(pick.choices("abcdef", k=3)) for _ in range(60)]
    said = lambda: " ".join(pick.choices(words, k=pick.randint(1, 9))).capitalize() + pick.choice([".", "!", "", "..."])
    shared = [pick.choice([" ", "\n"]).join(said() for _ in range(6)) for _ in range(5)]
    found = {n: pick.choice([" ", "\n", "\n\n"]).join(pick.choice([said(), said(), pick.choice(shared)]) for _ in range(8))
             for n in range(60)}
    return found | {90: None, 91: "", 92: "\n\n", 93: "Same words here. " * 40, 94: "x " * 60_000, 95: found[3],
                    96: found[3].upper(), 97: "?!. .", 98: "Same words here.\n" * 3}


@pytest.mark.parametrize("least", [1, 12])
def test_joined_sentences_match_plain_version(spark, texts, least):
    docs = spark.createDataFrame([(i, t, 5, "clash") for i, t in texts.items()], SCHEMA).repartition(4)
    found = {r.doc_id: r for r in drop_repeated_units(docs, "sentence", least, joined=True).collect()}
    assert set(found) == set(texts)
    for doc, gone in plain(texts, least).items():
        spans = found[doc].removed or []
        assert {k for s in spans for k in range(s.start, s.end)} == gone
        breaks = {s.end for s in spans if (texts[doc] or "")[s.end:s.end + 1] == "\n"}
        kept = None if texts[doc] is None else "".join(c for k, c in enumerate(texts[doc]) if k not in gone | breaks)
        assert found[doc].text == kept


def test_chance_repeats_of_short_lines_stay(spark):
    passage = "This made-up passage runs over\nseveral short lines\nand comes back word for word\nin another text later on."
    docs = spark.createDataFrame([(1, f"Hello\n{passage}\nEnd"), (2, f"Hello\nNew\n{passage}\nBye"), (3, "Bye")],
                                 "doc_id long, text string")
    found = drop_repeated_units(docs, "sentence", 15, joined=True).collect()
    assert {r.doc_id: r.text for r in found} == {1: f"Hello\n{passage}\nEnd", 2: "Hello\nNew\nBye", 3: "Bye"}
    assert drop_repeated_units(docs.limit(0)).count() == 0
