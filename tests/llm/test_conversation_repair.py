"""Repairs of small made-up conversations against a search through every sequence of edits."""

import hashlib
import heapq
import random

import pytest

from epiframe.llm.conversation_repair import repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, at long, codes string"
# What may follow: state -> {role initial: next state}; a conversation may end in "" and "a".
GRAMMAR = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest(rows):
    """The least (cost, edits, repaired rows) by uniform-cost search; ``rows`` are (role, text, fault)."""
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, k, state, kept = heapq.heappop(queue)
        if k == len(rows) and state in ("", "a"):
            return cost, audit, kept
        for role in ("user", "assistant"):
            if role[0] in GRAMMAR[state]:
                heapq.heappush(queue, (cost + 3, audit + "I", k, role[0], (*kept, (role, ""))))
        if k == len(rows):
            continue
        role, text, fault = rows[k]
        heapq.heappush(queue, (cost + 4, audit + "D", k + 1, state, kept))
        if fault in (None, "truncated"):
            more = 3 * bool(fault)
            if role[:1] in GRAMMAR[state]:
                heapq.heappush(queue, (cost + more, audit + "K", k + 1, role[0], (*kept, (role, text))))
            for new in ("user", "assistant"):
                if new[0] in GRAMMAR[state]:
                    heapq.heappush(queue, (cost + 3 + more, audit + "R", k + 1, new[0], (*kept, (new, text))))


def expected(rows):
    """``rows`` are (turn, role, text) in order."""
    seen, judged = set(), []
    for _, role, text in rows:
        words = text.strip("\t\n\v\f\r ")
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, audit, kept = cheapest(judged)
    turns = {t for t, *_ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    count = lambda f: sum(j[2] == f for j in judged)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, count("blank"), count("duplicate"),
            count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


@pytest.fixture(scope="module")
def talks():
    """Made-up turns, most of them faulty on purpose."""
    pick = random.Random(3)
    talks = {}
    for conv in range(150):
        turn, rows = None if conv % 7 == 0 else 0, []
        for _ in range(pick.choice([1, 2, 5, 9, 12])):
            role = pick.choice(["system", "user", "assistant", "user", "assistant", "tool", " "])
            rows.append((turn, role, pick.choice(["Yes.", "No", "", " \n", "é!", f"Made up {pick.random()}.", "Fine. "])))
            turn = pick.choice([0, 5]) if turn is None else turn + pick.choice([1, 1, 3])
        talks[conv] = rows
    return talks


@pytest.mark.parametrize("limits", [{}, {"chunk_rows": 2}])
def test_matches_exhaustive_search(spark, talks, limits):
    rows = [(c, *r, 9, "clash") for c, talk in talks.items() for r in talk]
    random.Random(1).shuffle(rows)
    found = summarise_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), **limits)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {c: expected(talk) for c, talk in talks.items()}
    assert len(found) == len(talks)


def test_long_conversation_is_repaired_in_chunks(spark):
    pick = random.Random(5)
    rows = [(1, t, pick.choice(["user", "assistant"]), f"Made-up turn {t % 900}" + pick.choice([".", ""])) for t in range(1500)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = repair_conversations(frame, chunk_rows=100)
    assert parts.count() >= 15
    cut, whole = (summarise_repairs(d).collect() for d in (parts, repair_conversations(frame)))
    assert cut == whole


def test_repeated_rows_nulls_and_empty_table(spark):
    rows = [(1, 0, "user", "Same made-up words.")] * 500 + [(2, None, None, None), (3, 1, "assistant", "x" * 300_000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r.conv_id: r for r in summarise_repairs(repair_conversations(frame, chunk_rows=100)).collect()}
    assert (found[1].duplicate, found[1].cost, sorted(found[1].audit)) == (499, 4 * 499 + 3, ["D"] * 499 + ["I", "K"])
    assert (found[2].blank, found[2].audit) == (1, "D")
    assert (found[3].truncated, found[3].audit) == (1, "D")
    assert summarise_repairs(repair_conversations(frame.limit(0))).count() == 0
