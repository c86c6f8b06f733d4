"""Cheapest repair of chat transcripts, however long, by a parallel shortest-path search.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn; an empty one is sound too.  Rows can be kept, given the other role or deleted, and
empty turns can be inserted.  The cheapest edits are a shortest path through four states, whose
costs are found from a conversation's end to its start.  Long conversations are cut into chunks that
are searched at the same time: each starts from guessed costs, and is searched again only while the
costs that the chunk behind it found differ from the guess by more than a constant, and only up to
the row where both searches agree but for a constant.  The costs then lead the way forward.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.shared import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
AFTER_ROLE = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("a", 2): 3, ("u", 3): 2}
NEXT = (2, 2, 3, 2)  # after the turn that a state asks for, which is the user's but after a user turn
END = (0, 2 * INSERT, INSERT, 0)  # a conversation may end in states 0 and 3; else turns are inserted
GUESS = (0, 0, 0, 0)

WORD = re.compile(r"[^\x20\x09-\x0D]")
PAIRS = ("su", "ua", "au")
MESSAGES = "array<struct<role: string, text: string>>"
CHUNK = ("conv_id long, at long, whole boolean, first_turn long, last_turn long, turns long, first_role string, "
         f"last_role string, illegal long, codes string, digests array<binary>, messages {MESSAGES}")
VECTORS = "conv_id long, at long, codes string, last boolean, after array<int>, before array<int>, changed boolean"
REPAIRED = ("conv_id long, at long, only boolean, first_turn long, last_turn long, turns long, blank long, "
            f"duplicate long, truncated long, illegal long, cost long, audit string, messages {MESSAGES}")
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    """The Arrow schema of the column types used here."""
    types = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "array<int>": pa.list_(pa.int32()),
             "array<binary>": pa.list_(pa.binary()),
             MESSAGES: pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}
    kinds = "|".join(map(re.escape, types))
    return pa.schema([(name, types[kind]) for name, kind in re.findall(rf"(\w+) ({kinds})(?:, |$)", ddl)])


def scaled(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less the smallest: vectors that differ by a constant become equal."""
    return tuple(c - min(costs) for c in costs)


def _ways(code: str, after: tuple[int, ...], state: int) -> dict[str, tuple[int, int]]:
    """(cost to the end, next state) of each edit of a row.

    ``code`` holds the initial of its role and its fault: blank, duplicate, truncated or ``-``.
    """
    ways = {"D": (DELETE + after[state], state)}
    if code[1] not in "bd":
        more = TRUNCATED if code[1] == "t" else 0
        kept = AFTER_ROLE.get((code[0], state))
        if kept is not None:
            ways["K"] = (more + after[kept], kept)
        ways["R"] = (REROLE + more + after[NEXT[state]], NEXT[state])
    return ways


@lru_cache(maxsize=100_000)
def costs_before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end in front of a row, from those behind it."""
    costs = tuple(min(_ways(code, after, state).values())[0] for state in range(4))
    for _ in range(3):  # up to three turns inserted in front of the row reach every state
        costs = tuple(min(c, INSERT + costs[n]) for c, n in zip(costs, NEXT))
    return costs


def search(codes: str, after: tuple[int, ...], known: tuple = (None, None)) -> tuple[int, ...]:
    """Scaled costs in front of a chunk, from the scaled costs behind it.

    ``known`` holds the costs behind and in front of an earlier search, whose result
    stands as soon as both searches agree.
    """
    earlier = known[0]
    for k in range(len(codes) - 2, -1, -2):
        if after == earlier:
            return known[1]
        after = scaled(costs_before(codes[k:k + 2], after))
        earlier = earlier and scaled(costs_before(codes[k:k + 2], earlier))
    return after


def trace(codes: str, after: tuple[int, ...], state: int, last: bool) -> tuple[int, str, int]:
    """(cost, edits, state behind) of a chunk entered in ``state``.

    Edits are written by their initials; of equally cheap ones the smallest in letter order is taken.
    """
    vectors = [after]
    for k in range(len(codes) - 2, 0, -2):
        vectors.append(scaled(costs_before(codes[k:k + 2], vectors[-1])))
    cost, done = 0, []
    for k in range(0, len(codes), 2):
        code, after = codes[k:k + 2], vectors.pop()
        here, edit = costs_before(code, after), "I"
        while edit == "I":
            ways = _ways(code, after, state) | {"I": (INSERT + here[NEXT[state]], NEXT[state])}
            edit = min(e for e, (total, _) in ways.items() if total == here[state])
            ahead = ways[edit][1]
            cost += here[state] - (here if edit == "I" else after)[ahead]
            done.append(edit)
            state = ahead
    while last and END[state]:
        cost, state = cost + INSERT, NEXT[state]
        done.append("I")
    return cost, "".join(done), state


def _code(role: str, text: str, again: bool) -> str:
    seen = WORD.findall(text[-100:]) or WORD.findall(text)
    fault = "b" if not seen else "d" if again else "-" if seen[-1] in ".!?" else "t"
    return (role[:1] if role[:1] in ("s", "u", "a") else "?") + fault


def _chunks(chunk_rows: int, chunk_chars: int):
    schema = _arrow(CHUNK)

    def chunk(conv_id, at, whole, rows, codes, digests):
        turns = {r[0] for r in rows} - {None}
        roles = [r[1][:1] for r in rows]
        return (conv_id, at, whole, min(turns, default=None), max(turns, default=None), len(turns), roles[0],
                roles[-1], sum(a + b not in PAIRS for a, b in zip(roles, roles[1:])), "".join(codes),
                None if whole else digests, [{"role": r[1], "text": r[2]} for r in rows])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, at, rows, codes, digests, size = None, 0, [], [], [], 0
        begun = True  # the task's first conversation may have begun in the task before
        out, held = [], 0
        for batch in batches:
            for conv_id, number, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (conv_id != current or len(rows) >= chunk_rows or size > chunk_chars):
                    out.append(chunk(current, at, conv_id != current and not begun, rows, codes, digests))
                    begun, held = conv_id == current, held + size
                    rows, codes, digests, size = [], [], [], 0
                    if held > chunk_chars or len(out) > 5_000:
                        yield _batch(out, schema)
                        out, held = [], 0
                if not rows:
                    current, at, known = conv_id, number, set()
                role, text = role or "", text or ""
                digest = hashlib.blake2b(f"{role}\0{text}".encode(), digest_size=16).digest()
                codes.append(_code(role, text, digest in known))
                known.add(digest)
                digests.append(digest)
                rows.append((turn, role, text))
                size += len(text)
        if rows:
            out.append(chunk(current, at, False, rows, codes, digests))
        yield _batch(out, schema)
    return run


def _search_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass: chunks behind which other costs were found than the last pass assumed are searched again."""
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            known = tuple(r["after"] or ()), tuple(r["before"] or ())
            needed = END if r["last"] else tuple(r["needed"] or GUESS)
            changed = needed != known[0]
            before = search(r["codes"], needed, known if known[0] else (None, None)) if changed else known[1]
            out.append((r["conv_id"], r["at"], r["codes"], r["last"], needed, before, changed))
        yield _batch(out, _arrow(VECTORS))


def _mark_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = []
        for text, again in zip(batch.column("codes").to_pylist(), batch.column("again").to_pylist()):
            marked = list(text)
            for k in again or ():
                marked[2 * k + 1] = "b" if marked[2 * k + 1] == "b" else "d"
            codes.append("".join(marked))
        yield pa.RecordBatch.from_arrays([*batch.select(["conv_id", "at", "last"]).columns, pa.array(codes, pa.string())],
                                         names=["conv_id", "at", "last", "codes"])


def _exits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state behind each chunk for every state in front of it."""
    for batch in batches:
        rows = [(r["conv_id"], r["at"], [trace(r["codes"], tuple(r["after"]), s, r["last"])[2] for s in range(4)])
                for r in batch.select(["conv_id", "at", "codes", "after", "last"]).to_pylist()]
        yield _batch(rows, _arrow("conv_id long, at long, exits array<int>"))


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            cost, audit, _ = trace(r["codes"], tuple(r["after"]), r["state"], r["last"])
            rows, state, repaired = iter(zip(r["messages"], r["codes"][::2])), r["state"], []
            for edit in audit:
                message, role = ({"text": ""}, "") if edit == "I" else next(rows)
                if edit == "K":
                    state = AFTER_ROLE[role, state]
                    repaired.append(message)
                elif edit != "D":
                    repaired.append({"role": "assistant" if state == 2 else "user", "text": message["text"]})
                    state = NEXT[state]
            faults = r["codes"][1::2]
            out.append((*(r[c] for c in ("conv_id", "at", "only", "first_turn", "last_turn", "turns")),
                        faults.count("b"), faults.count("d"), faults.count("t"), r["illegal"], cost, audit, repaired))
        yield _batch(out, _arrow(REPAIRED))


def _whole_paths(chunks: DataFrame) -> DataFrame:
    """Chunks of conversations that run over several, or may do so, with the state and costs to trace them by."""
    order = Window.partitionBy("conv_id").orderBy("at")
    first_here = (chunks.select("conv_id", "at", F.posexplode("digests").alias("k", "digest"))
                  .groupBy("conv_id", "digest", "at").agg(F.min("k").alias("k")))
    again = (first_here.withColumn("first", F.min("at").over(Window.partitionBy("conv_id", "digest")))
             .where("at > first").groupBy("conv_id", "at").agg(F.collect_list("k").alias("again")))
    current = stored(
        chunks.select("conv_id", "at", "codes", F.lead("at").over(order).isNull().alias("last"))
        .join(again, ["conv_id", "at"], "left")
        .mapInArrow(_mark_repeats, "conv_id long, at long, last boolean, codes string")
        .selectExpr("*", "cast(null as array<int>) after", "cast(null as array<int>) before", "true changed"), "codes")
    while True:
        current = stored(current.withColumn("needed", F.lead("before").over(order))
                         .mapInArrow(_search_all, VECTORS), "chunk-costs")
        if current.where("changed").isEmpty():
            break
    exits = current.mapInArrow(_exits, "conv_id long, at long, exits array<int>")
    earlier = F.collect_list("exits").over(order.rowsBetween(Window.unboundedPreceding, -1))
    states = exits.select("conv_id", "at", F.aggregate(earlier, F.lit(0), lambda s, e: F.get(e, s)).alias("state"))
    before = F.lag("last_role").over(order)
    joined = F.concat(before, F.col("first_role"))
    return (chunks.select(
                "conv_id", "at", "first_turn", "last_turn", "messages", before.isNull().alias("first"),
                (F.col("turns") - F.coalesce((F.lag("last_turn").over(order) == F.col("first_turn")).cast("int"),
                                             F.lit(0))).alias("turns"),
                (F.col("illegal") + F.coalesce((~joined.isin(*PAIRS)).cast("int"), F.lit(0))).alias("illegal"))
            .join(current.select("conv_id", "at", "codes", "after", "last"), ["conv_id", "at"])
            .join(states, ["conv_id", "at"]).withColumn("only", F.col("first") & F.col("last")))


def repair_conversations(rows: DataFrame, chunk_rows: int = 10_000, chunk_chars: int = 8_000_000) -> DataFrame:
    """Repaired messages, edits and faults of every conversation of ``rows`` (conv_id, turn, role, text, ...).

    Rows are read by turn, null first; rows that share a turn by role and the beginning of their text.  A null
    role or text is empty.  A row's fault is the first that holds: ``blank``, ``duplicate`` (role and text stood earlier) or
    ``truncated`` (ends without ``.``, ``!`` or ``?``).  Blank and duplicate rows must go.  Deleting costs 4;
    inserting an empty turn, changing a role and keeping a truncated text cost 3 each.  ``audit`` lists the
    edits by their initials, ``illegal`` counts neighbours whose roles may not follow each other.

    A conversation of more than ``chunk_rows`` rows or ``chunk_chars`` characters gives several rows, in the
    order of ``at``; it may do so too where it lay across two tasks.  ``only`` marks conversations of one row.
    """
    # The last keys part rows that agree in all others, so that even those spread over tasks.
    keys = ["conv_id", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 100), F.xxhash64("text"), "number"]
    ordered = (rows.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("number"))
               .repartitionByRange(*keys).sortWithinPartitions(*keys)
               .select("conv_id", F.monotonically_increasing_id().alias("at"), "turn", "role", "text"))
    chunks = stored(ordered.mapInArrow(_chunks(chunk_rows, chunk_chars), CHUNK), "conversation-chunks")
    columns = ["conv_id", "at", "only", "first_turn", "last_turn", "turns", "illegal", "codes", "after", "last", "state",
               "messages"]
    whole = chunks.where("whole").withColumns({
        "only": F.lit(True), "last": F.lit(True), "state": F.lit(0), "after": F.array(*map(F.lit, END))})
    return whole.select(columns).unionByName(_whole_paths(chunks.where("not whole")).select(columns)).mapInArrow(
        _repair, REPAIRED)


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up consecutive rows of each conversation; its text is digested as it passes."""
    current, digest, span, sums, audit, joint = None, None, (), [0] * 6, [], ""

    def summary():
        gaps = span[1] - span[0] + 1 - sums[0] if span else 0
        return (current, gaps, *sums[1:], "".join(audit), digest.hexdigest())

    for batch in batches:
        out = []
        for r in batch.to_pylist():
            if digest is None or r["conv_id"] != current:
                if digest:
                    out.append(summary())
                current, digest, span, sums, audit, joint = r["conv_id"], hashlib.sha256(), (), [0] * 6, [], ""
            if r["first_turn"] is not None:
                span = (span[0] if span else r["first_turn"], r["last_turn"])
            sums = [a + r[c] for a, c in zip(sums, ("turns", "blank", "duplicate", "truncated", "illegal", "cost"))]
            audit.append(r["audit"])
            for m in r["messages"]:
                digest.update(f"{joint}{m['role']}:{m['text']}".encode())
                joint = "\n"
        yield _batch(out, _arrow(SUMMARY))
    if digest:
        yield _batch([summary()], _arrow(SUMMARY))


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: turns missing between its first and last, faults, cost,
    edits, and the SHA-256 of the repaired ``role:text`` lines.

    Only conversations of several rows are shuffled.  Each of those passes through one task, as
    such a digest must, but a chunk at a time.
    """
    several = repaired.where("not only").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return repaired.where("only").unionByName(several).mapInArrow(_summaries, SUMMARY)
