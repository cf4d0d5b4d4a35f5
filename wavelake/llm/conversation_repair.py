"""Repairs conversations whose turns are blank, repeated, cut off or out of order.

A well-formed conversation is an optional system turn and then pairs of user and
assistant. Turns may be kept, given another role, deleted or inserted, each at a
cost. The cheapest edits are found by divide and conquer: costs from the front and
costs from the back meet in the middle of the conversation, the best state there is
fixed, and both halves are solved alike. Only one byte per turn and two short
vectors are held at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelake.llm.rows import FILE, ROW, addressed, bounded_batches, stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# What may follow: nothing yet, after a system turn, after a user turn, after an assistant turn
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {"u": "user", "a": "assistant"}
INITIALS = "sua"
OTHER, DELETED, CUT, END = len(INITIALS), 4, 8, 16
"""A turn's code: place of its role's initial, plus marks for forced deletion and a missing end; END closes the codes."""
NEVER = 1 << 40
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def expected(state: int) -> str:
    """Initial of the role that an inserted or relabelled turn gets."""
    return "a" if state == USER else "u"


def _options(code: int, state: int) -> Iterator[tuple[int, str, int]]:
    """(cost, edit, next state) for one turn, without insertions."""
    if code == END:
        if state in (START, ASSISTANT):
            yield 0, "", ASSISTANT
        return
    yield DELETE, "D", state
    if not code & DELETED:
        extra = TRUNCATED if code & CUT else 0
        yield REROLE + extra, "R", NEXT[state, expected(state)]
        after = NEXT.get((state, (INITIALS + "?")[code & 3]))
        if after is not None:
            yield extra, "K", after


def _step(code: int) -> list[dict[int, tuple[int, str]]]:
    """Per state before a turn and state after it, the cheapest edits, the least of them among ties."""
    table = []
    for before in range(4):
        best, state = {}, before
        for inserted in range(3):
            for cost, edit, after in _options(code, state):
                found = (cost + INSERT * inserted, "I" * inserted + edit)
                best[after] = min(best.get(after, found), found)
            state = NEXT[state, expected(state)]
        table.append(best)
    return table


STEPS = {code: _step(code) for code in [*range(16), END]}


@lru_cache(100_000)
def _forward(vector: tuple, code: int) -> tuple[int, tuple]:
    """Costs and ranks per state after one more turn; the least cost is taken out and returned.

    The rank orders the states by their edits so far. Edits that end in different
    states differ before either ends, so ranks decide every later tie.
    """
    best = {}
    for state, (cost, rank) in enumerate(vector):
        if cost < NEVER:
            for after, (more, edits) in STEPS[code][state].items():
                found = (cost + more, rank, edits)
                best[after] = min(best.get(after, found), found)
    order = sorted(best, key=lambda state: best[state][1:])
    least = min(found[0] for found in best.values())
    return least, tuple((best[s][0] - least, order.index(s)) if s in best else (NEVER, 0) for s in range(4))


@lru_cache(100_000)
def _backward(vector: tuple, code: int) -> tuple:
    """Costs per state to finish from before one more turn, less the smallest."""
    costs = [min((more + vector[after] for after, (more, _) in STEPS[code][state].items()), default=NEVER) for state in range(4)]
    least = min(costs)
    return tuple(min(cost - least, NEVER) for cost in costs)


def _between(codes: bytes, first: int, last: int, begin: int, end: int, out: list[str]) -> None:
    """Append the cheapest edits of codes[first:last] that lead from one state to another."""
    if last - first == 1:
        out.append(STEPS[codes[first]][begin][end][1])
        return
    middle = (first + last) // 2
    front = tuple((0 if state == begin else NEVER, 0) for state in range(4))
    for code in codes[first:middle]:
        _, front = _forward(front, code)
    back = tuple(0 if state == end else NEVER for state in range(4))
    for code in reversed(codes[middle:last]):
        back = _backward(back, code)
    _, _, crossing = min((front[s][0] + back[s], front[s][1], s) for s in range(4) if front[s][0] < NEVER)
    _between(codes, first, middle, begin, crossing, out)
    _between(codes, middle, last, crossing, end, out)


@lru_cache(100_000)
def _short_audit(codes: bytes) -> str:
    out: list[str] = []
    _between(codes, 0, len(codes), START, ASSISTANT, out)
    return "".join(out)


def audit(codes: bytes) -> str:
    """The cheapest edits of a conversation: K(eep), R(erole), D(elete) per turn, I(nsert) between; ASCII-least of ties."""
    codes += bytes([END])
    return _short_audit(codes) if len(codes) < 40 else _short_audit.__wrapped__(codes)


def audit_cost(codes: bytes, edits: str) -> int:
    """The cost of the edits, with that of turns left without their end."""
    kept = [code for code, edit in zip(codes, edits.replace("I", "")) if edit != "D"]
    return (INSERT * edits.count("I") + DELETE * edits.count("D") + REROLE * edits.count("R")
            + TRUNCATED * sum(code & CUT > 0 for code in kept))


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with their place in storage; null roles and texts are one blank."""
    return addressed(turns).select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), FILE, ROW,
                                   *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation, one row each.

    gaps counts the turn numbers missing between the first and the last; blank,
    duplicate and truncated count turns by their first fault; illegal counts
    neighbours whose roles may not follow each other. Turns are taken by number,
    nulls first, ties as stored. Turns without a conversation id form one
    conversation. An empty table gives no rows; other columns are not read.
    """
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    slim = _turns(turns).select("conv_id", "turn", FILE, ROW, F.substring("role", 1, 1).alias("initial"), last.alias("last"),
                                F.sha2(F.concat(F.char_length("role"), F.lit(":"), "role", "text").cast("binary"), 256).alias("digest"))
    same = Window.partitionBy("conv_id", "digest").orderBy("turn", FILE, ROW)
    slim = slim.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1).drop("digest")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> None:
            edits = audit(bytes(codes))
            gaps = turn - lowest + 1 - numbers if numbers else 0
            done.append((conv, gaps, *faults, illegal, audit_cost(codes, edits), edits))

        conv, codes, done = None, None, []
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("conv_id", "turn", "initial", "last", "again"))
            for now, at, initial, end, again in zip(*columns):
                if codes is None or now != conv:
                    if codes is not None:
                        finish()
                    conv, codes, before, faults, illegal = now, bytearray(), None, [0, 0, 0], 0
                    turn = lowest = None
                    numbers = 0
                if at is not None and at != turn:
                    lowest = at if lowest is None else lowest
                    turn, numbers = at, numbers + 1
                place = INITIALS.find(initial) if initial else -1
                fault = 0 if not end else 1 if again else 2 if end not in ".!?" else None
                if fault is not None:
                    faults[fault] += 1
                codes.append((place if place >= 0 else OTHER) | (0 if fault is None else CUT if fault == 2 else DELETED))
                if before is not None and before + initial not in ("su", "ua", "au"):
                    illegal += 1
                before = initial
            yield _batch(done, REPORT)
            done = []
        if codes is not None:
            finish()
            yield _batch(done, REPORT)

    return slim.sortWithinPartitions("conv_id", "turn", FILE, ROW).mapInArrow(plan, REPORT)


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    fields = [field.split() for field in ddl.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string()}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, turn by turn: conv_id, position from 1, role and text.

    plans comes from plan_repairs. The turns of a conversation follow each other in one
    partition, in order; they pass through in batches, so its length needs no memory.
    """
    bounded_batches(turns.sparkSession)
    plain = _turns(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", FILE, ROW, "role", "text")
    heads = plans.select("conv_id", "audit", *[F.lit(None).cast(kind).alias(name) for name, kind in plain.dtypes[2:]])
    both = plain.unionByName(heads).repartition("conv_id")
    ddl = "conv_id long, position long, role string, text string"

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def insert() -> None:
            nonlocal at, state, position
            while edits[at:at + 1] == "I":
                initial = expected(state)
                at, state, position = at + 1, NEXT[state, initial], position + 1
                out.append((conv, position, ROLES[initial], ""))

        conv, edits, at, state, position, out = None, "", 0, START, 0, []
        for batch in batches:
            for now, plan, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "audit", "role", "text"))):
                if plan is not None:
                    insert()  # those at the end of the conversation before
                    conv, edits, at, state, position = now, plan, 0, START, 0
                    continue
                insert()
                edit, at = edits[at:at + 1], at + 1
                if edit in ("K", "R"):
                    initial = role[:1] if edit == "K" else expected(state)
                    state, position = NEXT[state, initial], position + 1
                    out.append((conv, position, role if edit == "K" else ROLES[initial], text))
            yield _batch(out, ddl)
            out = []
        insert()
        yield _batch(out, ddl)

    return both.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", FILE, ROW).mapInArrow(rewrite, ddl)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, for the result of repaired_turns."""
    ddl = "conv_id long, digest string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running = None, None
        for batch in batches:
            done = []
            for now, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 1:
                    if running is not None:
                        done.append((conv, running.hexdigest()))
                    conv, running = now, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield _batch(done, ddl)
        if running is not None:
            yield _batch([(conv, running.hexdigest())], ddl)

    return repaired.mapInArrow(digest, ddl)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """plan_repairs plus repaired_sha256, the digest of each repaired conversation.

    Conversations listed in ``conversations`` (conv_id) but without any turn get
    zeros, no edits and the digest of an empty text.
    """
    turns = addressed(turns)
    plans = stored(plan_repairs(turns), "conversation-repairs")
    found = transcript_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "_conv")
    report = plans.join(found, plans.conv_id.eqNullSafe(found["_conv"]), "left").drop("_conv")
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long").alias("_conv")).distinct()
        report = every.join(report, report.conv_id.eqNullSafe(every["_conv"]), "left").drop("conv_id").withColumnRenamed("_conv", "conv_id")
    empty = hashlib.sha256().hexdigest()
    counts = [name for name, kind in report.dtypes if kind == "bigint" and name != "conv_id"]
    return report.select("conv_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
                         F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("digest", F.lit(empty)).alias("repaired_sha256"))
