"""Repair the structure of damaged conversations with as few edits as possible.

A sound conversation may open with a system turn; then user and assistant take turns, the assistant last. Blank and
repeated turns are deleted; any other turn is kept, given another role, or deleted, and empty turns are inserted where one
is missing. The edits are found by iterative-deepening A*: a depth-first search that tries edits in the order of
their letters and gives up a branch once its cost, and what the rest costs at least, exceed a bound. The bound
rises to the least cost that was out of reach. So the first way to the end is the cheapest, and among equals the first by letters.

A conversation is planned from a few bytes per turn; its texts then pass by in order and are never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.turns import ORDER, digest_parts, in_turn_order, plain_turns

DELETE, INSERT, CHANGE_ROLE, TRUNCATED = 4, 3, 3, 3
USER, ASSISTANT, SYSTEM = "u", "a", "s"
ROLES = {USER: "user", ASSISTANT: "assistant"}

# Who may speak next, and where that leads. The conversation may end at the start or after an assistant.
NEXT = {
    "": {SYSTEM: SYSTEM, USER: USER},
    SYSTEM: {USER: USER},
    USER: {ASSISTANT: ASSISTANT},
    ASSISTANT: {USER: USER},
}
ENDS = ("", ASSISTANT)
PLAN = "struct<edits: string, cost: long, blank: long, duplicate: long, truncated: long, illegal: long>"
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
BATCH_BYTES = 4_000_000


def least_costs(turns: list[tuple[str, str]]) -> list[dict[str, int]]:
    """For every turn and last speaker, what the rest costs at least.

    Worked out for looser rules, under which a conversation may end with its system turn.
    """
    costs = {"": 0, SYSTEM: 0, USER: INSERT, ASSISTANT: 0}
    out = [costs]
    for initial, fault in reversed(turns):
        rest, costs = costs, {}
        for last in rest:
            ways = [DELETE + rest[last]]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                for speaker, then in NEXT[last].items():
                    if speaker == initial:
                        ways.append(extra + rest[then])
                    elif speaker != SYSTEM:
                        ways.append(extra + CHANGE_ROLE + rest[then])
            costs[last] = min(ways)
        for _ in range(2):  # one insertion may make way for another
            costs = {last: min(costs[last], INSERT + costs[ASSISTANT if last == USER else USER]) for last in costs}
        out.append(costs)
    return out[::-1]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[str, int]:
    """The edits, by initial (Delete, Insert, Keep, Rerole), and their cost.

    ``turns``: the initial of each turn's role, and its fault ("" for none).
    """
    rest = least_costs(turns)
    known: dict[tuple[int, str], int] = {}  # from where a search has failed, and what the rest costs at least since

    def left(at: int, last: str) -> int:
        return known.get((at, last), rest[at][last])

    def edits(at: int, last: str) -> Iterator[tuple[str, int, str, int]]:
        """``(letter, next turn, next speaker, cost)`` in the order of letters."""
        new = ASSISTANT if last == USER else USER
        if at < len(turns):
            yield "D", at + 1, last, DELETE
        yield "I", at, new, INSERT
        if at < len(turns) and turns[at][1] not in ("blank", "duplicate"):
            initial, extra = turns[at][0], TRUNCATED if turns[at][1] else 0
            if initial in NEXT[last]:
                yield "K", at + 1, initial, extra
            yield "R", at + 1, new, CHANGE_ROLE + extra

    while True:
        bound = left(0, "")
        # Each step: turn, last speaker, cost so far, edits to try, and the least cost of those that failed.
        path, steps = [], [[0, "", 0, edits(0, ""), None]]
        while steps:
            at, last, cost, more, least = steps[-1]
            if at == len(turns) and last in ENDS:
                return "".join(path), cost
            for letter, then, speaker, price in more:
                if cost + price + left(then, speaker) <= bound:
                    path.append(letter)
                    steps.append([then, speaker, cost + price, edits(then, speaker), None])
                    break
                out_of_reach = price + left(then, speaker)
                steps[-1][4] = least = out_of_reach if least is None else min(least, out_of_reach)
            else:
                steps.pop()
                known[at, last] = max(left(at, last), least)
                if steps:
                    path.pop()
                    failed = cost - steps[-1][2] + known[at, last]
                    steps[-1][4] = failed if steps[-1][4] is None else min(steps[-1][4], failed)


def plan_repair(turns: list[tuple[str, bool, bool, bytes]]) -> dict:
    """Edits and counts for one conversation: of each turn its role's initial, blankness, truncation and digest."""
    seen, faults = set(), []
    for initial, blank, truncated, digest in turns:
        faults.append("blank" if blank else "duplicate" if digest in seen else "truncated" if truncated else "")
        seen.add(digest)
    initials = [t[0] for t in turns]
    edits, cost = cheapest_edits(list(zip(initials, faults)))
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return {"edits": edits, "cost": cost, "illegal": illegal} | {f: faults.count(f) for f in ("blank", "duplicate", "truncated")}


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation with its edits, their cost, and what was wrong.

    ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``; further columns are not read. NULL roles and texts
    count as empty, rows without a conversation id form one conversation, and turns go as ``plain_turns`` puts them.
    Returns ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, edits)``: ``gaps`` counts turn numbers
    that are missing between the first and the last; each turn counts for its first fault only; ``illegal`` are
    neighbours that may not follow each other.
    """

    @F.arrow_udf(PLAN)
    def plan(columns: pa.Array) -> pa.Array:
        rows = ([tuple(turn.values()) for turn in turns.as_py()] for turns in columns)
        kind = pa.struct([("edits", pa.string())] + [(n, pa.int64()) for n in ("cost", "blank", "duplicate", "truncated", "illegal")])
        return pa.array(map(plan_repair, rows), kind)

    text = F.col("text")
    judged = plain_turns(conversations).select(
        "conv_id", *ORDER, F.substring("role", 1, 1).alias("initial"), (~text.rlike(r"[^\x20\x09-\x0D]")).alias("is_blank"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("is_cut"),
    )
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    turns = judged.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), in_turn_order("initial", "is_blank", "is_cut").alias("turns")
    )
    few = F.transform("turns", lambda t: F.struct(t["initial"], t["is_blank"], t["is_cut"], t["digest"]))
    planned = turns.select("conv_id", "gaps", plan(few).alias("plan"))
    return planned.select("conv_id", "gaps", *[f"plan.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "edits")])


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, str, str]]:
    """``(conv_id, place, role, text)`` of every turn after the edits; place 0, without a turn, opens each conversation.

    The rows of a conversation follow each other: first its edits, then its turns in order.
    """
    conv, letters, place, last = None, iter(()), 0, ""

    def inserted(role: str) -> tuple[int | None, int, str, str]:
        nonlocal place, last
        place, last = place + 1, role[0]
        return conv, place, role, ""

    due = lambda: ROLES[ASSISTANT if last == USER else USER]
    for batch in batches:
        for row_conv, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edits", "role", "text"))):
            if edits is not None:
                yield from (inserted(due()) for _ in letters)
                conv, letters, place, last = row_conv, iter(edits), 0, ""
                yield conv, 0, "", ""
                continue
            for letter in letters:
                if letter == "I":
                    yield inserted(due())
                    continue
                if letter != "D":
                    role = due() if letter == "R" else role
                    place, last = place + 1, role[:1]
                    yield conv, place, role, text
                break
    yield from (inserted(due()) for _ in letters)


def with_edits(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows that ``edited`` reads. Each conversation's texts move once."""
    turns = plain_turns(conversations).unionByName(plans.select("conv_id", "edits"), allowMissingColumns=True)
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("edits"), *ORDER).select("conv_id", "edits", "role", "text")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: ``(conv_id, place, role, text)``, places from 1. See ``plan_repairs`` for odd rows."""

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in edited(batches):
            if row[1]:
                rows.append(row)
                size += len(row[3]) + 100
            if size > BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), REPAIRED)
                rows, size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), REPAIRED)

    rows = with_edits(conversations, plan_repairs(conversations))
    return rows.mapInArrow(repaired, "conv_id long, place long, role string, text string")


def audit_conversations(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """What was wrong with each conversation, its edits, and a digest of the repaired turns (``role:text`` a line).

    ``ids``: the conversations to report (``conv_id``), those without any turn included.
    """
    plans = plan_repairs(conversations)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ((conv, f"{chr(10) if place > 1 else ''}{role}:{text}".encode() if place else b"") for conv, place, role, text in edited(batches))
        found = list(digest_parts(lines))
        yield pa.record_batch([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], ["conv", "sha256"])

    repaired = with_edits(conversations, plans).mapInArrow(digests, "conv long, sha256 string")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        ids.select("conv_id").distinct()
        .join(plans.withColumnRenamed("conv_id", "planned"), F.expr("conv_id <=> planned"), "left")
        .join(repaired, F.expr("conv_id <=> conv"), "left")
        .select(
            "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("edits", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
