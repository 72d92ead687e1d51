"""Repairing the turns of conversations at the least cost.

A sound conversation is empty, or one optional system turn and then pairs of a
user and an assistant turn.  Roles count by their first letter.  Turns are taken
in order of ``turn`` (NULL first), then ``role`` and ``text``.  A turn's first
fault counts:

    blank       it has no word
    duplicate   the conversation had the same role and text before
    truncated   its last word doesn't end a sentence with ``.``, ``!`` or ``?``

The edits of a repair, one letter each, and their costs:

    D   delete a turn: 3; blank and duplicate turns must go
    I   insert an empty user or assistant turn: 2
    K   keep a turn: 0, or 1 if it is truncated
    R   keep it with the role user or assistant instead: 2, or 3

The audit of a conversation is the string of its edits: of the cheapest ones the
first in ASCII order.  Costs are worked out from the last turn back, over what has
been kept so far (nothing, a system, a user or an assistant turn).  Then the places
on cheapest ways are ranked by the least audit of 1, 2, 4, ... letters that leads on
from them, with pointers to where it ends, and the pointers give every edit of the
first audit without walking it.

Only a turn's role and faults go into this step, a few bytes each, and texts are
joined to their edits afterwards: no task holds a conversation's texts.

Defined results: a NULL role or text counts as one space.  A conversation whose
turns all go is repaired to nothing.  Turns with a NULL ``conv_id`` are one
conversation.  Repeated rows are duplicates.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.runtime import written

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
LETTERS = np.frombuffer(b"DIKR", dtype=np.uint8)
#: What was kept last: nothing, a system, a user or an assistant turn; and what must follow, as one of these.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NEVER = 1 << 40

PLAN_SCHEMA = "conv_id long, cost long, illegal long, audit string, repaired array<struct<position: int, role: string>>"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with each turn's ``position`` (from 0) and first ``fault``, if any."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return filled.withColumn("position", F.row_number().over(in_order) - 1).withColumn("fault", fault)


def _code() -> Column:
    """A turn's role and fault as one small number, for ``_Turns``."""
    role = F.coalesce(*[F.when(F.col("role").startswith(letter), number) for letter, number in ROLES.items()], F.lit(0))
    return role + F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)


def costs_to_end(codes: list[int]) -> list[tuple[int, int, int, int]]:
    """For each turn, and the end: the cost of all edits from there on, by what was kept last."""
    nothing, system, user, assistant = 0, 2 * INSERT, INSERT, 0
    costs = [(nothing, system, user, assistant)]
    for code in reversed(codes):
        role, extra = code & 3, TRUNCATED if code & 4 else 0
        nothing, system, user_before, assistant_before = nothing + DELETE, system + DELETE, user + DELETE, assistant + DELETE
        if not code & 8:
            to_user = user + extra + (0 if role == USER else REROLE)
            to_assistant = assistant + extra + (0 if role == ASSISTANT else REROLE)
            if role == SYSTEM:
                nothing = min(nothing, costs[-1][SYSTEM] + extra)
            nothing, system, assistant_before = min(nothing, to_user), min(system, to_user), min(assistant_before, to_user)
            user_before = min(user_before, to_assistant)
        user, assistant = min(user_before, assistant_before + INSERT), min(assistant_before, user_before + INSERT)
        nothing, system = min(nothing, user + INSERT), min(system, user + INSERT)
        costs.append((nothing, system, user, assistant))
    return costs[::-1]


def cheapest_edits(codes: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Where each edit leads from each place, if that is on a cheapest way, else -1.

    A place is a turn, or the end of a conversation (code -1), and what was kept
    last; places are numbered in that order.  An edit leads to one place only.
    """
    last, turn = np.arange(4), np.arange(len(codes))[:, None]
    code, here = codes[:, None], turn * 4 + last
    role, extra, able = code & 3, np.where(code & 4, TRUNCATED, 0), (code >= 0) & (code & 8 == 0)
    begins = (role == SYSTEM) & (last == NOTHING)
    ways = [
        (here + 4, np.where(code >= 0, DELETE, _NEVER)),
        (turn * 4 + FOLLOWS, np.full(here.shape, INSERT)),
        (turn * 4 + 4 + np.where(begins, SYSTEM, FOLLOWS), np.where(able & (begins | (role == FOLLOWS)), extra, _NEVER)),
        (turn * 4 + 4 + FOLLOWS, np.where(able, REROLE + extra, _NEVER)),
    ]
    flat = np.append(costs.reshape(-1), np.full(4, _NEVER))
    return np.stack([np.where(cost + flat[to] == costs, to, -1).reshape(-1) for to, cost in ways])


def first_audits(edits: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first audits in ASCII order from each of ``starts``: their lengths, and all their edits and places in turn."""
    here = np.arange(edits.shape[1])
    goes_on = (edits >= 0).any(axis=0)
    letter = (edits >= 0).argmax(axis=0)
    # By audits of one letter; an audit that ends comes before one that goes on.
    rank, leads, length = np.where(goes_on, letter + 1, 0), np.where(goes_on, edits[letter, here], here), goes_on.astype(np.int64)
    pointers = [leads]
    while goes_on[leads].any():
        # Twice as many letters: the rank of the first half, then of the second.
        rank = np.unique(rank * (rank.max() + 1) + rank[leads], return_inverse=True)[1]
        length, leads = length + length[leads], leads[leads]
        pointers.append(leads)
    # Of the edits at a place the least goes first, and of equal ones that with the least rank after it.
    order = np.where(edits >= 0, np.arange(len(edits))[:, None] * (rank.max() + 1) + rank[edits], np.iinfo(np.int64).max)
    chosen = order.argmin(axis=0)
    sizes = length[starts]
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.repeat(starts, sizes)
    for power, pointer in enumerate(pointers):
        place = np.where(step >> power & 1, pointer[place], place)
    return sizes, chosen[place], place


def plan(conversations: list[list[int]]) -> tuple[np.ndarray, list[str], list[list[tuple[int | None, str | None]]]]:
    """For each conversation, given as its turns' codes: the cost, the audit, and the turns that are left.

    These are the position of the turn kept, None if it is a new one, and its new role, if any.
    """
    costs = np.array([c for codes in conversations for c in costs_to_end(codes)], dtype=np.int64).reshape(-1, 4)
    codes = np.array([c for codes in conversations for c in (*codes, -1)], dtype=np.int64)
    begins = np.cumsum([0, *(len(c) + 1 for c in conversations)])[:-1]
    sizes, letters, places = first_audits(cheapest_edits(codes, costs), begins * 4 + NOTHING)
    text, ends = LETTERS[letters].tobytes().decode(), np.cumsum(sizes).tolist()
    audits = [text[a:b] for a, b in zip([0, *ends], ends)]
    position = (places // 4 - np.repeat(begins, sizes)).tolist()
    role = np.array(["user", "assistant"])[(FOLLOWS[places % 4] == ASSISTANT).astype(int)].tolist()
    turns = [(None if e == "I" else p, None if e == "K" else r) for e, p, r in zip(text, position, role)]
    return costs[begins, NOTHING], audits, [[t for t, e in zip(turns[a:b], text[a:b]) if e != "D"] for a, b in zip([0, *ends], ends)]


def illegal_pairs(codes: list[int]) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    roles = [c & 3 for c in codes]
    return sum((a, b) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for a, b in zip(roles, roles[1:]))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            conversations = batch.column("codes").to_pylist()
            costs, audits, repaired = plan(conversations)
            turns = pa.array([[{"position": p, "role": r} for p, r in own] for own in repaired], pa.list_(pa.struct([("position", pa.int32()), ("role", pa.string())])))
            columns = [batch.column("conv_id").cast(pa.int64()), pa.array(costs), pa.array(map(illegal_pairs, conversations), pa.int64()), pa.array(audits, pa.string()), turns]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "cost", "illegal", "audit", "repaired"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and their repaired turns.

    The report has, per ``conv_id``: ``gaps`` (numbers missing between its least and
    greatest ``turn``), its ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    neighbours, and the ``cost`` and ``audit`` of the repair.  Repaired turns have
    ``conv_id``, ``position`` (from 0), ``role`` and ``text``.
    """
    numbered = written(numbered_turns(turns), "numbered-turns")
    faults = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
    span = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count(F.when(F.col("first"), F.col("turn"))), F.lit(0)).cast("long")
    first = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("position")) == 1
    # Sorted by their positions, which then aren't needed.
    codes = F.transform(F.array_sort(F.collect_list(F.struct("position", _code().alias("code")))), lambda t: t["code"])
    counted = numbered.withColumn("first", first).groupBy("conv_id").agg(span.alias("gaps"), *faults, codes.alias("codes"))
    plans = written(counted.select("conv_id", "codes").mapInArrow(_plans, PLAN_SCHEMA), "repair-plans")
    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"])
    report = counted.join(plans, same(counted, plans)).select(counted["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    left = plans.select("conv_id", F.posexplode("repaired").alias("place", "edit")).select("conv_id", "place", F.col("edit.position").alias("was"), F.col("edit.role").alias("new_role"))
    texts = numbered.select(F.col("conv_id").alias("of"), F.col("position").alias("was_at"), "role", "text")
    joined = left.join(texts, left["conv_id"].eqNullSafe(texts["of"]) & (F.col("was") == F.col("was_at")), "left")
    repaired = joined.select("conv_id", F.col("place").alias("position"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired
