"""Repairs of conversations against a search of every audit."""

import heapq
import random
import re

from ledgerlens.llm.conversations import plan, repair_conversations
from ledgerlens.llm.runtime import ready


def first_cheapest(turns):
    """The cheapest edits, first in ASCII order, by trying audits in order of cost; and the turns they leave."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, left = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(left)
        # What may follow depends on the last role alone, and audits come in order.
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        follows = "assistant" if roles[-1:] == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", i, roles + follows[0], (*left, (follows, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles, left))
            if fault in (None, "truncated"):
                extra = int(fault == "truncated")
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, roles + follows[0], (*left, (follows, text))))
                if role[:1] == follows[0] or (role[:1] == "s" and not roles):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + role[:1], (*left, (role, text))))


def with_faults(turns):
    """Role, text and first fault of each turn of one conversation."""
    ordered = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    seen, out = set(), []
    for _, _, role, text in ordered:
        fault = "blank" if not text.split() else "duplicate" if (role, text) in seen else None if text.rstrip()[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repairs_match_a_search_of_every_audit(spark):
    # Made-up chat turns with every kind of fault.
    rng, rows = random.Random(8), []
    for conv in range(250):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "Why?", "No", "And so on. Then", "", " \n", None, f"Turn {turn}!", f"It is {conv}.\n"])
            rows.append((conv, rng.choice([turn, turn, turn + 3, None]), role, text, "clash"))
    turns = ready(spark).createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    report, repaired = repair_conversations(turns)
    left = {}
    for r in repaired.collect():
        left.setdefault(r.conv_id, []).append((r.position, r.role, r.text))
    found = {r.conv_id: r for r in report.collect()}
    assert len(found) == 250
    for conv, row in found.items():
        own = [r[1:4] for r in rows if r[0] == conv]
        faults = with_faults(own)
        numbers = {t for t, _, _ in own if t is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (row.blank, row.duplicate, row.truncated) == tuple(sum(f == k for _, _, f in faults) for k in ("blank", "duplicate", "truncated"))
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(faults, faults[1:]))
        cost, audit, kept = first_cheapest(faults)
        assert (row.cost, row.audit) == (cost, audit)
        assert [(r, t) for _, r, t in sorted(left.get(conv, []))] == kept


def test_long_and_missing_conversations(spark):
    costs, audits, turns = plan([[2, 3] * 50_000, [8] * 3, [1, 2]])
    assert costs.tolist() == [0, 9, 2] and audits == ["K" * 100_000, "DDD", "KKI"] and turns[1] == []
    empty = ready(spark).createDataFrame([], "conv_id long, turn long, role string, text string")
    assert [df.count() for df in repair_conversations(empty)] == [0, 0]
    unnamed = ready(spark).createDataFrame([(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes.")], "conv_id long, turn long, role string, text string")
    report, repaired = repair_conversations(unnamed)
    assert report.first().audit == "KK" and sorted(r.text for r in repaired.collect()) == ["Hi.", "Yes."]
