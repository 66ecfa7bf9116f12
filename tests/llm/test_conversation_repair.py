"""Conversation repair against trying all edits, on made-up conversations."""

import hashlib
import random
import re
from functools import lru_cache

from hazardgeo.llm.conversation_repair import KINDS, cheapest_repair, repair_report

MOVES = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def all_edits(kinds):
    """The least (cost, edits) that makes rows of these kinds a sound conversation."""

    @lru_cache(maxsize=None)
    def best(at, last, inserts):
        options = [(0, "")] if at == len(kinds) and last in ("", "a") else []
        new = "a" if last == "u" else "u"

        def add(cost, edit, *then):
            follow = best(*then)
            options.append((cost + follow[0], edit + follow[1]))

        if inserts < 3:
            add(5, "I", at, new, inserts + 1)
        if at < len(kinds):
            role, whole = kinds[at] if len(kinds[at]) == 2 else ("", "")
            add(2, "D", at + 1, last, 0)
            if whole:
                extra = 0 if whole == "+" else 5
                add(1 + extra, "R", at + 1, new, 0)
                if (last, role) in MOVES:
                    add(extra, "K", at + 1, role, 0)
        return min(options, default=(10**6, ""))

    return best(0, "", 0)


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(2)
    for _ in range(4000):
        kinds = [rng.choice(KINDS) for _ in range(rng.randrange(12))]
        assert cheapest_repair(bytes(map(KINDS.index, kinds))) == all_edits(tuple(kinds)), kinds


def expected(rows):
    """The report of one conversation, worked out row by row."""
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    turns = {r[0] for r in rows} - {None}
    seen, kinds, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0d]+", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        kinds.append("!" if fault in ("blank", "duplicate") else initial + ("-" if fault else "+"))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = all_edits(tuple(kinds))
    lines, last, left = [], "", list(rows)
    for edit in audit:
        new = "a" if last == "u" else "u"
        _, role, text = (None, None, "") if edit == "I" else left.pop(0)
        if edit == "D":
            continue
        role = role if edit == "K" else {"u": "user", "a": "assistant"}[new]
        last = role[0]
        lines.append(f"{role}:{text}")
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_equals_working_it_out_row_by_row(spark):
    rng, rows = random.Random(4), []
    texts = ["Yes.", "No!", "and then", "", " \t", None, "Why? \n", "ä" * 3000 + "."]
    for conv_id in range(150):
        for turn in sorted(rng.sample(range(-2, 30), rng.randrange(1, 14))):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows.append((conv_id, None if turn == -2 else turn, role, rng.choice([*texts, f"Turn {turn}."]), "x"))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    rows += [(200, turn, "user" if turn % 2 == 0 else "assistant", f"{turn}.", "x") for turn in range(3000)]
    ids = spark.createDataFrame([(i,) for i in [*range(150), 200, 300, 300]], "conv_id long")
    got = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()
    want = [(i, *expected([r[1:4] for r in rows if r[0] == i])) for i in range(150)]
    small = {r.conv_id: tuple(r) for r in got}
    assert [small[i] for i in range(150)] == want
    assert small[200][1:8] == (0, 0, 0, 0, 0, 0, "K" * 3000)
    assert small[300][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert len(got) == 152


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty, empty).collect() == []
