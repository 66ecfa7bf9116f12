"""Judge the structure of chat conversations and repair it with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Each row is kept (cost 0), given another role (1, user or assistant) or
deleted (2); a row with an empty text can be inserted anywhere (5). Blank and repeated rows
must be deleted, and a row whose text breaks off costs 5 more unless it is deleted. Of
several cheapest repairs, the one whose edits' initials (D, I, K, R) come first in ASCII
order is taken.

The method is that of the four Russians. Read from its end, a conversation is a walk over
vectors: the least cost still to come from each of four states. Less their least value there
are only a few such vectors, so the step over every block of ``BLOCK`` kinds of rows is worked
out once, and a conversation is then read by table lookup, block by block. Blocks are opened
again from their ends to trace the edits from the front, where ties are settled.

Rows are taken by turn, nulls first, then by role and text as digests order them. A null role
or text is one space. Conversations are read as sorted streams, which holds one character per
row of a conversation, not its texts; the string of edits has that size anyway. Repeats are
found by a shuffle on role and text, so a conversation that holds a third of all rows isn't
searched in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgeo.llm.working_tables import stored

BLOCK = 4
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
# The role that a changed or inserted row gets in each state.
WANTED = ("u", "u", "a", "u")
# Kinds of rows: the role's initial (x for any other) and whether the text is whole; or no choice.
KINDS = [f"{role}{whole}" for role in "suax" for whole in "+-"] + ["!"]
MUST_GO = KINDS.index("!")
FAULTS = ("blank", "duplicate", "truncated")
AUDIT_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED_SCHEMA = "conv_id long, place long, role string, text string"
SPACE = r"\x20\x09-\x0D"

Vector = tuple[int, ...]


def with_inserts(costs: list[float]) -> list[float]:
    """Costs to come from each state when rows may be inserted first."""
    for _ in NEXT:
        costs = [min(cost, INSERT + costs[NEXT[state][WANTED[state]]]) for state, cost in enumerate(costs)]
    return costs


AT_END: Vector = tuple(int(x) for x in with_inserts([0 if state in ENDS else float("inf") for state in range(len(NEXT))]))


def row_costs(after: Vector, kind: int, state: int) -> dict[str, int]:
    """What each edit of a row of this kind costs with all that follows, by initial."""
    out = {"D": DELETE + after[state]}
    if kind != MUST_GO:
        role, whole = KINDS[kind]
        extra = 0 if whole == "+" else BROKEN_OFF
        if role in NEXT[state]:
            out["K"] = KEEP + extra + after[NEXT[state][role]]
        out["R"] = REROLE + extra + after[NEXT[state][WANTED[state]]]
    return out


@lru_cache(maxsize=None)
def step(after: Vector, kind: int) -> tuple[Vector, int]:
    """The vector before a row, less its least value, and that value."""
    costs = with_inserts([min(row_costs(after, kind, state).values()) for state in range(len(NEXT))])
    least = min(costs)
    return tuple(int(x - least) for x in costs), int(least)


@lru_cache(maxsize=None)
def block_tables() -> tuple[list[Vector], np.ndarray, np.ndarray]:
    """All vectors; and by vector and block, the vector before the block and the cost taken off."""
    vectors, numbers = [AT_END], {AT_END: 0}
    for vector in vectors:
        for kind in range(len(KINDS)):
            before = step(vector, kind)[0]
            if before not in numbers:
                numbers[before] = len(vectors)
                vectors.append(before)
    one = np.array([[numbers[step(vector, kind)[0]] for kind in range(len(KINDS))] for vector in vectors])
    paid = np.array([[step(vector, kind)[1] for kind in range(len(KINDS))] for vector in vectors])
    before, cost = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), np.int64)
    for _ in range(BLOCK):
        # One more kind in front: the first of a block counts most in its number.
        cost = np.stack([cost + paid[before, kind] for kind in range(len(KINDS))], axis=1).reshape(len(vectors), -1)
        before = np.stack([one[before, kind] for kind in range(len(KINDS))], axis=1).reshape(len(vectors), -1)
    return vectors, before, cost


@lru_cache(maxsize=1 << 20)
def trace(after: Vector, kinds: bytes, state: int) -> tuple[str, int]:
    """The first of the cheapest edits of some rows, and the state they lead to."""
    follow = [after]
    for kind in reversed(kinds):
        follow.append(step(follow[-1], kind)[0])
    edits = []
    for at, kind in enumerate(kinds):
        here, then = follow[len(kinds) - at], follow[len(kinds) - at - 1]
        off = step(then, kind)[1]
        while True:
            costs = row_costs(then, kind, state) | {"I": INSERT + here[NEXT[state][WANTED[state]]] + off}
            edit = min(name for name, cost in costs.items() if cost == here[state] + off)
            edits.append(edit)
            if edit != "D":
                state = NEXT[state][KINDS[kind][0] if edit == "K" else WANTED[state]]
            if edit != "I":
                break
    return "".join(edits), state


def cheapest_repair(kinds: bytes) -> tuple[int, str]:
    """The least cost of making a sound conversation of rows of these kinds, and the edits."""
    vectors, before, costs = block_tables()
    rest = len(kinds) % BLOCK
    digits = np.frombuffer(kinds, np.uint8)[rest:].reshape(-1, BLOCK).astype(np.int64)
    numbers = digits @ (len(KINDS) ** np.arange(BLOCK)[::-1])
    vector, cost, after = 0, 0, []
    for number in numbers[::-1].tolist():
        after.append(vector)
        cost += int(costs[vector, number])
        vector = int(before[vector, number])
    pieces, state = [], 0
    first = vectors[vector]
    for kind in reversed(kinds[:rest]):
        first, off = step(first, kind)
        cost += off
    ends = [vector, *reversed(after)]
    for at in range(len(ends)):
        piece = kinds[:rest] if at == 0 else kinds[rest + (at - 1) * BLOCK : rest + at * BLOCK]
        edits, state = trace(vectors[ends[at]], piece, state)
        pieces.append(edits)
    while AT_END[state] > 0:
        pieces.append("I")
        state = NEXT[state][WANTED[state]]
    return cost + first[0], "".join(pieces)


def ordered_rows(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, digest, role, text`` of all rows; the digest settles the order within a turn."""
    text = F.coalesce(rows["text"].cast("string"), F.lit(" "))
    role = F.coalesce(rows["role"].cast("string"), F.lit(" "))
    plain = rows.select(rows["conv_id"].cast("long").alias("conv_id"), rows["turn"].cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # The role's length tells where the text begins.
    return plain.withColumn("digest", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))


def kind_of(initial: Column, fault: Column) -> Column:
    """The number in ``KINDS`` of a row with this role initial and fault."""
    role = F.when(initial == "s", 0).when(initial == "u", 2).when(initial == "a", 4).otherwise(6)
    return F.when(fault.isin("blank", "duplicate"), MUST_GO).otherwise(role + fault.isNotNull().cast("int"))


def audited(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted rows (conv_id, turn, initial, fault, kind)."""
    current, out = None, []

    def close() -> None:
        conv_id, kinds, turns, first, last, illegal, faults, _ = current
        cost, audit = cheapest_repair(bytes(kinds))
        gaps = last - first + 1 - turns if turns else 0
        out.append((conv_id, gaps, *(faults[name] for name in FAULTS), illegal, cost, audit))

    def batch() -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.string()]
        columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(types)]
        return pa.RecordBatch.from_arrays(columns, names=[field.split(" ")[0] for field in AUDIT_SCHEMA.split(", ")])

    for rows in record_batches:
        for conv_id, turn, initial, fault, kind in zip(*(column.to_pylist() for column in rows.columns), strict=True):
            if current is None or current[0] != conv_id:
                if current is not None:
                    close()
                current = [conv_id, bytearray(), 0, None, None, 0, dict.fromkeys([*FAULTS, None], 0), None]
            current[1].append(kind)
            if turn is not None and turn != current[4]:
                current[2] += 1
                current[3] = turn if current[3] is None else current[3]
                current[4] = turn
            current[5] += current[7] is not None and current[7] + initial not in ("su", "ua", "au")
            current[6][fault] += 1
            current[7] = initial
        yield batch()
        out.clear()
    if current is not None:
        close()
        yield batch()


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Whole conversations in each partition, their rows in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def audit_conversations(ordered: DataFrame) -> DataFrame:
    """Per conversation of ``ordered_rows``: faults, cost of the cheapest repair, and its edits.

    A row counts for its first fault. ``gaps`` are turn numbers missing between the first and
    the last; ``illegal`` counts neighbouring rows whose roles can't follow each other.
    """
    # What is to be known of a text is found before the shuffles, which then move no texts.
    narrow = ordered.select(
        "conv_id", "turn", "digest", F.substring("role", 1, 1).alias("initial"),
        (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"), (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("broken_off"),
    )
    seen = Window.partitionBy("conv_id", "digest").orderBy("turn")
    counted = narrow.withColumn("again", F.row_number().over(seen))
    fault = F.when(F.col("blank"), "blank").when(F.col("again") > 1, "duplicate").when(F.col("broken_off"), "truncated")
    judged = counted.withColumn("fault", fault).withColumn("kind", kind_of(F.col("initial"), F.col("fault")))
    return in_order(judged, "turn", "digest", "again").select("conv_id", "turn", "initial", "fault", "kind").mapInArrow(audited, AUDIT_SCHEMA)


def repaired(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to sorted rows (conv_id, audit, role, text); a conversation's audit comes first."""
    conv_id, edits, at, state, place, out = None, "", 0, 0, 0, []

    def put(role: str, text: str) -> None:
        nonlocal place
        out.append((conv_id, place, role, text))
        place += 1

    def inserts() -> None:
        nonlocal at, state
        while at < len(edits) and edits[at] == "I":
            put(ROLES[WANTED[state]], "")
            state, at = NEXT[state][WANTED[state]], at + 1

    for rows in record_batches:
        for row_conv, audit, role, text in zip(*(column.to_pylist() for column in rows.columns), strict=True):
            if audit is not None:
                conv_id, edits, at, state, place = row_conv, audit, 0, 0, 0
                inserts()
                continue
            edit, at = edits[at], at + 1
            if edit == "K":
                put(role, text)
                state = NEXT[state][role[0]]
            elif edit == "R":
                put(ROLES[WANTED[state]], text)
                state = NEXT[state][WANTED[state]]
            inserts()
        columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate([pa.int64(), pa.int64(), pa.string(), pa.string()])]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "role", "text"])
        out.clear()


def repair_conversations(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """The sound conversations that the edits make: ``conv_id, place, role, text``.

    Each partition holds whole conversations, their rows in order."""
    texts = ordered.withColumn("audit", F.lit(None).cast("string"))
    empty = {"turn": "long", "digest": "string", "role": "string", "text": "string"}
    edits = audits.select("conv_id", "audit", *[F.lit(None).cast(kind).alias(name) for name, kind in empty.items()])
    both = texts.unionByName(edits).withColumn("is_row", F.col("audit").isNull())
    return in_order(both, "is_row", "turn", "digest").select("conv_id", "audit", "role", "text").mapInArrow(repaired, REPAIRED_SCHEMA)


def digests(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines ``role:text``, from its rows in order."""
    current, digest = None, None
    for rows in record_batches:
        done = []
        for conv_id, role, text in zip(*(column.to_pylist() for column in rows.columns), strict=True):
            if digest is None or conv_id != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], pa.int64()), pa.array([x for _, x in done], pa.string())], names=["conv_id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per id in ``conversations``: faults, cost and edits of its rows, and a digest of the repaired text.

    A conversation without rows has no faults, costs nothing and is empty."""
    ordered = ordered_rows(rows)
    audits = stored(audit_conversations(ordered), "conversation-audits")
    sums = repair_conversations(ordered, audits).select("conv_id", "role", "text").mapInArrow(digests, "conv_id long, sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    found = ids.join(audits, "conv_id", "left").join(sums, "conv_id", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", *FAULTS, "illegal", "cost")]
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
