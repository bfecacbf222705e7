"""Repair of conversations whose turns got lost, repeated, cut or mixed up.

A sound conversation has an optional system turn, then user and assistant in
turn.  For each kind of turn, a matrix holds the cheapest edits that lead from
one state of this grammar to another.  Conversations are alike, so the kinds of a
batch's turns are compressed with Re-Pair: the most frequent pair becomes a rule,
whose matrix is the min-plus product of its two parts.  Each matrix is worked out
once and shared by all conversations in which its rule occurs.  Edits are kept as
ropes, which only point to those of the parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: States: nothing yet, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_REROLE, _DELETE, _INSERT, _TRUNCATED = 2, 3, 2, 1
_SOUND_PAIRS = {"su", "ua", "au"}
#: Kinds of turns: 0 must go; otherwise 1 + 2 * role + truncated, roles as below.
_ROLES = "sua"
_KINDS = 1 + 2 * (len(_ROLES) + 1)
#: A pair becomes a rule if it occurs this often in a batch.
_RULE_USES = 4
_BLANKS = " \t\n\x0b\x0c\r"

Edits = tuple[int, object]  # cost, rope
Matrix = dict[tuple[int, int], Edits]


def letters(rope) -> Iterator[str]:
    """The letters of a rope: a string or a pair of ropes."""
    stack = [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield from part
        else:
            stack += [part[1], part[0]]


def _better(a: Edits, b: Edits | None) -> bool:
    """Whether a costs less, or as much and comes first in the alphabet."""
    if b is None or a[0] != b[0]:
        return b is None or a[0] < b[0]
    return next((x < y for x, y in zip(letters(a[1]), letters(b[1])) if x != y), False)


def _insertions(state: int) -> Iterator[tuple[int, Edits]]:
    """States within reach by inserting turns; more than two never help."""
    edits = ""
    for _ in range(3):
        yield state, (_INSERT * len(edits), edits)
        state, edits = _NEXT[state], edits + "I"


def turn_matrix(kind: int) -> Matrix:
    """The cheapest edits of one turn, with insertions before it."""
    found: Matrix = {}
    role, truncated = divmod(kind - 1, 2)
    for start in range(4):
        for state, (cost, inserted) in _insertions(start):
            options = [(state, _DELETE, "D")]
            if kind:
                options.append((_NEXT[state], _REROLE + truncated * _TRUNCATED, "R"))
                if role == 0 and state == _START or role in (1, 2) and _NEXT[state] == role + 1:
                    options.append((role + 1, truncated * _TRUNCATED, "K"))
            for end, price, letter in options:
                edits = (cost + price, inserted + letter)
                if _better(edits, found.get((start, end))):
                    found[start, end] = edits
    return found


def product(left: Matrix, right: Matrix) -> Matrix:
    """The cheapest edits of two parts in a row."""
    found: Matrix = {}
    for (start, middle), (cost, first) in left.items():
        for end in range(4):
            if (middle, end) in right:
                more, second = right[middle, end]
                edits = (cost + more, (first, second))
                if _better(edits, found.get((start, end))):
                    found[start, end] = edits
    return found


def compress(sequences: list[list[int]], kinds: int) -> tuple[list[list[int]], list[tuple]]:
    """Re-Pair: the sequences in terms of rules, and the two parts of each rule.

    The first rule has the number ``kinds``, and rules use only earlier ones.
    """
    gap = -1
    flat = np.array([x for s in sequences for x in (*s, gap)], np.int64)
    rules: list[tuple] = []
    while len(flat) > 1:
        pairs = np.where((flat[:-1] != gap) & (flat[1:] != gap),
                         flat[:-1] * (kinds + len(rules)) + flat[1:], gap)
        found, uses = np.unique(pairs[pairs != gap], return_counts=True)
        if not len(uses) or uses.max() < _RULE_USES:
            break
        pair = found[uses.argmax()]
        at = np.flatnonzero(pairs == pair)
        # In a run of equal symbols, every second place overlaps the one before.
        run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
        parts = divmod(int(pair), kinds + len(rules))
        flat[at] = kinds + len(rules)
        flat = np.delete(flat, at + 1)
        rules.append(parts)
    ends = np.flatnonzero(flat == gap)
    return [part[part != gap].tolist() for part in np.split(flat, ends[:-1] + 1)], rules


def cheapest_edits(sequences: list[list[int]]) -> list[tuple[int, str]]:
    """Cost and edits (K, R, D, I) that make each sequence of kinds a sound conversation."""
    if not sequences:
        return []
    short, rules = compress(sequences, _KINDS)
    matrices = [turn_matrix(kind) for kind in range(_KINDS)]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    known: dict[tuple, tuple[int, str]] = {}
    for symbols in map(tuple, short):
        if symbols not in known:
            reached: Matrix = {(_START, _START): (0, "")}
            for symbol in symbols:
                reached = product(reached, matrices[symbol])
            best: Edits | None = None
            for (_, end), (cost, rope) in reached.items():
                for state, (more, inserted) in _insertions(end):
                    edits = (cost + more, (rope, inserted))
                    if state in (_START, _ASSISTANT) and _better(edits, best):
                        best = edits
            known[symbols] = best[0], "".join(letters(best[1]))
    return [known[tuple(symbols)] for symbols in short]


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The turns (role, text) after the edits."""
    state, rest, out = _START, iter(turns), []
    for letter in edits:
        role, text = (None, "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter == "K":
            state = _ROLES.index(role[0]) + 1
        else:
            state = _NEXT[state]
            role = _NAMES[state]
        out.append({"role": role, "text": text})
    return out


def find_faults(turns: list[tuple[str, str]]) -> tuple[list[int], list[int]]:
    """The kind of each turn, and numbers of blank, duplicate and truncated turns and of
    neighbours whose roles can't follow each other."""
    seen, kinds, faults = set(), [], [0, 0, 0, 0]
    for turn in turns:
        role, text = turn[0], turn[1].rstrip(_BLANKS)
        fault = 0 if not text else 1 if turn in seen else 2 if text[-1] not in ".!?" else None
        seen.add(turn)
        if fault is not None:
            faults[fault] += 1
        known = _ROLES.find(role[0]) if role else -1
        kinds.append(0 if fault in (0, 1) else
                     1 + 2 * (known if known >= 0 else len(_ROLES)) + (fault == 2))
    initials = [role[:1] for role, _ in turns]
    faults[3] = sum(a + b not in _SOUND_PAIRS for a, b in zip(initials, initials[1:]))
    return kinds, faults


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        talks = [[(t["role"], t["text"]) for t in turns] for turns in batch.column("turns").to_pylist()]
        kinds, faults = zip(*map(find_faults, talks)) if talks else ((), ())
        edits = cheapest_edits(list(kinds))
        repaired = [apply_edits(turns, audit) for turns, (_, audit) in zip(talks, edits)]
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"),
             *(pa.array([f[i] for f in faults], pa.int64()) for i in range(4)),
             pa.array([cost for cost, _ in edits], pa.int64()),
             pa.array([audit for _, audit in edits], pa.string()),
             pa.array(repaired, pa.list_(turn))],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
             "repaired"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of every conversation and mend it with the cheapest edits.

    ``turns``: conv_id, turn, role, text.  A turn is blank, a duplicate (role and text
    came before) or truncated (doesn't end in ``.!?``); the first of these counts.
    Keeping a turn (K) costs nothing, giving it another role (R) 2, deleting it (D) 3
    and inserting an empty one (I) 2; a truncated turn that stays adds 1.  Blank and
    duplicate turns must go.  Of equally cheap edits, the first in the alphabet count.

    Returns a row for each conv_id, null included: gaps (missing turn numbers), blank,
    duplicate, truncated, illegal (neighbours whose roles can't follow each other), cost,
    audit (the letters of the edits in order) and repaired (role and text of each turn).
    Null turns come first; turns of one number are ordered by role and text; a null role or text
    counts as one space.  Other columns are ignored.  A conversation is one value of
    the result, so it has to fit into a task's memory.
    """
    space = F.lit(" ")
    row = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                   F.coalesce("text", space).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    numbers = F.filter(F.col("turns.turn"), lambda n: n.isNotNull())
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    return (talks.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), "turns")
            .mapInArrow(_repair_batches, "conv_id long, gaps long, blank long, duplicate long, "
                                         "truncated long, illegal long, cost long, audit string, "
                                         "repaired array<struct<role: string, text: string>>"))
