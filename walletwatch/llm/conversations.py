"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn. Turns may be kept, given another role, deleted or inserted; the cheapest
edits are found by depth-first branch and bound. The search keeps an explicit stack and an
incumbent, the best (cost, audit) so far. A prefix is given up when its cost and a lower bound
for the turns still to come cannot beat the incumbent, or when its table of the best prefixes
per place and role has a better one. An empty stack proves the incumbent.

Long conversations are searched in stretches, from each role a stretch can start after to
each it can end on; only the best way to each role is carried on, so the time grows with the
number of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletwatch.llm.packing import pa_type

#: White space; other characters count as content.
BLANKS = " \t\n\v\f\r"

#: Turns searched together.
STRETCH = 12

#: Role initials that may follow the last turn ("" before the first), with those a conversation may end on.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, INSERT: 2, REROLE: 2, DELETE: 3}
TRUNCATED_COST = 1


class Turn(NamedTuple):
    role: str
    text: str
    fault: str  # blank, duplicate, truncated or none: the first that holds


#: Cost and audit; the smaller is the better.
Best = tuple[int, str]


def with_faults(turns: list[tuple[str, str]]) -> list[Turn]:
    seen, out = set(), []
    for role, text in turns:
        shown = text.rstrip(BLANKS)
        fault = "" if shown[-1:] in tuple(".!?") else "truncated"
        if not shown:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        seen.add((role, text))
        out.append(Turn(role, text, fault))
    return out


def steps(turn: Turn | None, last: str) -> Iterator[tuple[str, int, str]]:
    """Edits after a turn with the initial ``last``: letter, cost and new last initial. ``turn`` is None after the final one."""
    following = NEXT[last][-1]  # a user's or an assistant's turn, the only ones that can be made
    if turn is not None:
        extra = TRUNCATED_COST if turn.fault == "truncated" else 0
        if turn.fault not in ("blank", "duplicate"):
            if turn.role[:1] and turn.role[0] in NEXT[last]:
                yield KEEP, extra, turn.role[0]
            yield REROLE, COSTS[REROLE] + extra, following
        yield DELETE, COSTS[DELETE], last
    yield INSERT, COSTS[INSERT], following


def cheapest_edits(turns: list[Turn], start: str = "", ends: tuple[str, ...] = ENDS) -> Best | None:
    """The cheapest edits that lead from the initial ``start`` to one of ``ends``; ties go to the least audit."""
    bound = [0]  # of the turns from a place on, whatever comes before them
    for turn in reversed(turns):
        own = {"blank": COSTS[DELETE], "duplicate": COSTS[DELETE], "truncated": TRUNCATED_COST}.get(turn.fault, 0)
        bound.append(bound[-1] + own)
    bound.reverse()
    incumbent: Best | None = None
    best: dict[tuple[int, str], Best] = {}
    stack = [(0, start, 0, "")]
    while stack:
        place, last, cost, audit = stack.pop()
        if incumbent is not None and (cost + bound[place], audit) >= incumbent:
            continue
        if (place, last) in best and best[place, last] <= (cost, audit):
            continue
        best[place, last] = cost, audit
        if place == len(turns) and last in ends:
            incumbent = cost, audit  # whatever is inserted now costs more
            continue
        turn = turns[place] if place < len(turns) else None
        found = sorted(((step, letter, then) for letter, step, then in steps(turn, last)), reverse=True)
        stack += [(place + (letter != INSERT), then, cost + step, audit + letter) for step, letter, then in found]
    return incumbent


def repair(turns: list[Turn]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and the repaired turns of a whole conversation."""
    reached: dict[str, Best] = {"": (0, "")}
    for at in range(0, max(len(turns), 1), STRETCH):
        stretch, final = turns[at : at + STRETCH], at + STRETCH >= len(turns)
        following: dict[str, Best] = {}
        for start, (cost, audit) in reached.items():
            for ends in [ENDS] if final else [(end,) for end in NEXT]:
                found = cheapest_edits(stretch, start, ends)
                if found is not None:
                    whole = cost + found[0], audit + found[1]
                    following[ends[0]] = min(following.get(ends[0], whole), whole)
        reached = following
    (cost, audit), = reached.values()
    repaired, rest, last = [], iter(turns), ""
    for letter in audit:
        turn = next(rest) if letter != INSERT else Turn("", "", "")
        if letter == DELETE:
            continue
        role = turn.role if letter == KEEP else ROLES[NEXT[last][-1]]
        repaired.append((role, turn.text))
        last = role[0]
    return cost, audit, repaired


RESULT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"


def repair_conversations(df: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Repair every conversation of a table of turns (``id_col``, ``turn``, ``role``, ``text``), one row each.

    Columns: ``id_col``; ``gaps``, missing turn numbers between the first and the last; ``blank``,
    ``duplicate`` and ``truncated``, turns by their first fault; ``illegal``, neighbours whose roles
    do not follow one another; ``cost`` and ``audit``, the edits' initials; and ``repaired``, the turns
    that result.

    Turns are taken by ``turn``, NULLs first, and by role and text where it repeats. A NULL role or text
    counts as one space. A role counts by its first letter; one without any fits nowhere. Blank and repeated turns must go. Turns without
    a conversation's id form one of their own; other columns are ignored. A conversation is held by
    one task, like the row it becomes; what the search itself needs does not grow with it.
    """
    turns = df.select(F.col(id_col).alias("key"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    numbered = turns.groupBy("key", "turn").agg(F.lit(1).alias("one")).groupBy("key")
    gaps = numbered.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    results = T.StructType.fromDDL(RESULT)
    schema = T.StructType([T.StructField("key", df.schema[id_col].dataType), *results.fields])
    kinds = [pa_type(T.StructType([field])) for field in schema]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = []
        for key, own in groupby(rows, key=itemgetter(0)):
            found = with_faults([row[1:] for row in own])
            initials = [turn.role[:1] for turn in found]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            faults = [turn.fault for turn in found]
            cost, audit, repaired = repair(found)
            shown = [{"role": role, "text": text} for role, text in repaired]
            out.append((key, *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")), illegal, cost, audit, shown))
            if len(out) == 500:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), kinds)), names=schema.names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), kinds)), names=schema.names)

    ordered = turns.repartition("key").sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "text")
    solved = ordered.select("key", "role", "text").mapInArrow(solve, schema)
    joined = solved.join(gaps.withColumnRenamed("key", "gap_key"), F.col("key").eqNullSafe(F.col("gap_key")))
    return joined.select(F.col("key").alias(id_col), "gaps", *results.names)
