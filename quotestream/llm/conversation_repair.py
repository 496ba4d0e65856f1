"""Repair the turns of conversations with the cheapest edits, and say which they were.

A sound conversation is empty, or an optional system turn and then one or more
pairs of user and assistant. Each turn is kept (K), given another role (R) or
deleted (D), and empty turns can be inserted (I) anywhere. The search goes through
the turns once and holds, for each role that can come last, the cheapest edits so
far; these histories share their beginnings (:mod:`quotestream.llm.edit_paths`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm.edit_paths import Path, comes_first

BLANKS = " \t\n\x0b\f\r"
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: The initial of the last turn ("" before the first), and the initials that can follow a sound beginning.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
_SCHEMA = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)
_BATCH_BYTES = 8 << 20


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, duplicate, truncated or none."""
    found, seen = [], set()
    for turn in turns:
        end = turn[1].rstrip(BLANKS)[-1:]
        found.append("blank" if not end else "duplicate" if turn in seen else "" if end in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest_edits(initials: list[str], found: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones, those whose letters sort first."""
    best: dict[str, tuple[int, Path]] = {"": (0, Path())}

    def offer(cells: dict[str, tuple[int, Path]], last: str, cost: int, before: Path, letter: str) -> None:
        old = cells.get(last)
        if old is None or cost <= old[0]:
            path = Path(before, letter)
            if old is None or cost < old[0] or comes_first(path, old[1]):
                cells[last] = cost, path

    def inserted(cells: dict[str, tuple[int, Path]]) -> None:
        for new in "ua":
            for last, (cost, path) in list(cells.items()):
                if new in FOLLOWERS[last]:
                    offer(cells, new, cost + INSERT, path, "I")

    inserted(best)
    for initial, fault in zip(initials, found, strict=True):
        cells: dict[str, tuple[int, Path]] = {}
        for last, (cost, path) in best.items():
            offer(cells, last, cost + DELETE, path, "D")
            if fault not in ("blank", "duplicate"):
                cost += TRUNCATED if fault else 0
                for new in FOLLOWERS[last]:
                    if new == initial:
                        offer(cells, new, cost, path, "K")
                    elif new in ROLES:
                        offer(cells, new, cost + RENAME, path, "R")
        inserted(cells)
        best = cells
    ends = [best[last] for last in ("", "a") if last in best]
    cost, path = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or (other_cost == cost and comes_first(other, path)):
            cost, path = other_cost, other
    return cost, path.letters()


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits."""
    done, rest = [], iter(turns)
    for letter in audit:
        role, text = next(rest) if letter != "I" else ("", "")
        if letter in "RI":
            role = ROLES["a" if done and done[-1][0][:1] == "u" else "u"]
        if letter != "D":
            done.append((role, text))
    return done


def _report(conv_id: int | None, places: list[int | None], turns: list[tuple[str, str]]) -> dict:
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(initials, found)
    known = {p for p in places if p is not None}
    return {
        "conv_id": conv_id,
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in edited(turns, audit)],
    }


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order to one row for each conversation; one conversation at a time is open."""
    done, size, key, conv_id, places, turns = [], 0, None, None, [], []
    for batch in batches:
        for group, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if group != key:
                if turns:
                    done.append(_report(conv_id, places, turns))
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(done, _SCHEMA)
                    done, size = [], 0
                key, conv_id, places, turns = group, row[0], [], []
            places.append(row[1])
            turns.append((row[2] or "", row[3] or ""))
            size += len(turns[-1][1]) + 100
    if turns:
        done.append(_report(conv_id, places, turns))
    yield pa.RecordBatch.from_pylist(done, _SCHEMA)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conv_id: counts of faults, cost and letters of the repair (audit), and the repaired turns.

    ``turns`` needs conv_id (long), turn, role and text. Turns go by ``turn``, nulls first; repeated ones by
    role and text. A role counts by its first letter. Columns: gaps (numbers missing between the first and last
    turn), blank, duplicate (role and text seen before), truncated (no ``.!?`` at the end), each turn counted by
    its first fault, illegal (neighbours in an order that no sound conversation has), cost, audit and repaired.

    Keeping costs 0, another role 3, deleting 4, inserting 3, and 3 more for each truncated turn that stays.
    Blank and duplicate turns must go. Null roles and texts count as empty; turns with a null conv_id make up
    one conversation. A conversation must fit into a task's memory, as it is one row of the result.
    With ``conversations``, each of its conv_ids has a row, without turns if it has none.
    """
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-(2**63))).alias("group"),
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"),
    )
    found = rows.repartition("group").sortWithinPartitions("group", "turn", "role", "text").mapInArrow(
        _repaired,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired array<struct<role: string, text: string>>",
    )
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").cast("long").alias("every")).distinct()
    whole = every.join(found, F.col("every").eqNullSafe(F.col("conv_id")), "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in found.columns[1:7]]
    none = F.array().cast(found.schema["repaired"].dataType)
    return whole.select(
        F.col("every").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired", none).alias("repaired")
    )
