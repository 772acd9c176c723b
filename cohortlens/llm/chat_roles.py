"""Least-cost repair of conversation roles, and the chat template around the turns.

A legal conversation is a walk through an automaton of roles: an optional system turn, then user and
assistant in turn, with tool results after the assistant. Recorded conversations break these rules.
For each turn the repair may keep its role, relabel it, merge it into the turn before, or insert an
empty turn before it; dynamic programming picks the choices with the least total cost.

One turn acts on the costs of ending in each role as a small matrix under (min, +), and such matrices
multiply. So a conversation of any length can be spread over tasks: each task reduces its part to one
matrix, the few parts are chained, and every task then settles its own turns between known ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stored import stored

ROLES = ("system", "user", "assistant", "tool")
START = 4
LEGAL = {(START, 0), (START, 1), (0, 1), (1, 2), (2, 1), (2, 3), (3, 2)}
ENDS = (1, 2)
MERGE, INSERT, RELABEL, GUESS = 1, 2, 3, 1  # GUESS: a role for a turn that has none
OTHER_NAMES = {"human": 1, "prompter": 1, "bot": 2, "gpt": 2, "model": 2, "ai": 2, "function": 3, "developer": 0}
_FAR = 10**9


def _steps() -> tuple[np.ndarray, dict[tuple[int, int], int]]:
    """Cost of having role ``b`` after role ``a``, and the role inserted between them if any."""
    cost, inserted = np.full((5, 4), _FAR), {}
    for a in range(5):
        for b in range(4):
            between = [m for m in range(4) if (a, m) in LEGAL and (m, b) in LEGAL]
            if (a, b) in LEGAL:
                cost[a, b] = 0
            elif a == b:
                cost[a, b] = MERGE
            elif between:
                cost[a, b], inserted[a, b] = INSERT, between[0]
    return cost, inserted


STEP, INSERTED = _steps()


def role_number(role: str | None) -> int:
    """Number of a role by its name or a common other name; -1 if it has none."""
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES else OTHER_NAMES.get(name, -1)


def turn_matrix(role: int) -> np.ndarray:
    """(min, +) matrix of one turn, over the four roles and the start."""
    label = np.full(4, GUESS if role < 0 else RELABEL)
    if role >= 0:
        label[role] = 0
    matrix = np.full((5, 5), _FAR)
    matrix[:, :4] = np.minimum(_FAR, STEP + label)
    return matrix


_TURNS = {r: turn_matrix(r) for r in range(-1, 4)}


def chain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.minimum(_FAR, (a[:, :, None] + b[None]).min(1))


def best_path(roles: list[int], entry: int, end: int | None) -> tuple[list[int], int]:
    """Roles given to the turns, entering from ``entry`` and ending in ``end`` (None: any legal end);
    equal costs go to the earlier role in ``ROLES``."""
    costs, back = np.full(5, _FAR), []
    costs[entry] = 0
    for role in roles:
        paths = costs[:, None] + _TURNS[role]
        back.append(paths.argmin(0))
        costs = np.minimum(_FAR, paths.min(0))
    now = end if end is not None else min(ENDS, key=lambda r: (costs[r], r))
    total, path = int(costs[now]), []
    for step in reversed(back):
        path.append(int(now))
        now = step[now]
    return path[::-1], total


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its place in the repaired chat.

    Adds ``position`` (order of the rows); ``role_out``; ``action``: keep, relabel, merge, or repeat for a
    row that equals the one before it and is left out; ``inserted``, the role of an empty turn put before
    it; ``cost``; and ``rendered``, its piece of the chat template. The pieces of a conversation by
    ``position`` are its whole text.

    Turns are ordered by number (null last), then role and text. A null text is an empty turn, unknown
    roles are guessed, a turn without ``conv_id`` is a conversation of its own, and template marks inside
    texts are broken up. Other columns are ignored.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]
    placed = stored(turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("part", F.spark_partition_id())
                    .withColumn("position", F.monotonically_increasing_id()), "ordered-turns")
    # Only the first and the last conversation of a part can go on in another.
    ends = placed.groupBy("part").agg(F.array_distinct(F.array(F.min("conv_id"), F.max("conv_id"))).alias("ends"))
    spread = (ends.select(F.explode("ends").alias("conv_id")).where("conv_id is not null")
              .groupBy("conv_id").count().where("count > 1").select("conv_id"))
    pieces = (placed.join(F.broadcast(spread), "conv_id").groupBy("conv_id", "part")  # at most two a part
              .applyInArrow(_piece_matrix, "conv_id long, part int, matrix array<long>").collect())
    known = _link_pieces([(p["conv_id"], p["part"], p["matrix"]) for p in pieces])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        ready: list[tuple] = []
        conversation = lambda r: (r["part"], r["conv_id"], r["position"] if r["conv_id"] is None else None)
        for (part, conv, _), group in groupby(rows, conversation):
            ready += _settled(list(group), *known.get((conv, part), (START, None, True)))
            if len(ready) >= 5000:
                yield _batch(ready)
                ready = []
        if ready:
            yield _batch(ready)

    return (placed.repartition("part").sortWithinPartitions("position")
            .mapInArrow(settle, ", ".join(f"{name} {kind}" for name, kind, _ in _OUT)))


_OUT = [("conv_id", "long", pa.int64()), ("turn", "long", pa.int64()), ("role", "string", pa.string()),
        ("text", "string", pa.string()), ("position", "long", pa.int64()), ("role_out", "string", pa.string()),
        ("action", "string", pa.string()), ("inserted", "string", pa.string()), ("cost", "int", pa.int32()),
        ("rendered", "string", pa.string())]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, _, kind) in zip(zip(*rows), _OUT)],
                                      names=[name for name, *_ in _OUT])


def _repeats(rows: list[dict]) -> list[bool]:
    return [i > 0 and all(row[c] == rows[i - 1][c] for c in ("turn", "role", "text")) for i, row in enumerate(rows)]


def _piece_matrix(piece: pa.Table) -> pa.Table:
    """One part of a conversation as a single matrix."""
    rows = piece.sort_by("position").to_pylist()
    turns = [_TURNS[role_number(row["role"])] for row, repeat in zip(rows, _repeats(rows)) if not repeat]
    return pa.table({"conv_id": [rows[0]["conv_id"]], "part": pa.array([rows[0]["part"]], pa.int32()),
                     "matrix": [reduce(chain, turns).ravel().tolist()]})


def _link_pieces(pieces: list[tuple[int, int, list[int]]]) -> dict[tuple[int, int], tuple[int, int, bool]]:
    """Role before each piece, role at its end, and whether the conversation ends there."""
    known = {}
    for conv, group in groupby(sorted(pieces), key=lambda p: p[0]):
        group = list(group)
        costs, back = np.full(5, _FAR), []
        costs[START] = 0
        for *_, flat in group:
            paths = np.minimum(_FAR, costs[:, None] + np.array(flat).reshape(5, 5))
            back.append(paths.argmin(0))
            costs = paths.min(0)
        end = min(ENDS, key=lambda r: (costs[r], r))
        for (_, part, _), step in zip(reversed(group), reversed(back)):
            known[conv, part] = int(step[end]), int(end), part == group[-1][1]
            end = step[end]
    return known


def _settled(rows: list[dict], entry: int, end: int | None, last: bool) -> list[tuple]:
    repeats = _repeats(rows)
    path = iter(best_path([role_number(r["role"]) for r, repeat in zip(rows, repeats) if not repeat], entry, end)[0])
    before, out = entry, []
    for row, repeat in zip(rows, repeats):
        given = tuple(row[c] for c in ("conv_id", "turn", "role", "text", "position"))
        if repeat:
            out.append((*given, ROLES[before], "repeat", None, 0, ""))
            continue
        role, now = role_number(row["role"]), next(path)
        merged, between = before == now, INSERTED.get((before, now))
        piece = "" if before == START else "\n" if merged else "<|end|>\n"
        if between is not None:
            piece += f"<|{ROLES[between]}|>\n<|end|>\n"
        if not merged:
            piece += f"<|{ROLES[now]}|>\n"
        out.append((*given, ROLES[now], "merge" if merged else "keep" if role == now else "relabel",
                    None if between is None else ROLES[between], int(_TURNS[role][before, now]),
                    piece + (row["text"] or "").replace("<|", "< |")))
        before = now
    if last:
        out[-1] = (*out[-1][:-1], out[-1][-1] + "<|end|>\n")
    return out
