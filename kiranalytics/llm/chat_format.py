"""Repair the roles of conversations at least cost and render them for training.

A legal conversation may open with a system turn, and then user and assistant
turns take turns, the user first. A dynamic program over the states of this
automaton decides for every turn whether it stays as it is, gets another role,
is merged into the turn before it, or needs an empty turn of the other side in
front. Among equally cheap repairs the one that comes first in ``STEPS`` is taken.

The result has a row for every row of the input, with the text it adds to the
rendered conversation. So a conversation of any length is never gathered in one
place: its turns are cut into runs that different tasks work on. Each run is
summed up by the least cost from every state to every other, and these small
tables settle the states in which the runs begin and end.

Turns are ordered by number (null last), role and text. A null or unknown role
can be relabelled at the price of a relabel, and a null text is empty. Rows
without a conversation id form one conversation. Repeated rows are turns of their
own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiranalytics.sources.storage import cut_lineage

ROLES = ("system", "user", "assistant")
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0

#: States: nothing yet, then the role of the last turn.
STATES = 4
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}


def _steps() -> list[tuple[int, int, int, float, str]]:
    """Every way to take a turn: state before, state after, inserted role (0: none), cost without relabelling, action."""
    out = []
    for before, after in NEXT.items():
        for role in after:
            out.append((before, role, 0, 0.0, "keep"))
    for role in (1, 2, 3):
        out.append((role, role, 0, MERGE, "merge"))
    for before, after in NEXT.items():
        for between in after:
            for role in NEXT[between]:
                if between != 1:
                    out.append((before, role, between, INSERT, "insert"))
    return out


STEPS = _steps()
_BEFORE, _AFTER = (np.array([s[i] for s in STEPS]) for i in (0, 1))
_COST = np.array([s[3] for s in STEPS])


def step_costs(role: int) -> np.ndarray:
    """Cost of every step for a turn whose given role is ``role`` (0: unknown)."""
    return _COST + np.where(_AFTER == role, 0.0, RELABEL)


def _table(roles: np.ndarray) -> np.ndarray:
    """Least cost from every state to every state over a run of turns."""
    cost = np.where(np.eye(STATES, dtype=bool), 0.0, np.inf)
    for role in roles:
        reached = cost[:, _BEFORE] + step_costs(role)
        cost = np.full((STATES, STATES), np.inf)
        np.minimum.at(cost.T, _AFTER, reached.T)
    return cost


def repair(roles: np.ndarray, begin: int = 0, end: int | None = None) -> list[int]:
    """Numbers of the cheapest steps for a run of turns, from state ``begin`` to ``end`` (None: any)."""
    cost = np.full(STATES, np.inf)
    cost[begin] = 0
    back = np.zeros((len(roles), STATES), np.int8)
    for i, role in enumerate(roles):
        reached = cost[_BEFORE] + step_costs(role)
        cost = np.full(STATES, np.inf)
        for step in range(len(STEPS) - 1, -1, -1):
            if reached[step] <= cost[_AFTER[step]]:
                cost[_AFTER[step]], back[i, _AFTER[step]] = reached[step], step
    state = int(np.argmin(cost)) if end is None else end
    steps = []
    for i in range(len(roles) - 1, -1, -1):
        steps.append(int(back[i, state]))
        state = int(_BEFORE[steps[-1]])
    return steps[::-1]


def _conversations(run: pa.Table) -> Iterator[tuple[int, int]]:
    """First and last + 1 row of every conversation in a run."""
    codes = run.column("conv").combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    new = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    yield from zip(new, np.append(new[1:], len(codes)))


def _edge_tables(run: pa.Table) -> pa.Table:
    """Cost tables of the first and the last conversation of a run, which other runs may share."""
    run = run.sort_by("place")
    roles, spans = run.column("known").to_numpy(), list(_conversations(run))
    edges = sorted({spans[0], spans[-1]})
    return pa.table({
        "conv": run.column("conv").take(pa.array([a for a, _ in edges])),
        "run": run.column("run").take(pa.array([a for a, _ in edges])),
        "cost": pa.array([_table(roles[a:b]).ravel() for a, b in edges], pa.list_(pa.float64())),
    })


def _settle(runs: pa.Table) -> pa.Table:
    """States in which each run of one conversation begins and ends."""
    runs = runs.sort_by("run")
    cost, back = np.where(np.arange(STATES) == 0, 0.0, np.inf), []
    for table in runs.column("cost").to_pylist():
        total = cost[:, None] + np.array(table).reshape(STATES, STATES)
        back.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    states = [int(cost.argmin())]
    for before in reversed(back):
        states.append(int(before[states[-1]]))
    states = pa.array(states[::-1], pa.int32())
    return pa.table({"conv": runs.column("conv"), "run": runs.column("run"), "begin": states[:-1], "end": states[1:]})


def _repair_run(run: pa.Table) -> pa.Table:
    run = run.sort_by("place")
    roles, begin, end = (run.column(c).to_pylist() for c in ("known", "begin", "end"))
    steps = []
    for a, b in _conversations(run):
        steps += repair(np.array(roles[a:b]), begin[a] or 0, end[a])
    return run.select(["conv", "turn", "role", "text", "known", "place"]).append_column("step", pa.array(steps, pa.int32()))


def format_chats(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    run_rows: int = 10_000,
) -> DataFrame:
    """One row per turn: the conversation, turn and role as given, place, new_role, action, inserted and rendered.

    ``action`` is keep, relabel, merge or insert, and ``inserted`` the role of an
    empty turn put in front. In the order of ``place``, the values of ``rendered`` make
    up the conversation: a turn opens with ``<|role|>``, and every text ends with a
    line feed. ``<|`` in a text becomes ``< |``, so that no text can open a turn.
    """
    known = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in ROLES]), F.lower(F.trim(role))), F.lit(0)).cast("int")
    rows = turns.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), known.alias("known"),
    ).withColumn("tie", F.monotonically_increasing_id())
    order = [F.asc("conv"), F.asc_nulls_last("turn"), F.asc("role"), F.asc("text"), F.asc("tie")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie").withColumn("place", F.monotonically_increasing_id())
    rows = cut_lineage(rows.withColumn("run", F.floor(F.col("place") / run_rows)), "chat-turns")

    kind = {c: rows.schema[c].dataType.simpleString() for c in rows.columns}
    tables = rows.select("conv", "known", "place", "run").groupBy("run").applyInArrow(
        _edge_tables, f"conv {kind['conv']}, run long, cost array<double>"
    )
    states = tables.groupBy("conv").applyInArrow(_settle, f"conv {kind['conv']}, run long, begin int, end int").alias("s")
    placed = rows.alias("r").join(
        states, F.col("r.conv").eqNullSafe(F.col("s.conv")) & (F.col("r.run") == F.col("s.run")), "left"
    ).select("r.*", "begin", "end")
    repaired = placed.groupBy("run").applyInArrow(
        _repair_run, ", ".join(f"{c} {kind[c]}" for c in ("conv", "turn", "role", "text", "known", "place")) + ", step int"
    )

    def of_step(values) -> Column:
        return F.get(F.array(*[F.lit(v) for v in values]), F.col("step"))

    names = (None, *ROLES)
    new_role, inserted = of_step([names[s[1]] for s in STEPS]), of_step([names[s[2]] for s in STEPS])
    action = of_step([s[4] for s in STEPS])
    relabelled = (action == "keep") & (of_step([s[1] for s in STEPS]) != F.col("known"))
    return repaired.select(
        F.col("conv").alias(conversation), F.col("turn").alias(turn), F.col("role").alias(role), "place",
        new_role.alias("new_role"), F.when(relabelled, "relabel").otherwise(action).alias("action"), inserted.alias("inserted"),
        F.concat(
            F.when(inserted.isNotNull(), F.concat(F.lit("<|"), inserted, F.lit("|>\n\n"))).otherwise(""),
            F.when(action == "merge", "").otherwise(F.concat(F.lit("<|"), new_role, F.lit("|>\n"))),
            F.replace("text", F.lit("<|"), F.lit("< |")), F.lit("\n"),
        ).alias("rendered"),
    )
