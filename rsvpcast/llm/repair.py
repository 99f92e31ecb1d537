"""Repairs damaged conversations with the fewest edits.

A conversation should be empty, or an optional system turn and then pairs of a user and an
assistant turn. Rows are kept, given another role, or deleted, and empty turns inserted. The
cheapest sequence of edits is found by branch and bound.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpcast.llm.common import WORD_BREAK

# Role initials that may follow after the start (0), a system, a user and an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLES = {1: "system", 2: "user", 3: "assistant"}
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# What a valid continuation may cost beyond the bound, which leaves open where it starts: two inserted turns.
SLACK = 2 * INSERT


def following(state: int) -> int:
    """The state after the user or assistant turn that has to come next."""
    return NEXT[state].get("u") or NEXT[state]["a"]


def suffix_bounds(initials: list[str], faults: list[str | None]) -> np.ndarray:
    """At ``i``, a cost that no repair of the rows from ``i`` on can be below, whatever precedes them."""
    bounds = np.zeros(len(initials) + 1, dtype=np.int64)
    cost = [0 if s in COMPLETE else INSERT * (2 if s == 1 else 1) for s in range(4)]
    for i in range(len(initials) - 1, -1, -1):
        late = TRUNCATED if faults[i] == "truncated" else 0
        options = [[DELETE + cost[s]] for s in range(4)]
        if faults[i] not in ("blank", "duplicate"):
            for s in range(4):
                options[s].append(RENAME + late + cost[following(s)])
                if initials[i] in NEXT[s]:
                    options[s].append(late + cost[NEXT[s][initials[i]]])
        cost = [min(o) for o in options]
        for _ in range(2):
            cost = [min(cost[s], INSERT + cost[following(s)]) for s in range(4)]
        bounds[i] = min(cost)
    return bounds


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair; of equally cheap ones, that with the least audit.

    The audit has a letter per edit, in order: Delete, Insert, Keep, Rename. Branches are
    explored depth first in the order of their letters, so a later way to the same place is
    only better if it costs less.
    """
    bounds, n = suffix_bounds(initials, faults), len(initials)
    best, audit = int(bounds[0]) + SLACK + 1, ""
    reached: dict[tuple[int, int], int] = {}
    letters: list[str] = []
    stack = [(0, 0, 0, 0, "")]
    while stack:
        i, state, cost, depth, letter = stack.pop()
        if cost + bounds[i] >= best or reached.get((i, state), best) <= cost:
            continue
        reached[i, state] = cost
        del letters[max(depth - 1, 0):]
        letters.append(letter)
        if i == n and state in COMPLETE:
            best, audit = cost, "".join(letters)
            continue
        branches = []
        if i < n:
            branches.append((i + 1, state, cost + DELETE, "D"))
        branches.append((i, following(state), cost + INSERT, "I"))
        if i < n and faults[i] not in ("blank", "duplicate"):
            late = TRUNCATED if faults[i] == "truncated" else 0
            if initials[i] in NEXT[state]:
                branches.append((i + 1, NEXT[state][initials[i]], cost + late, "K"))
            branches.append((i + 1, following(state), cost + late + RENAME, "R"))
        stack.extend((*b[:3], depth + 1, b[3]) for b in reversed(branches))
    return best, audit


def apply_edits(audit: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    """The turns that the edits of ``audit`` leave."""
    turns, state, i = [], 0, 0
    for letter in audit:
        if letter != "D":
            state = NEXT[state][roles[i][:1]] if letter == "K" else following(state)
            turns.append({"role": roles[i] if letter == "K" else ROLES[state], "text": "" if letter == "I" else texts[i]})
        i += letter != "I"
    return turns


REPAIR = "struct<cost:long,audit:string,turns:array<struct<role:string,text:string>>>"


def repaired(roles: pd.Series, texts: pd.Series, faults: pd.Series) -> pd.DataFrame:
    """Cheapest edits of conversations and the turns they leave."""
    rows = []
    for role, text, fault in zip(roles, texts, faults):
        cost, audit = cheapest_edits([r[:1] for r in role], list(fault))
        rows.append((cost, audit, apply_edits(audit, list(role), list(text))))
    return pd.DataFrame(rows, columns=["cost", "audit", "turns"])


def with_faults(rows: DataFrame) -> DataFrame:
    """``rows`` with ``fault`` (blank, duplicate, truncated or null) and ``copy``, 1 for the first of equal rows.

    A row is a duplicate if its conversation has the same role and text before it.
    """
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    counted = rows.withColumn("copy", F.row_number().over(same))
    return counted.withColumn("fault", F.when(blank, "blank").when(F.col("copy") > 1, "duplicate")
                           .when(~last.isin(".", "!", "?"), "truncated"))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the ``turns`` they leave.

    ``rows`` has conv_id, turn, role and text; other columns are not read. Null roles and texts count as
    one space. Rows go by turn, null turns first; rows of one turn by role and text. ``gaps`` counts turn
    numbers missing between the least and the greatest, ``illegal`` neighbours whose roles may not follow
    each other. A conversation is one value of the result, so its texts have to fit into a task.
    """
    space = F.lit(" ")
    given = rows.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    found = with_faults(given).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "copy", "fault"))).alias("rows"))
    # array_sort puts null turns first, as structs compare field by field.
    numbers = F.array_compact(F.array_distinct("rows.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    initials = F.transform("rows.role", lambda r: F.substring(r, 1, 1))
    after = F.zip_with(F.slice(initials, 1, F.size(initials) - 1), F.slice(initials, 2, F.size(initials)), lambda a, b: F.concat(a, b))

    def count(fault: str):
        return F.size(F.filter("rows.fault", lambda f: f == fault)).cast("long").alias(fault)

    counted = found.select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *[count(f) for f in ("blank", "duplicate", "truncated")],
        F.size(F.filter(after, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.pandas_udf(repaired, REPAIR)("rows.role", "rows.text", "rows.fault").alias("repair"))
    return counted.select("*", "repair.*").drop("repair")
