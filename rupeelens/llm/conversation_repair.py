"""Finds faulty turns in conversations and repairs them with the cheapest edits.

A well-formed conversation may open with a system turn and then alternates
between user and assistant, ending with the assistant; or it is empty. Edits
keep a turn, delete it, give it the role of user or assistant, or insert a turn
without text. Blank and repeated turns must go.

The cheapest edits are the least path through a graph without cycles: from each
turn and role so far to the next. A path's weight is one whole number. Its high
digits are the cost. Its low digits are the letters of the edits in order, one
digit each, with zeros after the last. So the plain minimum of two numbers
finds the lower cost and, where costs are equal, the edits that come first in
the alphabet.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\n\v\f\r"
_KEEP, _DELETE, _REROLE, _INSERT, _CUT_OFF = 0, 2, 1, 5, 5  # costs; the last one is for staying cut off
_LETTERS = "\0DIKR"  # digit -> letter; zero ends the edits
_BITS = 3
_OPEN, _SYSTEM, _USER, _ASSISTANT = range(4)  # the last role so far
_NEXT = {_OPEN: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}


def _may_follow(last: int, role: int | None) -> bool:
    return role == _NEXT[last] or (last == _OPEN and role == _SYSTEM)


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and letters (D, I, K, R) of the best edits, from each turn's first letter of the role and its fault."""
    places = 2 * len(initials) + 4  # more than any cheapest edits need
    cost_at = _BITS * places
    letters = (1 << cost_at) - 1

    def before(edit: str, cost: int, rest: int) -> int:
        """Weight of ``rest`` with one more edit in front: its letters move one place down."""
        first = _LETTERS.index(edit) << cost_at - _BITS
        return (rest >> cost_at) + cost << cost_at | first | (rest & letters) >> _BITS

    def with_inserts(weights: list[int]) -> list[int]:
        for _ in range(2):  # two inserted turns lead from any role to any other
            weights = [min(w, before("I", _INSERT, weights[_NEXT[last]])) for last, w in enumerate(weights)]
        return weights

    no_end = _INSERT * places << cost_at
    weights = with_inserts([0, no_end, no_end, 0])
    for initial, fault in zip(reversed(initials), reversed(faults)):
        role, staying = _INITIALS.get(initial), _CUT_OFF * (fault == "truncated")
        here = []
        for last, rest in enumerate(weights):
            choices = [before("D", _DELETE, rest)]
            if fault not in ("blank", "duplicate"):
                choices.append(before("R", _REROLE + staying, weights[_NEXT[last]]))
                if _may_follow(last, role):
                    choices.append(before("K", _KEEP + staying, weights[role]))
            here.append(min(choices))
        weights = with_inserts(here)
    best = weights[_OPEN]
    digits = (best >> place & 7 for place in range(cost_at - _BITS, -1, -_BITS))
    return best >> cost_at, "".join(_LETTERS[digit] for digit in digits if digit)


def edited_turns(initials: list[str], edits: str) -> list[dict]:
    """What the edits leave: the number of each turn (null: inserted) and its new role (null: as it was)."""
    turns, row, last = [], 0, _OPEN
    for edit in edits:
        if edit != "D":
            last = _INITIALS[initials[row]] if edit == "K" else _NEXT[last]
            turns.append({"row": None if edit == "I" else row, "role": None if edit == "K" else _ROLES[last]})
        row += edit != "I"
    return turns


_PLAN = "struct<illegal: long, cost: long, audit: string, kept: array<struct<row: int, role: string>>>"


def _plan(initials: pa.Array, faults: pa.Array) -> pa.Array:
    plans = []
    for roles, its_faults in zip(initials.to_pylist(), faults.to_pylist()):
        cost, audit = cheapest_edits(roles, its_faults)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        plans.append({"illegal": illegal, "cost": cost, "audit": audit, "kept": edited_turns(roles, audit)})
    kept = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))
    return pa.array(plans, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("kept", kept)]))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``rows`` (conv_id, turn, role, text): its faults, the edits and the repaired turns.

    Turns are taken in order of ``turn``, null first; equal ones by role and text.
    Null roles and texts count as empty. A turn has one fault at most: blank (no
    text but white space), duplicate (role and text were there before), or
    truncated (the text doesn't end with a full stop, exclamation or question mark).

    Columns: gaps (missing numbers between the first and the last ``turn``),
    blank, duplicate, truncated, illegal (neighbours whose roles can't follow each
    other), cost, audit (one letter per edit: Keep, Delete, Rerole, Insert) and
    repaired, an array of role and text.
    """
    text = F.coalesce("text", F.lit(""))
    by_conversation = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text")).repartition("conv_id")
    last_sign = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    occurrence = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = F.when(last_sign == "", "blank").when(occurrence > 1, "duplicate").when(~last_sign.isin(".", "!", "?"), "truncated")
    counts = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "fault")))
    found = (
        by_conversation.withColumn("fault", fault)
        .groupBy("conv_id")
        .agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *counts, turns.alias("turns"))
    )
    initials = F.transform("turns", lambda t: F.left(t["role"], F.lit(1)))
    planned = found.withColumn("plan", F.arrow_udf(_plan, _PLAN)(initials, F.col("turns.fault")))

    def turn(kept):
        was = F.get("turns", kept["row"])
        return F.struct(F.coalesce(kept["role"], was["role"]).alias("role"), F.coalesce(was["text"], F.lit("")).alias("text"))

    return planned.select(
        *("conv_id", "gaps", "blank", "duplicate", "truncated", "plan.illegal", "plan.cost", "plan.audit"),
        F.transform("plan.kept", turn).alias("repaired"),
    )
