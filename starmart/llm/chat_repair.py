"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns by turns, ending with an assistant.  Turns are kept (K), given
another role (R), deleted (D), or inserted without text (I).

The edits are found by a Viterbi search over the role before the next turn.
Each state's best way so far is a path in a tree of edits.  Edits count what
refers to them: what no way uses any more is forgotten, and once all ways
share an edit it is final and leaves the tree, so a task holds only the turns
that are still open.  Of equally cheap ways the one whose letters come first
stays; both are compared in full, back to the edit where they part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import tables

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
# Initials that may follow each state; a state is the initial of the last role, "" at the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


class _Edit:
    """One edit of a way; ``turn`` is what it writes: letter, cost, role and text."""

    __slots__ = ("before", "depth", "turn", "uses")

    def __init__(self, before: _Edit | None, turn: tuple):
        self.before, self.turn, self.uses = before, turn, 0
        self.depth = 0
        if before is not None:
            self.depth = before.depth + 1
            before.uses += 1


def _release(edit: _Edit | None) -> None:
    while edit is not None:
        edit.uses -= 1
        if edit.uses:
            return
        edit = edit.before


def _comes_first(x: _Edit, x_letter: str, y: _Edit, y_letter: str) -> bool:
    """Whether the letters of way ``x`` and one more sort before those of way ``y`` and one more."""
    own, other = [x_letter], [y_letter]
    while x is not y:
        if x.depth >= y.depth:
            own.append(x.turn[0])
            x = x.before
        else:
            other.append(y.turn[0])
            y = y.before
    return own[::-1] < other[::-1]


class Repair:
    """The search over one conversation, fed with its turns in order."""

    def __init__(self):
        self.root = _Edit(None, ())
        self.root.uses = 1
        self.ways: dict[str, tuple[int, _Edit]] = {"": (0, self.root)}
        self._insert()

    def _insert(self) -> None:
        """Add ways that insert turns here, as long as that is cheaper or sorts first."""
        changed = True
        while changed:
            changed = False
            for state in list(self.ways):
                cost, edit = self.ways[state]
                for role in FOLLOWS[state]:
                    if role not in ROLES:
                        continue
                    old, total = self.ways.get(role), cost + INSERT
                    if old is None or total < old[0] or (total == old[0] and _comes_first(edit, "I", old[1].before, old[1].turn[0])):
                        new = _Edit(edit, ("I", INSERT, ROLES[role], ""))
                        new.uses = 1
                        self.ways[role] = (total, new)
                        if old is not None:
                            _release(old[1])
                        changed = True

    def add(self, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        """Take the next turn; returns the edits that have become final."""
        options: dict[str, tuple] = {}

        def offer(state: str, total: int, before: _Edit, turn: tuple) -> None:
            old = options.get(state)
            if old is None or total < old[0] or (total == old[0] and _comes_first(before, turn[0], old[1], old[2][0])):
                options[state] = (total, before, turn)

        first, extra = role[:1], UNFINISHED if fault == TRUNCATED else 0
        for state, (cost, edit) in self.ways.items():
            offer(state, cost + DELETE, edit, ("D", DELETE, None, None))
            if fault in (BLANK, DUPLICATE):
                continue
            for follower in FOLLOWS[state]:
                if follower == first:
                    offer(first, cost + extra, edit, ("K", extra, role, text))
                if follower in ROLES:
                    offer(follower, cost + REROLE + extra, edit, ("R", REROLE + extra, ROLES[follower], text))
        old = self.ways
        self.ways = {}
        for state, (total, before, turn) in options.items():
            edit = _Edit(before, turn)
            edit.uses = 1
            self.ways[state] = (total, edit)
        for _, edit in old.values():
            _release(edit)
        self._insert()
        # What may follow these two states may follow an assistant turn too, but for a system turn, deleted there.
        best = self.ways["a"][0]
        for state, more in (("", DELETE), ("s", 0)):
            if state in self.ways and self.ways[state][0] > best + more:
                _release(self.ways.pop(state)[1])
        return self._final(next(iter(self.ways.values()))[1]) if self.root.uses == 1 else iter(())

    def _final(self, edit: _Edit, everything: bool = False) -> Iterator[tuple]:
        """Cut the edits that all ways share, or all edits of one way, off the tree."""
        path = []
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        while path and (everything or self.root.uses == 1):
            self.root = path.pop()
            self.root.before = None
            yield self.root.turn
            if not path:
                return

    def finish(self) -> Iterator[tuple]:
        """The remaining edits of the best way."""
        (cost, edit), *others = (self.ways[s] for s in ENDS if s in self.ways)
        for total, other in others:
            if total < cost or (total == cost and _comes_first(other, "", edit, "")):
                cost, edit = total, other
        return self._final(edit, everything=True)


def _letters(text: str) -> Column:
    """The first character of a role."""
    return F.left(F.col(text), F.lit(1))


def inspect(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with their place in the conversation and first fault.

    Rows are ordered by turn (NULL first), then role and text.  A turn is blank
    without any character but white space, a duplicate if its role and text
    came before, and truncated if it does not end with a full stop, question
    or exclamation mark.  ``illegal`` marks a role that may not follow the one
    before.  A NULL role or text counts as empty.  Other columns are dropped.
    """
    said = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", said("role"), said("text")).repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order))
    rows = rows.withColumn("pair", F.concat(F.lag(_letters("role")).over(Window.partitionBy("conv_id").orderBy("place")), _letters("role")))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(copy > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    illegal = F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False)) & (F.col("place") > 1)
    return rows.select("conv_id", "turn", "role", "text", "place", fault.alias("fault"), illegal.alias("illegal"))


def repair(inspected: DataFrame) -> DataFrame:
    """The cheapest edits that make each inspected conversation sound.

    Returns one row per edit: conv_id, step (from 1, in order), edit, cost, and
    the role and text it leaves (NULL for a deleted turn).  Conversations are
    read in order, so none has to fit in memory.
    """

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, search, step = None, None, 0
        out: list[tuple] = []

        def note(found: Iterable[tuple]) -> None:
            nonlocal step
            for turn in found:
                step += 1
                out.append((current, step, *turn))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [[]] * 6
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
            out.clear()
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "step", "edit", "cost", "role", "text"])

        kind = None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, role, text, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "fault")), strict=True):
                if search is None or conv != current:
                    if search is not None:
                        note(search.finish())
                    current, search, step = conv, Repair(), 0
                note(search.add(role, text, fault))
            yield flush()
        if search is not None:
            note(search.finish())
            yield flush()

    schema = f"conv_id {inspected.schema['conv_id'].dataType.simpleString()}, step long, edit string, cost long, role string, text string"
    ordered = inspected.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "role", "text", "fault").mapInArrow(edits, schema)


def report(turns: DataFrame) -> DataFrame:
    """Faults and repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, gaps (turn numbers missing between the first and the
    last), the number of blank, duplicate and truncated turns and of illegal
    successions, the cost of the repair, audit (the letters of its edits) and
    repaired_sha256 (of the repaired turns, one ``role:text`` a line).
    """
    rows = tables.written(inspect(turns), tables.work_folder(turns, "chat-repair"), "inspected")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), count(BLANK), count(DUPLICATE), count(TRUNCATED), F.count_if("illegal").alias("illegal")
    )
    steps = F.array_sort(F.collect_list(F.struct("step", "edit", "role", "text")))
    repairs = repair(rows).groupBy("conv_id").agg(F.sum("cost").alias("cost"), steps.alias("steps"))
    left = F.filter("steps", lambda s: s["edit"] != "D")
    lines = F.transform(left, lambda s: F.concat(s["role"], F.lit(":"), s["text"]))
    repairs = repairs.select(
        F.col("conv_id").alias("repaired"),
        "cost",
        F.array_join(F.col("steps")["edit"], "").alias("audit"),
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )
    return faults.join(repairs, F.col("conv_id").eqNullSafe(F.col("repaired"))).drop("repaired")
