"""Give conversations the order of roles that chat training needs.

A repaired conversation is empty, or has pairs of a user's and an assistant's
message after at most one system message.  Messages are kept, given another
role, deleted, or inserted without text; of all edits that lead to such an
order, the cheapest are chosen.

Spark brings each conversation together and sorts it by turn.  One pass then
carries the cheapest edits so far for each role that the last message can
have, with a number per message that says how they were reached.  At the end
of a conversation these numbers are followed back.  One that is longer than a
few batches waits in a temporary file of its task, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: What the messages that stay end with so far, and what may come next.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = np.array(["", "system", "user", "assistant"], dtype=object)
NEXT = (USER, USER, ASSISTANT, USER)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Inserted messages that make an end of each of these.
TO_END = (0, 2, 1, 0)

#: A path that costs this much more than the cheapest can't win: at most two
#: more edits let the cheapest continue in the same way.
HOPELESS = 7

EDITS = "DIKR"
FINE, CUT_OFF, UNWANTED = range(3)

#: Pieces of an unfinished conversation that stay in memory.
IN_MEMORY = 4

EDITED = (
    "conv_id string, step bigint, edit string, cost int, role string, text string, turn string, old_role string, fault string"
)
SUMMARY = (
    "conv_id string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)

#: The states that can still win, by the order of their edits as text, each
#: with what it costs more than the cheapest.
Paths = tuple[tuple[int, int], ...]
#: Edits with the state each leads to, as ``4 * edit + state``, last one first.
Codes = tuple[int, ...]


class Spool:
    """A list whose later items are kept in a temporary file."""

    def __init__(self) -> None:
        self._items: list = []
        self._file = None

    def append(self, item) -> None:
        if len(self._items) >= IN_MEMORY:
            self._file = self._file or tempfile.TemporaryFile()
            place = self._file.seek(0, 2)
            pickle.dump(item, self._file)
            item = place
        self._items.append(item)

    def __len__(self) -> int:
        return len(self._items)

    def __getitem__(self, i: int):
        if i < IN_MEMORY:
            return self._items[i]
        self._file.seek(self._items[i])
        return pickle.load(self._file)


def _inserted(state: int, count: int) -> tuple[int, Codes]:
    codes: Codes = ()
    for _ in range(count):
        state = NEXT[state]
        codes = (4 * EDITS.index("I") + state, *codes)
    return state, codes


@cache
def _after(paths: Paths, role: int, fault: int) -> tuple[Paths, dict[int, tuple[int, Codes]]]:
    """The paths after one more message, and for each state that they reach
    the state before and the edits since.

    Edits before a message end with its own, so that no path's text begins
    with another's, and their order never changes later.
    """
    best: dict[int, tuple] = {}
    for rank, (before, so_far) in enumerate(paths):
        for count in range(3):
            state, codes = _inserted(before, count)
            choices = [("D", state, DELETE)]
            if fault != UNWANTED:
                late = TRUNCATED if fault == CUT_OFF else 0
                choices.append(("R", NEXT[state], REROLE + late))
                if role == NEXT[state] or (role == SYSTEM and state == NOTHING):
                    choices.append(("K", role, late))
            for edit, reached, cost in choices:
                order = (so_far + count * INSERT + cost, rank, "I" * count + edit)
                if reached not in best or order < best[reached][0]:
                    best[reached] = (order, before, (4 * EDITS.index(edit) + reached, *codes))
    least = min(order[0] for order, *_ in best.values())
    by_text = sorted((order[1:], state, order[0] - least) for state, (order, *_) in best.items())
    paths = tuple((state, more) for _, state, more in by_text if more <= HOPELESS)
    return paths, {state: (before, codes) for state, (_, before, codes) in best.items()}


def _end(paths: Paths) -> tuple[int, Codes]:
    """The state in which the cheapest edits leave the last message, and the
    messages inserted after it."""
    *_, state = min((cost + INSERT * TO_END[state], rank, state) for rank, (state, cost) in enumerate(paths))
    return state, _inserted(state, TO_END[state])[1]


class Steps:
    """Numbers for the steps of ``_after`` that occur, which are few."""

    def __init__(self) -> None:
        self._paths: list[Paths] = [((NOTHING, 0),)]
        self._numbers: dict[tuple[int, int, int], int] = {}
        self.leads_to: list[int] = []
        self.back: list[dict[int, tuple[int, Codes]]] = []

    def take(self, paths: int, role: int, fault: int) -> int:
        number = self._numbers.get((paths, role, fault))
        if number is None:
            after, back = _after(self._paths[paths], role, fault)
            if after not in self._paths:
                self._paths.append(after)
            number = self._numbers[paths, role, fault] = len(self.back)
            self.leads_to.append(self._paths.index(after))
            self.back.append(back)
        return number

    def end(self, number: int) -> tuple[int, Codes]:
        return _end(self._paths[self.leads_to[number]])


def _trace(held: Spool, steps: Steps) -> Spool:
    """The edits of whole conversations, piece by piece, last piece first:
    codes, and how many belong to each message."""
    traced, state, at_end = Spool(), NOTHING, True
    for i in reversed(range(len(held))):
        rows, numbers = held[i]
        codes: list[int] = []
        sizes: list[int] = []
        for number, first in zip(reversed(numbers), reversed(rows["first"].tolist())):
            before = len(codes)
            if at_end:
                state, inserted = steps.end(number)
                codes.extend(inserted)
            state, edits = steps.back[number][state]
            codes.extend(edits)
            sizes.append(len(codes) - before)
            at_end = first
        traced.append((np.array(codes[::-1], dtype=np.int8), np.array(sizes[::-1])))
    return traced


def _apply(held: Spool, steps: Steps) -> Iterator[pd.DataFrame]:
    """The edited messages of whole conversations."""
    traced, done = _trace(held, steps), 0
    for i in range(len(held)):
        rows, codes, sizes = held[i][0], *traced[len(held) - 1 - i]
        edited = rows.take(np.repeat(np.arange(len(rows)), sizes)).reset_index(drop=True)
        edit, role = np.array(list(EDITS), dtype=object)[codes // 4], ROLES[codes % 4]
        inserted, new_role = edit == "I", (edit == "I") | (edit == "R")
        begins = np.zeros(len(codes), dtype=bool)
        begins[np.cumsum(sizes) - sizes] = rows["first"]
        place = np.arange(len(codes))
        step = place + 1 - np.maximum.accumulate(np.where(begins, place, -done))
        done = int(step[-1])
        late = np.where((edited["fault"] == "truncated") & (edit != "D") & ~inserted, TRUNCATED, 0)
        yield pd.DataFrame({
            "conv_id": edited["conv_id"],
            "step": step,
            "edit": edit,
            "cost": late + np.select([edit == "D", edit == "R", inserted], [DELETE, REROLE, INSERT], 0),
            "role": np.where(new_role, role, edited["role"]),
            "text": np.where(inserted, "", edited["text"]),
            **{new: np.where(inserted, None, edited[old]) for new, old in (("turn", "turn"), ("old_role", "role"), ("fault", "fault"))},
        })


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits for rows sorted by conversation and turn; ``first`` marks where
    a conversation begins."""
    steps, held, paths = Steps(), Spool(), 0
    kinds = {"blank": UNWANTED, "duplicate": UNWANTED, "truncated": CUT_OFF}
    for batch in batches:
        begins = np.flatnonzero(batch["first"])
        cut = int(begins[-1]) if len(begins) else 0
        for piece, closes in ((batch[:cut], True), (batch[cut:], False)):
            if not closes and len(begins) and len(held):
                yield from _apply(held, steps)
                held = Spool()
            if not len(piece):
                continue
            numbers = array("H")
            for first, role, fault in zip(piece["first"], piece["role"], piece["fault"]):
                number = steps.take(0 if first else paths, INITIALS.get((role or " ")[0], NOTHING), kinds.get(fault, FINE))
                paths = steps.leads_to[number]
                numbers.append(number)
            held.append((piece, numbers))
    if len(held):
        yield from _apply(held, steps)


def _fault(text: Column, repeated: Column) -> Column:
    said = F.rtrim(text, F.lit(WHITE_SPACE))
    return (
        F.when(F.coalesce(said, F.lit("")) == "", "blank")
        .when(repeated, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )


def repair(
    messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every message of every conversation with the edit that it gets, and the
    inserted ones: ``conv_id``, ``step`` (from 1), ``edit`` (K keep, R other
    role, D delete, I insert), ``cost``, ``role`` and ``text`` after the edit
    (of a deleted message, as they were), ``turn``, ``old_role`` and ``fault``.

    ``fault`` is ``blank`` (no text), ``duplicate`` (role and text as in an
    earlier message), ``truncated`` (doesn't end with ``.``, ``!`` or ``?``)
    or null; blank and duplicate messages are deleted.  Of equally cheap edits,
    those whose letters come first as text are taken.

    Messages are in order of turn, without a turn first, then of role and
    text.  A null role is none of the three; messages with a null ``conv_id``
    are one conversation.  Rows of a conversation follow each other in one
    partition, in order of ``step``.  Other columns are ignored.
    """
    given = messages.select(
        *(F.col(f"`{name}`").alias(new) for name, new in ((conv_id, "conv_id"), (turn, "turn"), (role, "role"))),
        F.make_valid_utf8(F.col(f"`{text}`")).alias("text"),
    )
    in_turn = F.col("turn").asc_nulls_first()
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(in_turn)
    order = [in_turn, F.col("role"), F.col("text"), F.col("repeated")]
    # Both windows and the sort use the one shuffle by conversation.
    placed = (
        given.repartition("conv_id")
        .withColumn("repeated", F.row_number().over(earlier) > 1)
        .withColumn("first", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)) == 1)
        .sortWithinPartitions("conv_id", *order)
    )
    # As text, ids and turns don't become floating-point numbers beside nulls.
    rows = placed.select(
        F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "first",
        _fault(F.col("text"), F.col("repeated")).alias("fault"),
    )
    return rows.mapInPandas(_repaired, EDITED).withColumns(
        {name: F.col(name).cast(given.schema[name].dataType) for name in ("conv_id", "turn")}
    )


class _Summary:
    """What has been found in one conversation so far."""

    def __init__(self, conv_id: str | None) -> None:
        self.conv_id, self.turns, self.last_turn = conv_id, 0, None
        self.first_turn = None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.edits, self.last_role = 0, 0, [], None
        self.digest = hashlib.sha256()
        self.begun = False

    def add(self, edit, cost, role, text, turn, old_role, fault) -> None:
        self.edits.append(edit)
        self.cost += cost
        if edit != "I":
            initial = (old_role or " ")[0]
            self.illegal += self.last_role is not None and self.last_role + initial not in ("su", "ua", "au")
            self.last_role = initial
            if fault is not None:
                self.faults[fault] += 1
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.turns, self.last_turn = self.turns + 1, turn
        if edit != "D":
            self.digest.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = int(self.last_turn) - int(self.first_turn) + 1 - self.turns if self.turns else 0
        return (
            self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()
        )


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in SUMMARY.split(", ")]
    current = None
    for batch in batches:
        done = []
        columns = (batch[c] for c in ("step", "conv_id", "edit", "cost", "role", "text", "turn", "old_role", "fault"))
        for step, conv_id, *message in zip(*columns):
            if step == 1:
                if current:
                    done.append(current.row())
                current = _Summary(conv_id)
            current.add(*message)
        if done:
            yield pd.DataFrame(done, columns=names)
    if current:
        yield pd.DataFrame([current.row()], columns=names)


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result, taken as it returns
    it: ``gaps`` (missing turn numbers), the number of each fault, ``illegal``
    (neighbouring messages whose roles can't follow each other), ``cost``,
    ``audit`` (the edits' letters) and ``repaired_sha256`` (of the repaired
    ``role:text`` lines).  Turns must be whole numbers."""
    text = edits.withColumns({name: F.col(name).cast("string") for name in ("conv_id", "turn")})
    return text.mapInPandas(_summaries, SUMMARY).withColumn("conv_id", F.col("conv_id").cast(edits.schema["conv_id"].dataType))
