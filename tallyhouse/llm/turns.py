"""Repair of conversation structure at the least cost.

A repaired conversation is an optional system turn followed by one or more pairs of a
user and an assistant turn, or nothing at all.  Turns can be kept, given another role,
deleted or inserted, each at a price, and the cheapest edits are found by the Viterbi
algorithm.

Turns pass by in order and are never collected.  For each state that the repaired part
may be in, one survivor remains: the cheapest edits that lead there.  Survivors form a
tree of backpointers with reference counts.  Once all of them share an ancestor, the
edits up to it are certain and are handed on, so memory holds only the turns whose edits
are still open.  Of equally cheap edits those with the least letters in ASCII order win,
by comparison of their whole unresolved parts: the order of all survivors is carried from
turn to turn, so no comparison reads them again.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # of a truncated turn that stays

# States of the repaired part, by what it ends with.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {EMPTY: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
ENTERED = {"user": USER, "assistant": ASSISTANT}

SPACE = r"\x20\x09-\x0D"
EDITS = """conv_id long, turn long, edit string, fault string, old_role string, role string,
           text string, cost long"""
OUT_ROWS = 4096
OUT_BYTES = 4 << 20


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns in order within each conversation, each with its first fault or null.

    ``blank``: no character but white space; ``duplicate``: role and text as in an earlier
    turn; ``truncated``: the last character that is no white space ends no sentence.
    """
    place = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
             .when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(f"[.!?][{SPACE}]*\\z"), "truncated"))
    return (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id")
            .withColumn("copy", F.row_number().over(same))
            .sortWithinPartitions("conv_id", *place, "copy")
            .select("conv_id", "turn", "role", "text", fault.alias("fault")))


@lru_cache(maxsize=4096)
def ways(state: int, initial: str, fault: str | None) -> list[tuple]:
    """What can be done with a turn after ``state``: (state entered, cost, letters, roles made).

    Inserted turns come before the turn that needs them.  A role made is None for a
    turn that keeps its own.
    """
    found = [(state, COST[DELETE], DELETE, (None,))]
    if fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED_COST if fault == "truncated" else 0
    if state == EMPTY and initial == "s":
        found.append((SYSTEM, COST[KEEP] + extra, KEEP, (None,)))
    at, cost, letters, roles = state, extra, "", ()
    for _ in range(2):
        role = NEXT_ROLE[at]
        edit, made = (KEEP, None) if initial == role[0] else (REROLE, role)
        found.append((ENTERED[role], cost + COST[edit], letters + edit, (*roles, made)))
        at, cost, letters, roles = ENTERED[role], cost + COST[INSERT], letters + INSERT, (*roles, role)
    return found


# Edits that complete the repaired part, by the state it was left in.
ENDINGS = {EMPTY: ("", ()), SYSTEM: (INSERT * 2, ("user", "assistant")),
           USER: (INSERT, ("assistant",)), ASSISTANT: ("", ())}


class Survivor:
    """The cheapest edits into one state: those of one turn and a pointer to the ones before."""

    __slots__ = ("before", "letters", "roles", "cost", "rank", "references")

    def __init__(self, before: Survivor | None, letters: str, roles: tuple, cost: int):
        self.before, self.letters, self.roles, self.cost = before, letters, roles, cost
        self.rank = self.references = 0


class Repair:
    """The survivors of one conversation and its turns whose edits are still open."""

    def __init__(self):
        self.states = {EMPTY: Survivor(None, "", (), 0)}
        self.open = deque()  # (turn, its survivors that a later one still points to)

    def take(self, turn: tuple, initial: str, fault: str | None) -> Iterator[tuple]:
        """Go on by one turn; gives each turn whose edits are now certain, with its survivor."""
        best = {}
        for state, survivor in self.states.items():
            for entered, cost, letters, roles in ways(state, initial, fault):
                # Each path ends with the letter of the same turn, so none begins another.
                offer = (survivor.cost + cost, survivor.rank, letters)
                if entered not in best or offer < best[entered][0]:
                    best[entered] = (offer, survivor, roles)
        self._drop_hopeless(best)
        before, self.states = self.states, {}
        for rank, (state, (offer, survivor, roles)) in enumerate(
                sorted(best.items(), key=lambda item: item[1][0][1:])):
            self.states[state] = new = Survivor(survivor, offer[2], roles, offer[0])
            new.rank = rank
            survivor.references += 1
        self.open.append((turn, list(self.states.values())))
        for survivor in before.values():
            self._release(survivor, len(self.open) - 2)
        return self._certain()

    @staticmethod
    def _drop_hopeless(best: dict) -> None:
        """Drop states that cost more than any way to do the same from another state."""
        cost = {state: offer[0] for state, (offer, _, _) in best.items()}
        if ASSISTANT in cost:
            # From here all goes on as from the others, at most with a system turn less or a user turn more.
            for state, dearer in ((EMPTY, COST[DELETE]), (SYSTEM, 0), (USER, COST[INSERT])):
                if state in cost and cost[state] > cost[ASSISTANT] + dearer:
                    del best[state]
        if USER in best and ASSISTANT in cost and cost[ASSISTANT] > cost[USER] + COST[INSERT]:
            del best[ASSISTANT]

    def _release(self, survivor: Survivor, at: int) -> None:
        """Remove a survivor without followers from its turn, and those before that only it needed."""
        while at >= 0 and not survivor.references:
            self.open[at][1].remove(survivor)
            survivor, at = survivor.before, at - 1
            survivor.references -= 1

    def _certain(self) -> Iterator[tuple]:
        while self.open and len(self.open[0][1]) == 1:
            turn, (survivor,) = self.open.popleft()
            survivor.before = None
            yield turn, survivor

    def finish(self) -> tuple[list[tuple], tuple]:
        """The turns still open with their edits, and the roles inserted at the end."""
        ended = {state: (s.cost + COST[INSERT] * len(ENDINGS[state][0]), s.rank, ENDINGS[state][0])
                 for state, s in self.states.items()}
        state = min(ended, key=ended.get)
        survivor, rest = self.states[state], []
        for turn, _ in reversed(self.open):
            rest.append((turn, survivor))
            survivor = survivor.before
        return rest[::-1], ENDINGS[state][1]


def edits_of(turn: tuple, survivor: Survivor) -> Iterator[tuple]:
    """Output rows of one turn: the turns inserted before it and its own."""
    conv, number, role, text, fault = turn
    for letter, made in zip(survivor.letters, survivor.roles):
        if letter == INSERT:
            yield inserted(conv, made)
        else:
            stays = letter != DELETE
            cost = COST[letter] + (TRUNCATED_COST if stays and fault == "truncated" else 0)
            yield (conv, number, letter, fault, role, (made or role) if stays else None, text, cost)


def inserted(conv: int | None, role: str) -> tuple:
    return conv, None, INSERT, None, None, role, "", COST[INSERT]


def repaired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The edits of all conversations of a partition, whose turns arrive in order."""
    repair, current = None, None
    for batch in batches:
        for turn in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or turn[0] != current:
                if repair:
                    yield from ended_rows(repair, current)
                repair, current = Repair(), turn[0]
            for done in repair.take(turn, turn[2][:1], turn[4]):
                yield from edits_of(*done)
    if repair:
        yield from ended_rows(repair, current)


def ended_rows(repair: Repair, conv: int | None) -> Iterator[tuple]:
    rest, added = repair.finish()
    for done in rest:
        yield from edits_of(*done)
    for role in added:
        yield inserted(conv, role)


def repair_turns(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation a legal order of roles.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns
    are ordered by number, null first, then role and text.  A null role or text counts as
    empty, an empty role fits nowhere, and rows without a conversation form one together.  Blank turns and repeats of an
    earlier turn are always deleted; a repeated row is such a repeat.

    Returns one row per edit: conv_id, turn, edit (K keep, R other role, D delete, I
    insert), fault (see ``with_faults``), old_role, role (null if deleted), text and
    cost.  The rows of a conversation lie in one partition, together and in order.
    """

    def repair(batches):
        names = ("conv_id", "turn", "edit", "fault", "old_role", "role", "text", "cost")
        types = [pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64()]

        def batch(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)

        rows, size = [], 0
        for row in repaired_rows(batches):
            rows.append(row)
            size += len(row[6])
            if len(rows) >= OUT_ROWS or size > OUT_BYTES:
                yield batch(rows)
                rows, size = [], 0
        if rows:
            yield batch(rows)

    return with_faults(conversations).mapInArrow(repair, EDITS)


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``, whose rows must still lie as it left them.

    Returns conv_id, gaps (turn numbers missing between the first and the last), the number
    of blank, duplicate and truncated turns, illegal (neighbouring turns whose roles may not
    follow each other), cost, audit (the letters of all edits) and repaired_sha256, the
    digest of the repaired ``role:text`` lines.
    """

    def summarise(batches):
        rows, now = [], None
        for batch in batches:
            for conv, turn, edit, fault, old_role, role, text, cost in zip(
                    *(column.to_pylist() for column in batch.columns)):
                if now is None or conv != now.conv:
                    if now:
                        rows.append(now.row())
                    now = Summary(conv)
                now.add(turn, edit, fault, old_role, role, text, cost)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, SUMMARY_ARROW)
                rows = []
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], SUMMARY_ARROW)

    return edits.mapInArrow(summarise, SUMMARY)


LEGAL_PAIRS = {"su", "ua", "au"}
SUMMARY = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
             audit string, repaired_sha256 string"""
SUMMARY_ARROW = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                           for name, kind in (column.split() for column in SUMMARY.split(","))])


class Summary:
    """Running figures of one conversation; its texts pass through a digest."""

    def __init__(self, conv: int | None):
        self.conv, self.cost, self.illegal, self.audit = conv, 0, 0, []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns = 0
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, turn, edit, fault, old_role, role, text, cost) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != INSERT:
            self.take_original(turn, fault, old_role[:1])
        if role is not None:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def take_original(self, turn: int | None, fault: str | None, initial: str) -> None:
        if fault:
            self.faults[fault] += 1
        if self.last_initial is not None and self.last_initial + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.last_initial = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1

    def row(self) -> dict:
        span = self.last_turn - self.first_turn + 1 if self.turns else 0
        return {"conv_id": self.conv, "gaps": span - self.turns, **self.faults, "illegal": self.illegal,
                "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}
