"""Repairs against a search through all edits, on made-up chat turns with every fault."""

import hashlib
import itertools
import random
import re

from tallyhouse.llm import turns

LEGAL = re.compile("(s?(ua)+)?")
END = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")
INITIALS = {"user": "u", "assistant": "a"}


def fault_of(row, earlier):
    _, role, text = row
    if not re.search(r"[^\x20\x09-\x0D]", text):
        return "blank"
    if (role, text) in [r[1:] for r in earlier]:
        return "duplicate"
    return None if END.search(text) else "truncated"


def edit_strings(rows, faults, most_inserts):
    """(cost, letters, repaired turns) of all legal repairs with few insertions between turns."""
    gaps = [p for n in range(most_inserts + 1) for p in itertools.product(INITIALS, repeat=n)]
    choices = []
    for (_, role, text), fault in zip(rows, faults):
        ways = [(3, "D", ())]
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            ways += [(more, "K", ((role, text),))] + [(2 + more, "R", ((r, text),)) for r in INITIALS]
        choices.append(ways)
    for inserts in itertools.product(gaps, repeat=len(rows) + 1):
        if sum(map(len, inserts)) > 3:
            continue
        for own in itertools.product(*choices):
            cost, letters, out = 0, "", []
            for added, edit in itertools.zip_longest(inserts, own, fillvalue=(0, "", ())):
                cost += 2 * len(added) + edit[0]
                letters += "I" * len(added) + edit[1]
                out += [(role, "") for role in added] + list(edit[2])
            if LEGAL.fullmatch("".join(role[:1] or "?" for role, _ in out)):
                yield cost, letters, out


def brute_force(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = [fault_of(r, rows[:i]) for i, r in enumerate(rows)]
    cost, letters, out = min(edit_strings(rows, faults, 2))
    numbers = {r[0] for r in rows} - {None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    text = "\n".join(f"{role}:{text}" for role, text in out)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters,
            hashlib.sha256(text.encode()).hexdigest())


def test_repairs_equal_the_search_through_all_edits(spark):
    pick = random.Random(5)
    talks = {c: [(pick.choice([None, *range(6)]), pick.choice(["system", "user", "assistant", "tool", ""]),
                  pick.choice(["Yes.", "No!", "Well", " ", "", "One ", "Ends. \n"]))
                 for _ in range(pick.randint(1, 4))] for c in range(300)}
    rows = [(c, *r, "x") for c, talk in talks.items() for r in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    got = {r[0]: tuple(r)[1:] for r in turns.repair_summary(turns.repair_turns(table.repartition(5))).collect()}
    assert got == {c: brute_force(talk) for c, talk in talks.items()}


def test_nulls_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert turns.repair_turns(spark.createDataFrame([], schema)).count() == 0
    table = spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Hello.")], schema)
    edits = turns.repair_turns(table).collect()
    assert [(r.conv_id, r.edit, r.role) for r in edits] == [(None, "D", None), (None, "K", "user"),
                                                            (None, "I", "assistant")]


def test_certain_turns_are_handed_on():
    """A long legal conversation never keeps more than a few turns open."""
    repair, most = turns.Repair(), 0
    for i in range(10_000):
        role = ("user", "assistant")[i % 2]
        fault = (None, None, None, "truncated", "blank", None, "duplicate")[i % 7]
        for _ in repair.take((1, i, role, str(i), fault), role[0], fault):
            pass
        most = max(most, len(repair.open))
    assert most < 20
