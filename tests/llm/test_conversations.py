"""Conversation repair against an exhaustive search, over small made-up conversations."""

from __future__ import annotations

import itertools
import random
import re

from cropcast.llm.conversation_repair import EditLattice, cheapest_edits, repair_conversations, row_faults

SOUND = re.compile("(s?(ua)+)?")


def every_way(roles, faults, most_inserts):
    """(cost, edits) of every edit string with a few inserts that leaves a sound order of roles."""
    for inserts in range(most_inserts + 1):
        size = len(roles) + inserts
        for places in itertools.combinations(range(size), inserts):
            for kinds in itertools.product("KRD", repeat=len(roles)):
                letters, rows = iter(kinds), iter(range(len(roles)))
                edits = "".join("I" if at in places else next(letters) for at in range(size))
                cost, choices = 0, []
                for edit in edits:
                    if edit == "I":
                        cost += 5
                        choices.append("ua")
                        continue
                    row = next(rows)
                    if edit == "D":
                        cost += 2
                        continue
                    if faults[row] in ("blank", "duplicate"):
                        break
                    cost += (edit == "R") + 5 * (faults[row] == "truncated")
                    choices.append("ua" if edit == "R" else roles[row][:1])
                else:
                    if any(SOUND.fullmatch("".join(order)) for order in itertools.product(*choices)):
                        yield cost, edits


def test_edits_are_the_cheapest_and_first_in_ascii_order():
    chance = random.Random(5)
    for _ in range(250):
        size = chance.randrange(5)
        roles = chance.choices(["system", "user", "assistant", "tool", ""], [2, 6, 6, 1, 1], k=size)
        faults = chance.choices(["", "truncated", "blank", "duplicate"], [6, 3, 1, 1], k=size)
        found = cheapest_edits(EditLattice([role[:1] for role in roles], faults))
        assert found == min(every_way(roles, faults, 2)), (roles, faults)


def test_a_long_conversation_is_searched_whole():
    roles = ["user", "assistant"] * 5000
    faults = ["", "", "truncated", "truncated"] * 2500
    assert cheapest_edits(EditLattice([role[0] for role in roles], faults)) == (10_000, "KKDD" * 2500)


def test_first_fault_of_each_row():
    # Made-up turns: blank by ASCII white space only, then a repeat, a cut-off sentence and a sound one.
    texts = [" \t\n", "Yes. ", "Yes. ", "And then", "\u00a0", "Done!\n"]
    assert row_faults(["user"] * 6, texts) == ["blank", "", "duplicate", "truncated", "truncated", ""]


def test_odd_conversations(spark):
    # Made-up conversations with null ids, turns, roles and texts, a repeated row and a column named like a result.
    rows = [
        (1, 5, "assistant", "Fine.", 0), (1, 2, "user", "How are you?", 0), (1, None, "system", "Be kind.", 0),
        (2, 0, None, "Hello.", 0), (2, 0, None, "Hello.", 0), (2, 1, "assistant", None, 0),
        (None, None, "user", "Anyone?", 0),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    found = {row.conv_id: row for row in repair_conversations(table).collect()}
    assert (found[1].gaps, found[1].cost, found[1].audit, found[1].illegal) == (2, 0, "KKK", 0)
    assert [turn.role for turn in found[1].repaired] == ["system", "user", "assistant"]
    assert (found[2].blank, found[2].duplicate, found[2].illegal, found[2].audit) == (1, 1, 2, "DDD")
    assert (found[None].gaps, found[None].audit, found[None].repaired) == (0, "D", [])
    assert repair_conversations(table.limit(0)).count() == 0
