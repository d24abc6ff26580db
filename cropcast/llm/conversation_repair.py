"""Repair of the turn structure of conversations by the cheapest edits.

A conversation is sound if an optional system turn is followed by pairs of a
user and an assistant turn, none of them blank, repeated or cut off. Every
row may be kept, given the role that is due, or deleted, and a turn may be
inserted anywhere. The edits are the edges of a lattice whose nodes say how
many rows are dealt with and which role came last. A search from each end
meets in the middle and finds the cheapest ways through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
SOUND_PAIRS = ("su", "ua", "au")
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: What came last: nothing, the system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)

Node = tuple[int, int]
Edge = tuple[str, int, Node]

REPAIR_SCHEMA = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


def row_faults(roles: list[str], texts: list[str]) -> list[str]:
    """The first fault of every row: 'blank', 'duplicate', 'truncated' or '' for none."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for turn in zip(roles, texts, strict=True):
        body = turn[1].strip(BLANKS)
        if not body:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append("" if body.endswith(SENTENCE_ENDS) else "truncated")
        seen.add(turn)
    return faults


def due_role(last: int) -> int:
    """The role that an inserted or relabelled turn takes after ``last``."""
    return ASSISTANT if last == USER else USER


class EditLattice:
    """Nodes (rows dealt with, role that came last); edges are edits named K, R, D and I."""

    def __init__(self, initials: list[str], faults: list[str]) -> None:
        self.initials, self.faults = initials, faults
        self.start: Node = (0, START)
        self.ends: list[Node] = [(len(faults), START), (len(faults), ASSISTANT)]

    def edges_from(self, node: Node) -> Iterator[Edge]:
        """(edit, cost, next node) of every edit that is possible at ``node``."""
        row, last = node
        due = due_role(last)
        yield "I", INSERT_COST, (row, due)
        if row == len(self.faults):
            return
        yield "D", DELETE_COST, (row + 1, last)
        fault, initial = self.faults[row], self.initials[row]
        if fault in ("blank", "duplicate"):
            return
        extra = TRUNCATED_COST if fault else 0
        yield "R", RELABEL_COST + extra, (row + 1, due)
        if initial == "s" and last == START:
            yield "K", extra, (row + 1, SYSTEM)
        elif initial == ("a" if due == ASSISTANT else "u"):
            yield "K", extra, (row + 1, due)

    def edges_into(self, node: Node) -> Iterator[Edge]:
        """(edit, cost, previous node) of every edit that leads to ``node``."""
        row = node[0]
        for before in (row - 1, row) if row else (row,):
            for last in (START, SYSTEM, USER, ASSISTANT):
                for edit, cost, after in self.edges_from((before, last)):
                    if after == node:
                        yield edit, cost, (before, last)


class Frontier:
    """One side of the search: the final costs of the nodes it has settled, and a heap of those it reached."""

    def __init__(self, starts: list[Node], edges: Callable[[Node], Iterator[Edge]]) -> None:
        self.edges = edges
        self.costs: dict[Node, int] = {}
        self.heap = [(0, node) for node in starts]

    def least(self) -> float:
        """The lowest cost at which this side can still settle a node."""
        while self.heap and self.heap[0][1] in self.costs:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self, other: Frontier) -> float:
        """Settle the nearest node; returns the cost of the cheapest way found through it to the other side."""
        self.least()
        spent, node = heappop(self.heap)
        self.costs[node] = spent
        through = spent + other.costs.get(node, float("inf"))
        for _, cost, after in self.edges(node):
            through = min(through, spent + cost + other.costs.get(after, float("inf")))
            if after not in self.costs:
                heappush(self.heap, (spent + cost, after))
        return through


def cheapest_edits(lattice: EditLattice) -> tuple[int, str]:
    """The lowest cost, and of the edit strings at that cost the first in ASCII order.

    Both sides go on until no undiscovered way could be as cheap as the best
    one, so that every cheapest way crosses from a node settled by the forward
    side to one settled by the reverse side. The string is then read off from
    the start, taking the first edit that stays on a cheapest way.
    """
    ahead = Frontier([lattice.start], lattice.edges_from)
    behind = Frontier(lattice.ends, lattice.edges_into)
    best = float("inf")
    while ahead.least() + behind.least() <= best:
        side, other = (ahead, behind) if ahead.least() <= behind.least() else (behind, ahead)
        best = min(best, side.settle(other))

    def crosses(node: Node, spent: int) -> bool:
        return node in behind.costs and spent + behind.costs[node] == best

    # Nodes from which a cheapest way first goes on within the forward side.
    leading: set[Node] = set()
    waiting = [
        node for node, spent in ahead.costs.items()
        if crosses(node, spent) or any(crosses(after, spent + cost) for _, cost, after in lattice.edges_from(node))
    ]
    while waiting:
        node = waiting.pop()
        if node not in leading:
            leading.add(node)
            waiting += [
                before for _, cost, before in lattice.edges_into(node)
                if before in ahead.costs and ahead.costs[before] + cost == ahead.costs[node]
            ]

    node, spent, edits = lattice.start, 0, []
    while not (node in lattice.ends and spent == best):
        edit, cost, node = min(
            (edit, cost, after) for edit, cost, after in lattice.edges_from(node)
            if crosses(after, spent + cost) or (after in leading and ahead.costs[after] == spent + cost)
        )
        spent += cost
        edits.append(edit)
    return int(best), "".join(edits)


def apply_edits(edits: str, roles: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """The (role, text) turns that the edits leave; inserted turns have an empty text."""
    turns, rows, last = [], iter(zip(roles, texts, strict=True)), START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K" and role.startswith("s"):
            last = SYSTEM
        else:
            last = due_role(last)
            if edit != "K":
                role = "assistant" if last == ASSISTANT else "user"
        turns.append((role, text))
    return turns


def repair(roles: list[str], texts: list[str]) -> tuple:
    """One conversation's values of ``REPAIR_SCHEMA``."""
    initials, faults = [role[:1] for role in roles], row_faults(roles, texts)
    cost, audit = cheapest_edits(EditLattice(initials, faults))
    illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:]))
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, audit, apply_edits(audit, roles, texts))


def repair_conversations(
    conversations: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """(id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired), one row per conversation.

    Rows are taken by turn, null turns first, then by role and text, so their
    order in the table doesn't matter. Null roles and texts read as one space.
    ``gaps`` counts the missing turn numbers between the first and the last.
    The other counts are rows by their first fault, and neighbouring rows
    whose roles can't follow each other. ``audit`` has one letter per edit:
    Keep, Relabel, Delete, Insert. Rows with a null id form one conversation;
    other columns are not read. An empty table gives no rows. A conversation
    is one value here, so it must fit in a task's memory.
    """
    space = F.lit(" ")
    row = F.struct(
        F.col(turn_column).alias("turn"),
        F.coalesce(role_column, space).alias("role"),
        F.coalesce(text_column, space).alias("text"),
    )
    grouped = conversations.groupBy(id_column).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    turns = F.array_distinct(F.array_compact("rows.turn"))
    gaps = F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns)
    repaired = F.udf(repair, REPAIR_SCHEMA, useArrow=True)(F.col("rows.role"), F.col("rows.text"))
    return grouped.select(
        id_column, F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), repaired.alias("repair")
    ).select(id_column, "gaps", "repair.*")
