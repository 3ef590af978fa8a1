"""Repair of conversations whose turns are blank, repeated, cut off or out of order, by the cheapest edits.

A conversation is right if its roles read: at most one system turn, then user and assistant by turns, ending with the
assistant; or if it is empty. Each turn is kept, given another role or deleted, and empty turns may be inserted. The ways to do
so are paths through a lattice of (turns done, role reached). Dijkstra's search runs from both ends of it, each with its own
heap, until no path through nodes still in the heaps can be as cheap as the best one found. Of all cheapest paths, which cross in the nodes
that both searches reached at that cost, the one whose audit (the initials of its edits) sorts first is taken.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KEEP, REROLE, DELETE, INSERT = "KRDI"
CHANGE_COST, DELETE_COST = 3, 4  # of a new role, an inserted turn or a cut-off text that stays, and of a deletion
MUST_GO = "-"

# Role reached: none yet, system, user, assistant; and the role that follows each by each initial.
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # what a new or changed turn becomes
ENDS = (NONE, ASSISTANT)

Node = tuple[int, int]


def edits(codes: str, node: Node) -> list[tuple[str, int, Node]]:
    """Edits possible at a node: their initial, cost and the node they lead to.

    ``codes`` has a character for each turn: ``MUST_GO`` for one that has to be deleted, else the initial of its role, a
    capital if the text is cut off.
    """
    done, role = node
    found = [(INSERT, CHANGE_COST, (done, NEXT[role]))]
    if done < len(codes):
        code = codes[done]
        found.append((DELETE, DELETE_COST, (done + 1, role)))
        if code != MUST_GO:
            cut = CHANGE_COST if code.isupper() else 0
            found.append((REROLE, CHANGE_COST + cut, (done + 1, NEXT[role])))
            if (role, code.lower()) in FOLLOWS:
                found.append((KEEP, cut, (done + 1, FOLLOWS[role, code.lower()])))
    return found


def edits_into(codes: str, node: Node) -> list[tuple[str, int, Node]]:
    """The same edits seen from where they lead: initial, cost and the node they come from."""
    done, _ = node
    before = [(at, role) for at in (done - 1, done) if at >= 0 for role in range(4)]
    return [(name, cost, source) for source in before for name, cost, target in edits(codes, source) if target == node]


class _Search:
    """One of the two searches: distances from its starts, the nodes still to expand and the number of settled ones."""

    def __init__(self, codes: str, starts: list[Node], steps):
        self.codes, self.steps = codes, steps
        self.distance = dict.fromkeys(starts, 0)
        self.heap = [(0, node) for node in starts]

    def least(self) -> float:
        while self.heap and self.heap[0][0] > self.distance[self.heap[0][1]]:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def expand(self, other: dict[Node, int], best: float) -> float:
        """Settle the nearest node; returns the cost of the cheapest path known that meets the other search."""
        distance, node = heapq.heappop(self.heap)
        for _, cost, near in self.steps(self.codes, node):
            if distance + cost < self.distance.get(near, float("inf")):
                self.distance[near] = distance + cost
                heapq.heappush(self.heap, (distance + cost, near))
                best = min(best, distance + cost + other.get(near, float("inf")))
        return best


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest edits, the audit that sorts first of equally cheap ones."""
    there = _Search(codes, [(0, NONE)], edits)
    back = _Search(codes, [(len(codes), role) for role in ENDS], edits_into)
    best = min(there.distance.get(node, float("inf")) for node in back.distance)
    while min(there.least(), back.least()) < float("inf") and there.least() + back.least() <= best:
        side, other = (there, back) if there.least() <= back.least() else (back, there)
        best = side.expand(other.distance, best)

    # The rest of a cheapest path is known from the crossings on; from there it is carried back to the start.
    left = {node: d for node, d in back.distance.items() if there.distance.get(node, float("inf")) + d == best}
    todo = list(left)
    while todo:
        node = todo.pop()
        for _, cost, before in edits_into(codes, node):
            if before not in left and there.distance.get(before, float("inf")) + cost + left[node] == best:
                left[before] = cost + left[node]
                todo.append(before)
    # An initial leads to one node only, so the least audit takes the least initial at each step.
    node, audit = (0, NONE), []
    while node[0] < len(codes) or node[1] not in ENDS:
        rest = left.get(node, back.distance.get(node))
        name, _, node = min(
            (name, cost, near) for name, cost, near in edits(codes, node)
            if left.get(near, back.distance.get(near, float("inf"))) + cost == rest)
        audit.append(name)
    return best, "".join(audit)


def _cheapest(codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(c) for c in codes], columns=["cost", "audit"])


SPACE = r"\x09-\x0D "


def with_faults(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the conversation from 1 and its first ``fault``: blank, duplicate, truncated or null.

    Turns go by number, nulls first, then by role and text. Null roles and texts count as empty. A duplicate repeats the role and
    text of an earlier turn. A text is truncated if its last character that isn't white space is none of ``.!?``.
    """
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    text = F.col("text")
    fault = (
        F.when(~text.rlike(f"[^{SPACE}]"), "blank").when(again, "duplicate")
        .when(~text.rlike(f"[.!?][{SPACE}]*\\z"), "truncated")
    )
    return placed.withColumn("fault", fault)


def repair_plans(faults: DataFrame) -> DataFrame:
    """Per conversation of ``with_faults``: its faults, the ``cost`` of the cheapest repair and its ``audit``.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours in a wrong order. Only a character a turn is gathered
    for the search, never the texts.
    """
    initial = F.substring("role", 1, 1)
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(~initial.isin("s", "u", "a"), F.when(F.col("fault") == "truncated", "X").otherwise("x"))
        .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    )
    in_order = lambda c: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", c.alias("c")))), lambda x: x["c"]), "")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    search = pandas_udf(_cheapest, "struct<cost: bigint, audit: string>")
    count = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    found = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"), in_order(known).alias("roles"), in_order(code).alias("codes"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("roles")), lambda i: F.substring(F.col("roles"), i, F.lit(2)))
    illegal = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"),
                        search("codes").alias("repair")).select("*", "repair.*").drop("repair")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: a row per turn with its new number from 0, role and text; inserted texts are empty."""
    steps = F.regexp_extract_all("audit", F.lit("."), F.lit(0))
    edited = plans.select("conv_id", F.posexplode(steps).alias("step", "edit"))
    upto = Window.partitionBy("conv_id").orderBy("step")
    placed = edited.withColumn("place", F.count_if(F.col("edit") != INSERT).over(upto)).filter(F.col("edit") != DELETE)
    source = faults.select("conv_id", "place", "role", "text", F.lit(False).alias("new"))
    found = placed.withColumn("new", F.col("edit") == INSERT).join(source, ["conv_id", "place", "new"], "left")
    # A new role is the one due after the turn before: users and assistants take turns from the first user on.
    numbered = found.withColumn("turn", F.row_number().over(upto) - 1)
    opening = F.max(F.when((F.col("turn") == 0) & (F.col("edit") == KEEP) & F.col("role").startswith("s"), 1).otherwise(0)).over(
        Window.partitionBy("conv_id"))
    due = F.when((F.col("turn") - opening) % 2 == 0, "user").otherwise("assistant")
    return numbered.select("conv_id", "turn", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(due).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
