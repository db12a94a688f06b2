"""Repairing the turn structure of conversations with the fewest and cheapest edits.

A sound conversation is empty, or an optional system turn followed by user and assistant turns by turns, the assistant
last. Each turn is kept, given another role or deleted, and missing turns may be inserted. The cheapest edits are
found by a Viterbi search over what the last remaining turn is. Its survivors share a tree of edits: as soon as
all of them descend from one node, the edits up to it are final and leave the tree. Memory is thus bounded by the
undecided turns, not by the conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
_COSTS = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}
_BLANKS = " \t\n\x0b\f\r"
# the last remaining turn: none yet, or its initial; which initials may follow it, and where a conversation may end
_FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
_COMPLETE = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}
# _DETOURS[x][y]: how much more the rest of any conversation may cost after last turn x than after last turn y:
# an inserted turn or two lead from one to the other, and a system turn that no longer fits is deleted
_DETOURS = {
    "": {"s": 0, "a": 0, "u": INSERT_COST},
    "a": {"s": 0, "": DELETE_COST, "u": INSERT_COST},
    "u": {"s": INSERT_COST, "a": INSERT_COST, "": INSERT_COST + DELETE_COST},
    "s": {"u": INSERT_COST, "a": 2 * INSERT_COST, "": 2 * INSERT_COST + DELETE_COST},
}


@cache
def _steps(initial: str, fault: str | None) -> list[tuple[str, str, int, str]]:
    """All useful ways past one turn: (last turn before, last turn after, cost, edits).

    Up to two inserted turns may come before it; more would only lead round in a circle.
    """
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for before in _FOLLOWING:
        last, cost, edits = before, 0, ""
        for _ in range(3):
            ways = [(last, DELETE_COST, DELETE)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault == "truncated" else 0
                if initial and initial in _FOLLOWING[last]:
                    ways.append((initial, extra, KEEP))
                ways.append((_turn_after(last), REROLE_COST + extra, REROLE))
            for after, more, edit in ways:
                way = (cost + more, edits + edit)
                best[before, after] = min(best.get((before, after), way), way)
            last, cost, edits = _turn_after(last), cost + INSERT_COST, edits + INSERT
    return [(before, after, cost, edits) for (before, after), (cost, edits) in best.items()]


def _turn_after(last: str) -> str:
    """The turn other than a system turn that may follow."""
    return _FOLLOWING[last][-1]


class _Node:
    """Edits after those of ``parent``. ``children`` counts references: a node without any, and without a
    survivor on it, is taken out."""

    __slots__ = ("parent", "edits", "children", "survives")

    def __init__(self, parent: _Node | None, edits: str):
        self.parent, self.edits, self.children, self.survives = parent, edits, set(), True
        if parent is not None:
            parent.children.add(self)

    def release(self) -> None:
        node = self
        while node.parent is not None and not node.children and not node.survives:
            node.parent.children.discard(node)
            node = node.parent


class EditSearch:
    """The cheapest edits of one conversation, and of equally cheap ones the first in ASCII order.

    Survivors are kept in the order of their complete edits. No survivor's edits begin with all edits of another, as
    all cover the same turns and end with one, so two longer ones compare by that order first and then by what was
    added: ties need no second look at undecided edits, however many they are.
    """

    def __init__(self) -> None:
        self.root = _Node(None, "")
        self.survivors = {"": (0, self.root)}  # in the order of their edits

    def add(self, initial: str, fault: str | None) -> str:
        """Take the next turn; returns the edits that have become final."""
        rank = {last: place for place, last in enumerate(self.survivors)}
        best: dict[str, tuple[int, int, str, str]] = {}
        for before, after, cost, edits in _steps(initial, fault):
            if before in rank:
                way = (self.survivors[before][0] + cost, rank[before], edits, before)
                best[after] = min(best.get(after, way), way)
        # a survivor that costs more than any detour from another one can never win
        best = {after: way for after, way in best.items() if not any(
            best[other][0] + more < way[0] for other in best if other != after for more in [_DETOURS[other][after]])}
        old = [node for _, node in self.survivors.values()]
        self.survivors = {
            after: (cost, _Node(self.survivors[before][1], edits))
            for after, (cost, _, edits, before) in sorted(best.items(), key=lambda item: item[1][1:3])}
        for node in old:
            node.survives = False
            node.release()
        return self._settled()

    def _settled(self) -> str:
        final = []
        while not self.root.survives and len(self.root.children) == 1:
            self.root = self.root.children.pop()
            self.root.parent = None
            final.append(self.root.edits)
        return "".join(final)

    def finish(self) -> tuple[int, str]:
        """The total cost and the edits not yet returned."""
        ends = []
        for place, (last, (cost, node)) in enumerate(self.survivors.items()):
            for inserts in range(3):
                if last in _COMPLETE:
                    ends.append((cost + inserts * INSERT_COST, place, INSERT * inserts, node))
                last = _turn_after(last)
        cost, _, added, node = min(ends, key=lambda end: end[:3])
        edits = [added]
        while node is not self.root:
            edits.append(node.edits)
            node = node.parent
        return cost, "".join(reversed(edits))


#: Turns that a task hands on at once.
BATCH_ROWS = 1024


def _in_order(turns: DataFrame, *order: str | Column) -> DataFrame:
    """Each conversation whole in one task, sorted on disk where memory is short."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _map_conversations(turns: DataFrame, work: Callable[[Iterator[dict]], Iterator[dict]], fields: str) -> DataFrame:
    """``work`` on the ordered turns of each conversation, which are read and written as a stream. Its rows hold
    ``fields``, and ``conv_id`` is added."""
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        out = ({**row, "conv_id": conv_id} for conv_id, group in groupby(rows, itemgetter("conv_id")) for row in work(group))
        while some := list(islice(out, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(some, arrow)

    return turns.mapInArrow(run, schema)


def turn_faults(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``fault``, the first that applies: ``blank`` without a visible
    character, ``duplicate`` of an earlier turn's role and text, ``truncated`` without closing punctuation, or null."""
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    visible = F.rtrim("text", F.lit(_BLANKS))
    return rows.withColumn("copy", F.row_number().over(copies)).select(
        "conv_id", "turn", "role", "text",
        F.when(visible == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))


def _repair(turns: Iterator[dict]) -> Iterator[dict]:
    """The turns of one conversation with their edits, each as soon as its edit is final."""
    search, waiting, places, last = EditSearch(), deque(), count(1), ""
    for turn in chain(turns, [None]):
        if turn is None:
            final = search.finish()[1]
        else:
            waiting.append(turn)
            final = search.add(turn["role"][:1], turn["fault"])
        for edit in final:
            row = {"text": ""} if edit == INSERT else waiting.popleft()
            if edit != DELETE:
                last = row["role"][0] if edit == KEEP else _turn_after(last)
            new_role = {KEEP: row.get("role"), DELETE: None}.get(edit, _ROLES.get(last))
            yield {**row, "place": next(places), "edit": edit, "new_role": new_role}


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """Every turn with its ``edit`` (K, R, D or I: kept, role changed, deleted, inserted) and ``new_role``.

    Turns are taken by number, null first; equal numbers by role and text. ``place`` counts the turns of a
    conversation in their repaired order. Deleted turns stay in the table with a null ``new_role``; inserted ones have
    a null ``turn``, ``role`` and ``fault`` and an empty text. Null roles and texts count as empty, turns without a
    conversation id form one conversation. An empty table gives an empty result.
    """
    faults = _in_order(turn_faults(turns, conv_col, turn_col, role_col, text_col),
                       F.col("turn").asc_nulls_first(), "role", "text")
    return _map_conversations(faults, _repair, "place bigint, turn bigint, role string, fault string, edit string, "
                                               "new_role string, text string")


def _summary(turns: Iterator[dict]) -> Iterator[dict]:
    found = Counter()
    audit, digest, between = [], hashlib.sha256(), b""
    low = high = last_role = None
    for row in turns:
        edit, fault, turn = row["edit"], row["fault"], row["turn"]
        audit.append(edit)
        found["cost"] += _COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != DELETE:
            digest.update(between + f"{row['new_role']}:{row['text']}".encode())
            between = b"\n"
        if edit == INSERT:
            continue
        found[fault] += 1
        role = row["role"][:1]
        found["illegal"] += last_role is not None and last_role + role not in ("su", "ua", "au")
        last_role = role
        if turn is not None and turn != high:  # numbers come in order
            low, high = (turn if low is None else low), turn
            found["numbers"] += 1
    yield {"gaps": 0 if low is None else high - low + 1 - found["numbers"], "audit": "".join(audit),
           "repaired_sha256": digest.hexdigest(),
           **{name: found[name] for name in ("blank", "duplicate", "truncated", "illegal", "cost")}}


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired_turns`: ``gaps`` in the turn numbers, turns that were ``blank``,
    ``duplicate`` or ``truncated``, ``illegal`` successions of roles, the edits' ``cost`` and letters (``audit``), and
    a digest of the repaired turns as ``role:text`` lines. Every conversation with a turn has a row."""
    return _map_conversations(_in_order(repaired, "place"), _summary, (
        "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
        "repaired_sha256 string"))
