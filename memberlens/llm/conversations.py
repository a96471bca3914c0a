"""Conversations with faults, repaired at the least cost so that their roles alternate.

A repaired conversation has an optional system turn, then user and assistant turns in pairs. Each turn is kept, given
another role or deleted, and empty turns can be inserted; the cheapest series of edits is searched turn by turn, with
one survivor for each state of the role pattern. The survivors' edits form a tree of back pointers with reference
counts. As soon as all survivors share an ancestor, the edits up to it are final: they are written and forgotten, so a
long conversation needs no more memory than its undecided end. Of equally cheap edits the first in ASCII order win,
which compares all that is undecided of both.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.tables import broadcast_if_small, stored

RETAG, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  #: costs of a new role, a deletion, an insertion and a cut-off turn that stays
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\v\f\r"
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn; the first and last can end.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")
TURNS = "conv_id bigint, position bigint, role string, text string"
#: A survivor this much dearer than another can't win: two inserted turns and a deleted system turn make the states equal.
HOPELESS = 2 * INSERT + DELETE
#: Turns between two searches for a common ancestor.
SETTLE_EVERY = 16


class Edit:
    """A node of the tree: an edit (its initial, then that of a new role) after those of its parents."""

    __slots__ = ("parent", "edit", "depth", "refs")

    def __init__(self, parent: Edit | None, edit: str):
        self.parent, self.edit, self.refs = parent, edit, 1
        self.depth = parent.depth + 1 if parent else 0


class CheapestEdits:
    """Finds the cheapest edits of a conversation; ``settled`` is called with each edit once it is final."""

    def __init__(self, settled: Callable[[str], None]):
        self.settled = settled
        self.root = Edit(None, "")
        self.best = {START: (0, self.root)}
        self.turns = 0
        self._insert(self.best)

    def append(self, initial: str, must_go: bool, cut_off: bool) -> None:
        """Takes the next turn by its role's initial."""
        best: dict[int, tuple[int, Edit]] = {}
        extra = CUT_OFF if cut_off else 0
        for state, (cost, node) in self.best.items():
            self._offer(best, state, cost + DELETE, node, "D")
            if not must_go:
                self._offer(best, NEXT.get((state, initial)), cost + extra, node, "K")
                for role in ROLES:
                    self._offer(best, NEXT.get((state, role)), cost + extra + RETAG, node, "R" + role)
        self._insert(best)
        limit = HOPELESS + min(cost for cost, _ in best.values())
        hopeless = [best.pop(state) for state in list(best) if best[state][0] > limit]
        for _, node in (*self.best.values(), *hopeless):
            self._release(node)
        self.best = best
        self.turns += 1
        if self.turns % SETTLE_EVERY == 0:
            self._settle(next(iter(best.values()))[1])

    def finish(self) -> int:
        """Settles all remaining edits; their total cost."""
        end: dict[int, tuple[int, Edit]] = {}
        for state in (START, ASSISTANT):
            if state in self.best:
                cost, node = self.best[state]
                self._offer(end, START, cost, node, "")
        for _, node in self.best.values():
            self._release(node)
        cost, node = end[START]
        self._settle(node)
        return cost

    def _insert(self, best: dict[int, tuple[int, Edit]]) -> None:
        for state, role in ((START, "u"), (SYSTEM, "u"), (ASSISTANT, "u"), (USER, "a")):
            if state in best:
                cost, node = best[state]
                self._offer(best, NEXT[state, role], cost + INSERT, node, "I" + role)

    def _offer(self, best: dict[int, tuple[int, Edit]], state: int | None, cost: int, parent: Edit, edit: str) -> None:
        """Makes a path the survivor of its state if it is cheaper, or as cheap and earlier in order."""
        if state is None:
            return
        old = best.get(state)
        if old and (old[0] < cost or old[0] == cost and not self._is_first(parent, edit, old[1])):
            return
        parent.refs += 1
        best[state] = (cost, Edit(parent, edit))
        if old:
            self._release(old[1])

    @staticmethod
    def _is_first(parent: Edit, edit: str, other: Edit) -> bool:
        mine, others, node = [edit[:1]], [], parent
        while node is not other:
            if node.depth >= other.depth:
                mine.append(node.edit[:1])
                node = node.parent
            else:
                others.append(other.edit[:1])
                other = other.parent
        return "".join(reversed(mine)) < "".join(reversed(others))

    @staticmethod
    def _release(node: Edit | None) -> None:
        while node:
            node.refs -= 1
            if node.refs:
                return
            node = node.parent

    def _settle(self, survivor: Edit) -> None:
        """Writes the edits that all survivors share."""
        path = []
        while survivor is not self.root:
            path.append(survivor)
            survivor = survivor.parent
        while path and self.root.refs == 1:
            self.root = path.pop()
            self.root.parent = None
            self.settled(self.root.edit)


class Repair:
    """The repair of one conversation, whose turns arrive in order; ``write`` gets the role and text of each repaired turn."""

    def __init__(self, write: Callable[[str, str], None]):
        self.write = write
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = None
        self.distinct = 0
        self.audit: list[str] = []
        self.waiting: deque[tuple[str, str]] = deque()
        self.before: tuple | None = None
        self.edits = CheapestEdits(self._apply)

    def append(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        """Takes the next turn; ``seen`` tells whether an earlier one has the same role and text."""
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        initial, ending = role[:1], text.rstrip(SPACE)[-1:]
        if self.before and self.before[1][:1] + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        fault = ("blank" if not ending else "duplicate" if seen or self.before == (turn, role, text)
                 else "truncated" if ending not in ".!?" else None)
        if fault:
            self.counts[fault] += 1
        self.before = (turn, role, text)
        self.waiting.append((role, text))
        self.edits.append(initial, fault in ("blank", "duplicate"), fault == "truncated")

    def finish(self) -> dict[str, int | str]:
        """Writes the remaining turns; the conversation's faults, cost and edits."""
        cost = self.edits.finish()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": "".join(self.audit)}

    def _apply(self, edit: str) -> None:
        if not edit:
            return
        self.audit.append(edit[0])
        role, text = ("", "") if edit[0] == "I" else self.waiting.popleft()
        if edit[0] != "D":
            self.write(ROLES.get(edit[1:], role), text)


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) sorted within tasks by conversation, with ``seen`` for repeated turns.

    Turns without number come first, and turns of one number stand by role and text. Missing roles and texts count as empty.
    """
    turns = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    content, place = F.xxhash64("role", "text"), F.struct(F.col("turn").isNotNull(), "turn")
    repeated = stored(turns.groupBy("conv_id", content.alias("content")).agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-turns").select(
        F.col("conv_id").alias("of_conv"), "content", "first")
    seen = turns.join(broadcast_if_small(repeated), F.col("conv_id").eqNullSafe(F.col("of_conv")) & (content == F.col("content")), "left")
    return (seen.select("conv_id", "turn", "role", "text", F.coalesce(place > F.col("first"), F.lit(False)).alias("seen"))
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired text for every conversation of ``turns`` (conv_id, turn, role, text).

    A turn's first fault counts: blank, a duplicate of an earlier turn, or cut off (without a final ``.``, ``!`` or ``?``).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not follow each other. ``audit`` has the
    initials of the edits Keep, Rerole, Delete and Insert. The digest is the SHA-256 of the repaired ``role:text`` lines.
    """
    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def line(role: str, text: str) -> None:
            digest.update(f"{'' if first.pop() else chr(10)}{role}:{text}".encode())
            first.append(False)

        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        made = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)
        repair, conv, digest, first = None, None, None, []
        for batch in batches:
            rows = []
            for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "seen"))):
                if repair is None or conv_id != conv:
                    if repair:
                        rows.append({"conv_id": conv, **repair.finish(), "repaired_sha256": digest.hexdigest()})
                    repair, conv, digest, first = Repair(line), conv_id, hashlib.sha256(), [True]
                repair.append(*turn)
            yield made(rows)
        if repair:
            yield made([{"conv_id": conv, **repair.finish(), "repaired_sha256": digest.hexdigest()}])

    return in_order(turns).mapInArrow(reported, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role and text of every turn."""
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turn(role: str, text: str) -> None:
            rows.append((conv, position[0], role, text))
            position[0] += 1

        def made() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))], ["conv_id", "position", "role", "text"])

        repair, conv, position, rows = None, None, [0], []
        for batch in batches:
            for conv_id, *values in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "seen"))):
                if repair is None or conv_id != conv:
                    if repair:
                        repair.finish()
                    repair, conv, position[0] = Repair(turn), conv_id, 0
                repair.append(*values)
            yield made()
            rows.clear()
        if repair:
            repair.finish()
            yield made()

    return in_order(turns).mapInArrow(written, TURNS)
