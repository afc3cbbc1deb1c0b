"""Repair of chat transcripts whose turns are missing, repeated, cut short or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
The cheapest edits that make it so are found by iterative-deepening A*: a depth-first search under a cost
bound that rises until a path gets through. Edits are tried in the order of their initials (Delete, Insert,
Keep, Rerole), so the first path found is also the first of all equally cheap ones by name. States that
failed are remembered with the cost that was left there, and not entered again with as little.

Spark gathers each conversation in one row, which is also what a training job reads.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPACE = " \t\n\v\f\r"
#: Roles that may follow each role; "" stands for the beginning and for the end.
FOLLOWS = {"": ("", "s", "u"), "s": ("u",), "u": ("a",), "a": ("", "u")}
ROLES = {"u": "user", "a": "assistant"}
#: Costs of the edits. A turn that was cut short costs one more unless it is deleted.
INSERT, REROLE, DELETE, CUT = 2, 2, 3, 1


class _Search:
    """One conversation: the initial of each turn's role, which turns must go, and which were cut short."""

    def __init__(self, roles: list[str], gone: list[bool], cut: list[bool]):
        self.roles, self.gone, self.cut = roles, gone, cut
        n = len(roles)
        # what the turns from i on cost at least by themselves, and the next turn from i on that may stay
        self.sure, self.next = [0] * (n + 1), [n] * (n + 2)
        # how many disjoint pairs of turns that cannot be neighbours begin at turn i or later; each takes an edit
        self.clashes = [0] * (n + 2)
        for i in reversed(range(n)):
            self.sure[i] = self.sure[i + 1] + (DELETE if gone[i] else CUT * cut[i])
            self.next[i] = self.next[i + 1] if gone[i] else i
            if not gone[i]:
                self.clashes[i] = self._with(roles[i], i + 1)

    def _with(self, role: str, i: int) -> int:
        """Disjoint clashing pairs if a turn of this role comes before turn i."""
        after = self.next[i]
        end = after == len(self.roles)
        if ("" if end else self.roles[after]) in FOLLOWS.get(role, ()):
            return 0 if end else self.clashes[after]
        return 1 if end else max(self.clashes[after], 1 + self.clashes[self.next[after + 1]])

    def least(self, i: int, role: str) -> int:
        """No more than what the turns from i on cost after a turn of this role."""
        return self.sure[i] + min(INSERT, REROLE) * self._with(role, i)

    def edits(self, i: int, role: str) -> list[tuple[str, int, int, str]]:
        """Initial, cost, next turn and role of every edit that is possible before or at turn i."""
        wanted = "a" if role == "u" else "u"
        insert = ("I", INSERT, i, wanted)
        if i == len(self.roles):
            return [insert]
        if self.gone[i]:
            return [("D", DELETE, i + 1, role), insert]
        more, own = CUT * self.cut[i], self.roles[i]
        keep = [("K", more, i + 1, own)] if own and own in FOLLOWS[role] else []
        return [("D", DELETE, i + 1, role), insert, *keep, ("R", REROLE + more, i + 1, wanted)]

    def run(self) -> tuple[int, str]:
        bound = self.least(0, "")
        while True:
            found, over = self._descend(bound)
            if found is not None:
                return bound, found
            bound += over

    def _descend(self, bound: int) -> tuple[str | None, int]:
        """The first path of cost ``bound`` or less, or else by how much the nearest one missed it."""
        failed: dict[tuple[int, str], int] = {}
        over = DELETE + INSERT + CUT
        path: list[str] = []
        stack = [(0, "", bound, iter(self.edits(0, "")))]
        if not self.roles:
            return "", 0
        while stack:
            i, role, left, edits = stack[-1]
            for name, cost, j, then in edits:
                rest = left - cost
                short = self.least(j, then) - rest
                if short > 0:
                    over = min(over, short)
                elif j == len(self.roles) and "" in FOLLOWS[then]:
                    return "".join(path) + name, 0
                elif failed.get((j, then), -1) < rest:
                    path.append(name)
                    stack.append((j, then, rest, iter(self.edits(j, then))))
                    break
            else:
                failed[i, role] = max(left, failed.get((i, role), -1))
                stack.pop()
                if path:
                    path.pop()
        return None, over


def cheapest_edits(roles: list[str], gone: list[bool], cut: list[bool]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; the first by name among equally cheap ones."""
    return _Search(roles, gone, cut).run()


def repair_one(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, edits and repaired ``turns`` of one conversation, given as ``(turn, role, text)`` in order."""
    seen: set[tuple[str, str]] = set()
    roles, gone, cut = [], [], []
    blank = duplicate = 0
    for _, role, text in turns:
        said = text.rstrip(SPACE)
        repeated = bool(said) and (role, text) in seen
        seen.add((role, text))
        blank += not said
        duplicate += repeated
        roles.append(role[:1])
        gone.append(not said or repeated)
        cut.append(not gone[-1] and said[-1] not in ".!?")
    cost, audit = cheapest_edits(roles, gone, cut)
    repaired, at, last = [], 0, ""
    for edit in audit:
        wanted = "a" if last == "u" else "u"
        if edit == "I":
            repaired.append({"role": ROLES[wanted], "text": ""})
            last = wanted
            continue
        _, role, text = turns[at]
        at += 1
        if edit == "D":
            continue
        last = wanted if edit == "R" else role[:1]
        repaired.append({"role": ROLES[wanted] if edit == "R" else role, "text": text})
    numbers = {t for t, _, _ in turns if t is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": blank,
        "duplicate": duplicate,
        "truncated": sum(cut),
        "illegal": sum(b not in FOLLOWS.get(a, ()) or not b for a, b in zip(roles, roles[1:])),
        "cost": cost,
        "audit": audit,
        "turns": repaired,
    }


REPAIRED = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "turns array<struct<role: string, text: string>>"
)
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def repair(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``(conv_id, turn, role, text)``: its faults, the edits, and the repaired ``turns``.

    Turns are taken by ``turn``, NULL first, then by role and text. Each turn has at most one fault:
    ``blank`` (nothing but ASCII white space), ``duplicate`` (role and text occurred before) or ``truncated``
    (does not end in ``.``, ``!`` or ``?``). ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose
    roles cannot follow each other. ``audit`` holds the initials of the edits: blank and duplicate turns are
    deleted, others deleted, kept or given another role, and empty turns inserted.

    A NULL role or text reads as one space. Conversations in ``ids`` (``conv_id``) that have no turns get a row
    of zeros. Rows with a NULL ``conv_id`` form a conversation of their own. Other columns are ignored.
    """
    space = F.lit(" ")
    turn = F.struct("turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = conversations.select("conv_id", turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id").distinct().withColumn("turn", F.lit(None).cast(rows.schema["turn"].dataType)))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    added = StructType.fromDDL(REPAIRED)

    def run(batches):
        for batch in batches:
            told = [repair_one([(t["turn"], t["role"], t["text"]) for t in turns]) for turns in batch.column(1).to_pylist()]
            kinds = [pa.int64()] * 6 + [pa.string(), _TURNS]
            columns = [pa.array([r[f.name] for r in told], kind) for f, kind in zip(added, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", *added.names])

    return gathered.mapInArrow(run, StructType([conversations.schema["conv_id"], *added]))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """Replaces ``turns`` by ``repaired_sha256``, the digest of their lines ``role:text``."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
