"""Repair of conversations whose turns were lost, repeated, cut off or given the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Each turn becomes one letter for its role and
fault, and a conversation the word that its letters spell. The cheapest repair
depends on what follows, so words are read from their end through an automaton.
Each node stands for all endings that cost the same from every point of the
grammar, up to a constant, and knows the best next edit for each. There are few
such nodes, all conversations share them, and each is worked out once.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.common import saved

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Faults of a turn. A letter's place in LETTERS is that of its role in ROLES times four, plus its fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES, LETTERS = "sua?", "abcdefghijklmnop"
#: Points of the grammar: where a conversation starts, and after a system, user and assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The role that each point asks for, and the point after it.
NEXT = {START: ("user", AFTER_USER), AFTER_SYSTEM: ("user", AFTER_USER), AFTER_USER: ("assistant", AFTER_ASSISTANT), AFTER_ASSISTANT: ("user", AFTER_USER)}
MEASURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def after(point: int, role: str) -> int | None:
    """The point after a turn of the role with this initial, if the grammar allows it."""
    if point == START and role == "s":
        return AFTER_SYSTEM
    return NEXT[point][1] if NEXT[point][0][0] == role else None


class Node:
    """All endings with these costs; for each point of the grammar the next edit and the point that it leads to."""

    def __init__(self, options: list[list[tuple[int, str, int]]]):
        best = [min(x, default=None) for x in options]
        # Insertions lead to another point before the same ending; two of them lead anywhere.
        for _ in range(3):
            moves = [(best[NEXT[p][1]][0] + INSERT_COST, INSERT, NEXT[p][1]) if best[NEXT[p][1]] else None for p in range(4)]
            best = [min((x for x in (old, new) if x), default=None) for old, new in zip(best, moves)]
        self.least = min(x[0] for x in best)
        self.costs = tuple(x[0] - self.least for x in best)
        self.moves = tuple(x[1:] for x in best)


#: The end of every conversation; nothing follows, so an edit may be missing.
END = Node([[(0, "", START)], [], [], [(0, "", AFTER_ASSISTANT)]])


@lru_cache(maxsize=None)
def _node(letter: str, costs: tuple[int, ...]) -> Node:
    role, fault = divmod(LETTERS.index(letter), 4)
    options = []
    for point in range(4):
        found = [(DELETE_COST + costs[point], DELETE, point)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            kept, reroled = after(point, ROLES[role]), NEXT[point][1]
            if kept is not None:
                found.append((extra + costs[kept], KEEP, kept))
            found.append((extra + REROLE_COST + costs[reroled], REROLE, reroled))
        options.append(found)
    return Node(options)


def cheapest_repair(word: str) -> tuple[int, str]:
    """The least cost of making a conversation sound, and its edits in order; of equally cheap ones the first in ASCII order."""
    path = [END]
    cost = END.least
    for letter in reversed(word):
        path.append(_node(letter, path[-1].costs))
        cost += path[-1].least
    cost += path[-1].costs[START]
    edits, point = [], START
    while True:
        edit, point = path[-1].moves[point]
        if not edit:
            return cost, "".join(edits)
        edits.append(edit)
        if edit != INSERT:
            path.pop()


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with ``content``, which is equal for equal roles and texts and orders the turns of one number."""
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", F.xxhash64("role", "text").alias("content"))


def _letters(turns: DataFrame) -> DataFrame:
    """Each turn's letter, without its text."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    fault = F.when(text == "", BLANK).when(F.right(text, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    role = F.pmod(F.array_position(F.array(*map(F.lit, ROLES[:3])), F.left(F.coalesce("role", F.lit("")), F.lit(1))) - 1, F.lit(4))
    narrow = turns.select("conv_id", "turn", "content", role.cast("int").alias("role"), fault.alias("fault")).repartition("conv_id")
    before = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("turn")) - 1
    fault = F.when((F.col("fault") != BLANK) & (before > 0), DUPLICATE).otherwise(F.col("fault"))
    return narrow.select("conv_id", "turn", "content", F.substring(F.lit(LETTERS), 4 * F.col("role") + fault + 1, F.lit(1)).alias("letter"))


def _measured(word: str) -> tuple:
    """Faulty turns by fault, neighbouring turns with roles that must not follow each other, least cost and edits."""
    faults = [sum(word.count(LETTERS[4 * role + fault]) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    roles = "".join(ROLES[LETTERS.index(x) // 4] for x in word)
    legal = sum(roles[k : k + 2] in ("su", "ua", "au") for k in range(len(roles) - 1))
    return (*faults, max(len(roles) - 1, 0) - legal, *cheapest_repair(word))


class _Word:
    """A conversation whose turns are still coming in."""

    def __init__(self):
        self.letters, self.first, self.last, self.numbers = io.StringIO(), None, None, 0

    def add(self, turn: int | None, letter: str) -> None:
        self.letters.write(letter)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (gaps, *_measured(self.letters.getvalue()))


class _Digest:
    """A repaired conversation whose turns are still coming in."""

    def __init__(self):
        self.hash, self.between = hashlib.sha256(), b""

    def add(self, role: str, text: str) -> None:
        self.hash.update(self.between + f"{role}:{text}".encode())
        self.between = b"\n"

    def result(self) -> tuple:
        return (self.hash.hexdigest(),)


def _by_conversation(make, schema: pa.Schema):
    """One row for each conversation, from rows in its order; no more than a batch of them is held."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, state = None, None
        for batch in batches:
            done = []
            for conversation, *values in zip(*(x.to_pylist() for x in batch.columns)):
                if state is None or conversation != open_id:
                    if state:
                        done.append((open_id, *state.result()))
                    open_id, state = conversation, make()
                state.add(*values)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (open_id, *state.result())))], schema)
    return run


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each sound conversation, from its edits followed by its turns in order."""
    names = ["conv_id", "place", "edit", "role", "text"]
    conversation, edits, at, point, place = None, "", 0, START, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, point, place
        while edits[at : at + 1] == INSERT:
            role, point = NEXT[point]
            yield conversation, place, INSERT, role, ""
            at, place = at + 1, place + 1

    def turns(batch: pa.RecordBatch) -> Iterator[tuple]:
        nonlocal conversation, edits, at, point, place
        for own, audit, role, text in zip(*(x.to_pylist() for x in batch.columns)):
            if audit is not None:
                conversation, edits, at, point, place = own, audit, 0, START, 0
                yield from inserted()
                continue
            edit = edits[at]
            at += 1
            if edit != DELETE:
                role, point = NEXT[point] if edit == REROLE else (role, after(point, role[0]))
                yield conversation, place, edit, role, text
                place += 1
            yield from inserted()

    for batch in batches:
        rows = list(turns(batch))
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, types)], names)


def repair_audits(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that make it sound.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored. Turns
    come in the order of ``turn``, nulls first; those with one number in the order
    of a hash of role and text. A turn's first fault counts: ``blank`` (null, empty
    or white space), ``duplicate`` (role and text came before) or ``truncated``
    (ends without ``.``, ``!`` or ``?``). A role counts by its first letter; null
    and unknown roles never fit.

    Edits are K (keep a turn), R (give it the role that fits), D (delete it) and I
    (insert an empty turn); blank and duplicate turns must go. Returns ``conv_id``,
    ``gaps`` (missing turn numbers), the number of turns with each fault,
    ``illegal`` (turns that must not follow the one before), ``cost`` and
    ``audit``, the edits in order; of equally cheap ones the first in ASCII order.
    Every ``conv_id`` of ``conversations`` gets a row, also without turns.

    Texts are not shuffled. Turns pass through in order, so of a conversation of any
    length only one letter for each turn is held.
    """
    letters = _letters(_turns(turns))
    if conversations is not None:
        letters = letters.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit("").alias("letter")).distinct(), allowMissingColumns=True)
    ordered = letters.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content").select("conv_id", "turn", "letter")
    schema = pa.schema([("conv_id", pa.int64()), *((x, pa.int64()) for x in MEASURES), ("audit", pa.string())])
    return ordered.mapInArrow(_by_conversation(_Word, schema), ", ".join(["conv_id long", *(f"{x} long" for x in MEASURES), "audit string"]))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits in ``audits``: ``conv_id, place, edit, role, text``, with places from 0.

    Rows of a conversation lie together, in order.
    """
    rows = audits.select("conv_id", "audit").unionByName(_turns(turns), allowMissingColumns=True).repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "content").select("conv_id", "audit", "role", "text")
    return ordered.mapInArrow(_repair, "conv_id long, place long, edit string, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repair_audits`` with ``repaired_sha256``: the hash of each repaired conversation's lines ``role:text``."""
    audits = saved(repair_audits(turns, conversations), "audits")
    schema = pa.schema([("of", pa.int64()), ("sha256", pa.string())])
    hashes = repaired_turns(turns, audits).select("conv_id", "role", "text").mapInArrow(_by_conversation(_Digest, schema), "of long, sha256 string")
    empty = hashlib.sha256().hexdigest()
    return audits.join(hashes, audits.conv_id.eqNullSafe(hashes.of), "left").select(*audits.columns, F.coalesce("sha256", F.lit(empty)).alias("repaired_sha256"))
