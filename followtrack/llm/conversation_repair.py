"""Repair of damaged conversations at the least cost.

A sound conversation alternates between user and assistant, starts with the user, perhaps after
a system turn, and ends with the assistant.  Every turn is kept, given the other role or deleted,
and missing turns are inserted.  A depth-first branch and bound finds the cheapest edits, and
among equally cheap ones the first in alphabetical order.

Conversations are read as streams in order of their turns.  A long one is solved stretch by
stretch, from every state in which a stretch may begin to every state in which it may end.  Turns
are passed on as soon as all ways to end agree on their edits, so memory does not grow with the
texts of a conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Costs of the edits, by their initials; a truncated turn that stays adds TRUNCATED.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5
STRETCH = 64  # turns that are solved together
# From any state, two insertions and a deletion at most replace what another state makes possible.
AHEAD = 2 * COST[INSERT] + COST[DELETE]

# States: what the repaired conversation ends with so far.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {("s", EMPTY): SYSTEM, **{("u", s): USER for s in (EMPTY, SYSTEM, ASSISTANT)}, ("a", USER): ASSISTANT}
WHOLE = (EMPTY, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
_WORD = re.compile(r"[^\x20\x09-\x0D]")
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


def _wanted(state: int) -> str:
    """The role that may come next besides a first system turn."""
    return "a" if state == USER else "u"


def _moves(turn: str | None, state: int) -> list[tuple[int, str, int]]:
    """(cost, edit, next state) of every edit of ``turn``: the initial of its role and its fault
    (x: must go, t: truncated, else a blank).  Without a turn only insertions remain."""
    wanted = _wanted(state)
    moves = [(COST[INSERT], INSERT, AFTER[wanted, state])]
    if turn is None:
        return moves
    moves.append((COST[DELETE], DELETE, state))
    if turn[1] != "x":
        extra = TRUNCATED if turn[1] == "t" else 0
        if (turn[0], state) in AFTER:
            moves.append((extra, KEEP, AFTER[turn[0], state]))
        if turn[0] != wanted:
            moves.append((extra + COST[REROLE], REROLE, AFTER[wanted, state]))
    return moves


@lru_cache(maxsize=100_000)
def solve(turns: tuple[str, ...], entry: int, last: bool) -> dict[int, tuple[int, str]]:
    """Cheapest (cost, edits) for every state in which ``turns`` may end when begun in ``entry``;
    behind the ``last`` turn of a conversation only whole ones, with insertions to get there.

    The stack holds open prefixes, the cheapest edit on top.  A prefix is dropped if another one
    reached the same turn and state at less cost, or with earlier edits at the same cost, or if
    even the least cost of the turns left can't beat the results found so far.
    """
    bound = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        bound[i] = bound[i + 1] + (COST[DELETE] if turns[i][1] != " " else 0)
    ends, ahead = (WHOLE, 0) if last else (range(4), AHEAD)
    best: dict[int, tuple[int, str]] = {}
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, entry, 0, "")]
    while stack:
        at, state, cost, edits = stack.pop()
        known = reached.get((at, state))
        if known is not None and known <= (cost, edits):
            continue
        reached[at, state] = cost, edits
        if best and cost + bound[at] > min(best.values())[0] + ahead:
            continue
        if at == len(turns):
            if state in ends and (state not in best or (cost, edits) < best[state]):
                best[state] = cost, edits
            if not last:
                continue
        moves = _moves(turns[at] if at < len(turns) else None, state)
        for extra, edit, then in sorted(moves, reverse=True):
            stack.append((at + (edit != INSERT), then, cost + extra, edits + edit))
    return best


def _fault(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn: blank, duplicate of an earlier one, or truncated."""
    if not _WORD.search(text):
        return "blank"
    key = hashlib.blake2b(f"{role}\0{text}".encode("utf-8", "surrogatepass"), digest_size=12).digest()
    if key in seen:
        return "duplicate"
    seen.add(key)
    return None if _LAST.search(text)[1] in ".!?" else "truncated"


_CODE = {"blank": "x", "duplicate": "x", "truncated": "t", None: " "}


def _apply(rows: list[tuple], edits: str, state: int) -> Iterator[tuple]:
    """The edited turns: (turn, role, text, fault, edit, new role)."""
    rest = iter(rows)
    for edit in edits:
        turn, role, text, fault = (None, None, "", None) if edit == INSERT else next(rest)
        initial = role[:1] if edit == KEEP else _wanted(state)
        if edit != DELETE:
            state = AFTER[initial, state]
        yield turn, role, text, fault, edit, None if edit == DELETE else role if edit == KEEP else ROLES[initial]


def repaired(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Repair one conversation, given as (turn, role, text) in order."""
    seen: set[bytes] = set()
    held: list[tuple[list[tuple], dict]] = []  # stretches not yet decided: rows, and (entry, edits) by exit
    costs, start, stretch = {EMPTY: 0}, EMPTY, []
    following = next(turns, None)
    while following is not None:
        turn, role, text = following
        stretch.append((turn, role, text, _fault(role, text, seen)))
        following = next(turns, None)
        if len(stretch) < STRETCH and following is not None:
            continue
        codes = tuple((r[1][:1] or " ") + _CODE[r[3]] for r in stretch)
        ways: dict[int, tuple[int, str, int, str]] = {}
        for entry, before in costs.items():
            past = _path(held, entry)[1]
            for end, (cost, edits) in solve(codes, entry, following is None).items():
                way = (before + cost, past + edits, entry, edits)
                ways[end] = min(way, ways.get(end, way))
        costs = {end: way[0] for end, way in ways.items()}
        held.append((stretch, {end: way[2:] for end, way in ways.items()}))
        stretch = []
        if following is None:
            final = min(ways, key=lambda end: ways[end][:2])
            yield from _settled(held, final, start)
        else:
            # Where all ways to end came through one state, everything before it is decided.
            states, n = set(ways), len(held)
            while n and len(states) > 1:
                n -= 1
                states = {held[n][1][s][0] for s in states}
            if n and len(states) == 1:
                state = states.pop()
                yield from _settled(held[:n], state, start)
                held, start = held[n:], state


def _path(held: list[tuple[list[tuple], dict]], end: int) -> tuple[list[str], str]:
    """The edits of each held stretch on the way to ``end``, and all of them together."""
    found = []
    for _, ways in reversed(held):
        end, edits = ways[end]
        found.append(edits)
    return found[::-1], "".join(reversed(found))


def _settled(held: list[tuple[list[tuple], dict]], end: int, state: int) -> Iterator[tuple]:
    rows = [row for stretch, _ in held for row in stretch]
    yield from _apply(rows, _path(held, end)[1], state)


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def repair(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every edited turn of every conversation: the conversation, ``place`` (from 0), ``edit``,
    ``new_role`` (NULL if deleted), and as found ``turn``, ``role``, ``text`` and ``fault``.

    Turns run in ascending order with NULL first, then by role and text.  Inserted turns have a
    NULL turn and role and an empty text.  A NULL role or text counts as one blank.  Rows without a
    conversation form one together.  Repeated rows count as duplicates.  Other columns are left
    out.  Each conversation lies in one partition in order of ``place``.
    """
    rows = df.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        *[F.coalesce(c, F.lit(" ")).alias(n) for n, c in (("role", F.col(role)), ("text", F.col(text)))],
    ).repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    added = StructType.fromDDL("place long, edit string, new_role string, role string, text string, fault string")
    schema = StructType([StructField(conversation, rows.schema[0].dataType), StructField("turn", rows.schema[1].dataType), *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for name, turns in groupby(_streamed(batches), key=itemgetter(0)):
            for place, (at, was, words, fault, edit, now) in enumerate(repaired(r[1:] for r in turns)):
                out.append((name, at, place, edit, now, was, words, fault))
                size += len(words) + 50
                if size > 4_000_000:
                    yield _batch(out, arrow)
                    out, size = [], 0
        if out:
            yield _batch(out, arrow)

    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def report(repaired_turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation of the output of ``repair``: gaps between turn numbers, turns
    with each fault, ``illegal`` neighbours as found, the cost, the edits in order (``audit``) and
    the SHA-256 of the repaired turns as lines of role:text."""
    fields = StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    names = [conversation, "turn", "edit", "new_role", "role", "text", "fault"]
    schema = StructType([repaired_turns.schema[conversation], *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for name, turns in groupby(_streamed(batches), key=itemgetter(0)):
            out.append((name, *_summary(turns)))
            if len(out) == 10_000:
                yield _batch(out, arrow)
                out = []
        if out:
            yield _batch(out, arrow)

    arrow = to_arrow_schema(schema)
    return repaired_turns.select(*names).mapInArrow(run, schema)


def _summary(turns: Iterator[tuple]) -> tuple:
    faults, edits, digest = {"blank": 0, "duplicate": 0, "truncated": 0}, [], hashlib.sha256()
    first = latest = previous = None
    distinct = illegal = cost = lines = 0
    for _, turn, edit, new_role, role, text, fault in turns:
        edits.append(edit)
        cost += COST[edit] + (TRUNCATED if fault == "truncated" and edit != DELETE else 0)
        if edit != DELETE:
            digest.update(f"{chr(10) if lines else ''}{new_role}:{text}".encode("utf-8", "surrogatepass"))
            lines += 1
        if edit == INSERT:
            continue
        if fault:
            faults[fault] += 1
        if previous is not None and previous + role[:1] not in ("su", "ua", "au"):
            illegal += 1
        previous = role[:1]
        if turn is not None and turn != latest:  # turns come in order
            first, latest, distinct = turn if first is None else first, turn, distinct + 1
    gaps = latest - first + 1 - distinct if distinct else 0
    return gaps, *faults.values(), illegal, cost, "".join(edits), digest.hexdigest()
