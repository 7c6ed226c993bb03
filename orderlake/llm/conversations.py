"""Repairing the structure of chats with the fewest edits.

A sound conversation may begin with a system turn; user and assistant then take turns, and
the assistant has the last word. Each turn is kept, given another role or deleted, and
missing turns are inserted. The cheapest edits are found by iterative-deepening A*: a
depth-first search tries the edits in the order of their initials while their cost stays
within a bound that rises from one search to the next. States that failed are remembered
with what was left to spend, so none is searched twice in vain. The first path that
ends well is the cheapest, and of equally cheap ones the first in ASCII order.

Long conversations are searched in pieces. A piece is settled as soon as every path that can
still win agrees on it, so memory does not grow with the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
TURNS_PER_PIECE = 48
TURNS_PER_BATCH = 1000

# What came last: nothing, the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ENDS = (NOTHING, ASSISTANT)
LEGAL_PAIRS = {"su", "ua", "au"}
# What it costs at most to go on from one state (row) as from another (column).
DETOUR = ((0, 0, 5, 0), (12, 0, 5, 10), (7, 5, 0, 5), (2, 0, 5, 0))


@dataclass(slots=True)
class Turn:
    turn: int | None
    role: str | None
    text: str | None
    fault: str | None
    gap: int
    illegal: bool

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")


def next_speaker(state: int) -> tuple[str, int]:
    """The role that user or assistant must have after ``state``, and the state it leads to."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def cheapest_edits(turns: list[Turn], start: int, ends: tuple[int, ...], most: int | None = None) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from ``start`` to one of ``ends``; None if they cost over ``most``."""
    # Every fault costs a deletion at least, every other turn without a proper role a new role.
    least = [0]
    for t in reversed(turns):
        least.append(least[-1] + (COSTS[DELETE] if t.fault else COSTS[REROLE] if (t.role or "")[:1] not in ("s", "u", "a") else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, budget: int) -> str | None:
        if at == len(turns) and state in ends:
            return ""
        if least[at] > budget or failed.get((at, state), -1) >= budget:
            return None
        role, after = next_speaker(state)
        steps = [(INSERT, COSTS[INSERT], at, after)]
        if at < len(turns):
            steps.insert(0, (DELETE, COSTS[DELETE], at + 1, state))
            if not turns[at].must_go:
                extra = TRUNCATED_COST if turns[at].fault else 0
                kept = AFTER.get((state, (turns[at].role or "")[:1]))
                if kept is not None:
                    steps.append((KEEP, COSTS[KEEP] + extra, at + 1, kept))
                steps.append((REROLE, COSTS[REROLE] + extra, at + 1, after))
        for edit, cost, then, reached in steps:
            if cost <= budget and (rest := search(then, reached, budget - cost)) is not None:
                return edit + rest
        failed[at, state] = budget
        return None

    bound = least[0]
    while most is None or bound <= most:
        if (found := search(0, start, bound)) is not None:
            return bound, found
        bound += 1
    return None


def edited(turns: list[Turn], state: int, edits: str) -> Iterator[tuple[str, Turn]]:
    """Carry out ``edits``: each with the turn it leaves, or the one it deletes."""
    waiting = iter(turns)
    for edit in edits:
        role, after = next_speaker(state)
        turn = Turn(None, role, "", None, 0, False) if edit == INSERT else next(waiting)
        if edit == KEEP:
            after = AFTER[state, turn.role[:1]]
        elif edit == REROLE:
            turn.role = role
        state = state if edit == DELETE else after
        yield edit, turn


def repaired_turns(turns: Iterable[Turn]) -> Iterator[tuple[str, Turn]]:
    """The cheapest edits of one conversation, given in order, with the turns they concern."""
    # Each path: its cost so far, and for each open piece the state before it and its edits.
    paths: dict[int, tuple[int, list[tuple[int, str]]]] = {NOTHING: (0, [])}
    open_pieces: list[list[Turn]] = []

    def go_on(piece: list[Turn], goals: list[tuple[int, ...]]) -> None:
        nonlocal paths
        reached: dict[int, tuple[int, list[tuple[int, str]]]] = {}
        for ends in goals:
            for state, (spent, steps) in sorted(paths.items(), key=lambda x: x[1][0]):
                best = reached.get(ends[-1])
                # A deletion of every turn and three insertions lead anywhere but to a leading system turn.
                most = best[0] - spent if best else len(piece) * COSTS[DELETE] + 3 * COSTS[INSERT]
                if found := cheapest_edits(piece, state, ends, most):
                    path = spent + found[0], [*steps, (state, found[1])]
                    text = lambda p: "".join(e for _, e in p[1])
                    if not best or (path[0], text(path)) < (best[0], text(best)):
                        reached[ends[-1]] = path
        paths = {x: p for x, p in reached.items() if all(q[0] + DETOUR[y][x] >= p[0] for y, q in reached.items())}
        open_pieces.append(piece)

    def settled() -> Iterator[tuple[str, Turn]]:
        while open_pieces and len({steps[0] for _, steps in paths.values()}) == 1:
            first = [steps.pop(0) for _, steps in paths.values()][0]
            yield from edited(open_pieces.pop(0), *first)

    piece: list[Turn] = []
    for turn in turns:
        if len(piece) == TURNS_PER_PIECE:
            go_on(piece, [(NOTHING,), (SYSTEM,), (USER,), (ASSISTANT,)])
            yield from settled()
            piece = []
        piece.append(turn)
    go_on(piece, [ENDS])
    yield from settled()


def judged_turns(rows: Iterable[tuple[int | None, str | None, str | None]]) -> Iterator[Turn]:
    """Find the faults of one conversation's ``(turn, role, text)``, given in order."""
    seen: set[bytes] = set()  # digests, so that long texts need no more memory than short ones
    last, before = None, None
    for turn, role, text in rows:
        said = (text or "").rstrip(SPACE)
        digest = hashlib.blake2b(f"{role}\0{text}".encode(), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if digest in seen else None if said[-1] in ".!?" else "truncated"
        seen.add(digest)
        gap = max(turn - last - 1, 0) if turn is not None and last is not None else 0
        illegal = before is not None and before + (role or "")[:1] not in LEGAL_PAIRS
        last, before = last if turn is None else turn, (role or "")[:1]
        yield Turn(turn, role, text, fault, gap, illegal)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, TURNS_PER_BATCH):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, TURNS_PER_BATCH).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == TURNS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


_EDITS = {"position": "long", "edit": "string", "turn": "long", "role": "string", "text": "string", "fault": "string",
          "gap": "long", "illegal": "boolean", "cost": "long"}
_REPORT = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
           "audit": "string", "repaired_sha256": "string"}
_ARROW = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def _id_type(turns: DataFrame) -> str:
    """Conversations are told apart by whole numbers or else by text."""
    return "long" if isinstance(turns.schema["conv_id"].dataType, T.IntegralType) else "string"


def _schemas(columns: dict[str, str]) -> tuple[str, pa.Schema]:
    return ", ".join(f"{c} {t}" for c, t in columns.items()), pa.schema([(c, _ARROW[t]) for c, t in columns.items()])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns(conv_id, turn, role, text)``, one row each.

    ``edit`` is ``K`` for a turn kept, ``R`` for one with a new role, ``D`` for one deleted and ``I`` for an
    inserted empty one; all rows but the deleted make up the repaired conversation, in order of ``position``.
    ``cost`` is what the edit costs: 0, 1, 2 or 5, and 5 more for a truncated turn that stays. ``fault`` is
    ``blank`` for a turn without visible characters, ``duplicate`` for a role and text that came before, and
    ``truncated`` for a text that doesn't end in ``.``, ``!`` or ``?``; the first two are always deleted. ``gap``
    counts the turn numbers missing before the turn, ``illegal`` says whether it may not follow the one before.

    Turns are taken by number, null first, then by role and text. A null text is blank, a null or unknown
    role never fits. Rows with a null ``conv_id`` are one conversation. Repeated rows are duplicates. No turns
    give no rows. Other columns are ignored. A conversation passes through one task, which reads it from
    sorted files and holds only its open pieces and 16 bytes a turn.
    """
    read = {"conv_id": _id_type(turns), "turn": "long", "role": "string", "text": "string"}
    ddl, schema = _schemas({"conv_id": read["conv_id"]} | _EDITS)

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            found = repaired_turns(judged_turns(r[1:] for r in own))
            for position, (edit, t) in enumerate(found, 1):
                cost = COSTS[edit] + (TRUNCATED_COST if t.fault == "truncated" and edit != DELETE else 0)
                yield conv_id, position, edit, t.turn, t.role, t.text, t.fault, t.gap, t.illegal, cost

    return turns.select(*[F.col(c).cast(t) for c, t in read.items()]).repartition("conv_id").sortWithinPartitions(*read) \
        .mapInArrow(lambda batches: _batches(repaired(_rows(batches)), schema), ddl)


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults by kind, the missing turn numbers, and cost, initials and outcome of its repair.

    ``repaired_sha256`` is the digest of the repaired conversation's ``role:text`` lines. See ``repair_conversations``.
    """
    ddl, schema = _schemas({"conv_id": _id_type(turns)} | _REPORT)

    def reported(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            faults, sums, audit, digest = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [0, 0, 0], [], None
            for _, _, edit, _, role, text, fault, *numbers in own:
                audit.append(edit)
                sums = [a + b for a, b in zip(sums, numbers)]
                if fault:
                    faults[fault] += 1
                if edit != DELETE:
                    line = f"{role}:{text}".encode()
                    if digest is None:
                        digest = hashlib.sha256(line)
                    else:
                        digest.update(b"\n" + line)
            yield conv_id, sums[0], *faults.values(), *sums[1:], "".join(audit), (digest or hashlib.sha256()).hexdigest()

    # The edits of a conversation follow each other within a partition.
    return repair_conversations(turns).mapInArrow(lambda batches: _batches(reported(_rows(batches)), schema), ddl)
