"""Finds and repairs faults in the structure of conversations, with the fewest changes.

A sound conversation may open with a system turn; user and assistant then
alternate, and the assistant has the last word. Blank and repeated turns must
go, others may stay, change their role or go, and empty turns may be put in.

Which edits are cheapest is found by divide and conquer (Hirschberg): costs are
carried forward from the start and backward from the end, one figure for each
of four states, until they meet in the middle. The best state there splits the
conversation in two, and each half is solved alike, so no table of all turns
and states is kept. Long conversations are cut into segments of neighbouring
turn numbers. A segment is first summed up by its costs between any two
states, so segments are solved in different tasks and no task holds a
conversation as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from circula.llm.batches import SLICE_BYTES, text_slices
from circula.session import shared_dir

# Neighbouring turn numbers that form a segment: 2 to this power.
SEGMENT_BITS = 16

# What the turns kept so far end with. The role of a turn has the same numbers, 0 for any other role.
START, SYSTEM, USER, ASSISTANT = range(4)
LETTERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
INSERT_COST, RENAME_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
NEVER = 1 << 40

# Empty turns to put in to get from one state to another.
_INSERTS = {(START, START): 0, (START, USER): 1, (START, ASSISTANT): 2, (SYSTEM, SYSTEM): 0, (SYSTEM, USER): 1,
            (SYSTEM, ASSISTANT): 2, (USER, USER): 0, (USER, ASSISTANT): 1, (ASSISTANT, ASSISTANT): 0, (ASSISTANT, USER): 1}

# `moves[a][b]` is `(cost, order)` of getting from state a to b; the order ranks moves from the same state.
Moves = tuple[tuple[tuple[int, object], ...], ...]
# Costs per state, and the ranks of the edits that lead there when compared as text.
Reached = tuple[tuple[int, ...], tuple[int, ...]]


def _next(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _cheapest(options: Iterable[tuple[int, int, int, str]]) -> Moves:
    best = {}
    for a, b, cost, edits in options:
        best[a, b] = min(best.get((a, b), (NEVER, "")), (cost, edits))
    return tuple(tuple(best.get((a, b), (NEVER, "")) for b in range(4)) for a in range(4))


def _turn_moves(code: int) -> Moves:
    """Edits at one turn: empty turns before it (I), then keep (K), change role (R) or delete (D)."""
    fault, role = divmod(code, 4)
    options = []
    for (a, state), n in _INSERTS.items():
        cost, edits = n * INSERT_COST, "I" * n
        options.append((a, state, cost + DELETE_COST, edits + "D"))
        if fault in (SOUND, TRUNCATED):
            cost += TRUNCATED_COST * (fault == TRUNCATED)
            options.append((a, _next(state), cost + RENAME_COST, edits + "R"))
            if role == _next(state) or (state, role) == (START, SYSTEM):
                options.append((a, role, cost, edits + "K"))
    return _cheapest(options)


TURN_MOVES = [_turn_moves(code) for code in range(16)]
# After the last turn: nothing, or empty turns until the assistant has spoken.
END_MOVES = _cheapest([(START, START, 0, "")] + [(a, START, n * INSERT_COST, "I" * n) for (a, b), n in _INSERTS.items() if b == ASSISTANT])


def _only(state: int) -> tuple[int, ...]:
    return tuple(0 if s == state else NEVER for s in range(4))


def _forward(reached: Reached, moves: Moves) -> tuple[Reached, int]:
    """What is reached after a move, with costs relative to the least one, and that least cost."""
    best = [min((cost + moves[a][b][0], rank, moves[a][b][1]) for a, (cost, rank) in enumerate(zip(*reached))) for b in range(4)]
    order = sorted(range(4), key=lambda b: best[b][1:])
    least = min(best)[0]
    return (tuple(min(cost - least, NEVER) for cost, _, _ in best), tuple(order.index(b) for b in range(4))), least


def _backward(ahead: tuple[int, ...], moves: Moves) -> tuple[int, ...]:
    """Costs still to come before a move, from those after it, relative to the least one."""
    costs = [min(moves[a][b][0] + ahead[b] for b in range(4)) for a in range(4)]
    return tuple(min(cost - min(costs), NEVER) for cost in costs)


# Relative costs take few different values, so a step over a turn is computed once for all conversations.
@cache
def _forward_turn(reached: Reached, code: int) -> tuple[Reached, int]:
    return _forward(reached, TURN_MOVES[code])


@cache
def _backward_turn(ahead: tuple[int, ...], code: int) -> tuple[int, ...]:
    return _backward(ahead, TURN_MOVES[code])


def crossings(steps: Sequence, start: int, end: int, forward: Callable = _forward_turn, backward: Callable = _backward_turn) -> list[int]:
    """The state after each step on the cheapest way from `start` to `end`.

    Of equally cheap ways it is the one whose edits come first as text.
    """
    if len(steps) < 2:
        return [end] * len(steps)
    middle = len(steps) // 2
    reached, ahead = (_only(start), (0, 1, 2, 3)), _only(end)
    for step in steps[:middle]:
        reached, _ = forward(reached, step)
    for step in reversed(steps[middle:]):
        ahead = backward(ahead, step)
    state = min(range(4), key=lambda s: (reached[0][s] + ahead[s], reached[1][s]))
    return crossings(steps[:middle], start, state, forward, backward) + crossings(steps[middle:], state, end, forward, backward)


def segment_moves(codes: bytes) -> Moves:
    """All turns of a segment as one move between any two states."""
    moves = []
    for start in range(4):
        reached, spent = (_only(start), (0, 1, 2, 3)), 0
        for code in codes:
            reached, least = _forward_turn(reached, code)
            spent += least
        moves.append(tuple((min(cost + spent, NEVER), rank) for cost, rank in zip(*reached)))
    return tuple(moves)


def segment_edits(codes: bytes, start: int, end: int) -> str:
    """The cheapest edits that take a segment's turns from one state to another."""
    states = crossings(codes, start, end)
    return "".join(TURN_MOVES[code][a][b][1] for code, a, b in zip(codes, [start, *states], states))


def _groups(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Sorted rows grouped by their first `width` columns, read as they come."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[:width])


def _as_batches(rows: Iterator[tuple], types: list[pa.DataType], size: Callable[[tuple], int] = lambda row: 100) -> Iterator[pa.RecordBatch]:
    """Record batches of about `SLICE_BYTES`."""
    held, used = [], 0
    names = [f"c{i}" for i in range(len(types))]
    for row in rows:
        held.append(row)
        used += size(row)
        if used >= SLICE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, used = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _keyed(turns: DataFrame) -> DataFrame:
    """Adds the segment of each turn and its place in the order of turns, for any conversation at any length."""
    turn, role, text = F.col("turn").cast("long"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id", F.coalesce(F.shiftright(turn, SEGMENT_BITS), F.lit(-1 << 50)).alias("segment"),
        turn.alias("turn"), role.alias("role"), F.left(text, F.lit(32)).alias("opening"), F.unhex(F.md5(F.concat_ws("\n", role, text))).alias("digest"), text.alias("text"))


ORDER = ["conv_id", "segment", "kind", "turn", "role", "opening", "digest"]


def _code(role: Column, text: Column) -> Column:
    """Role and own fault of a turn in one number."""
    initial = F.left(role, F.lit(1))
    number = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    fault = F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND)
    return (fault * 4 + number).cast("int")


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row per segment: its turns as codes, its range of turn numbers, and its moves."""
    for (conv, segment), rows in _groups(batches, 2):
        seen, codes, turns, low, high = set(), bytearray(), 0, None, None
        for _, _, kind, turn, _, _, digest, code in rows:
            if kind:
                codes.append(4 * DUPLICATE + code % 4 if digest in seen and code // 4 != BLANK else code)
                if turn is not None and turn != high:
                    turns, low, high = turns + 1, turn if low is None else low, turn
            seen.add(digest)
        yield conv, segment, bytes(codes), turns, low, high, [n for row in segment_moves(codes) for move in row for n in move]


def _route(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The states in which each segment of a conversation starts and ends, and the empty turns after its last one."""
    for (conv,), rows in _groups(batches, 1):
        names, moves, firsts, lasts = zip(*((segment, tuple(tuple(zip(m[a:a + 8:2], m[a + 1:a + 8:2])) for a in range(0, 32, 8)), first, last)
                                            for _, segment, m, first, last in rows))
        states = [START, *crossings([*moves, END_MOVES], START, START, _forward, _backward)]
        for i, segment in enumerate(names):
            tail = END_MOVES[states[i + 1]][START][1] if i == len(names) - 1 else ""
            yield conv, segment, states[i], states[i + 1], tail, int(i > 0 and not _legal(lasts[i - 1], firsts[i]))


def _legal(role: int, following: int) -> bool:
    return (role, following) in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The edits of each segment, what they cost, and its faults."""
    for _, rows in _groups(batches, 2):
        for conv, segment, codes, turns, low, high, start, end, tail, seam in rows:
            edits = segment_edits(codes, start, end)
            own = edits.replace("I", "")
            cost = (INSERT_COST * (edits + tail).count("I") + RENAME_COST * own.count("R") + DELETE_COST * own.count("D")
                    + TRUNCATED_COST * sum(code // 4 == TRUNCATED and edit != "D" for code, edit in zip(codes, own)))
            faults = [sum(code // 4 == fault for code in codes) for fault in (BLANK, DUPLICATE, TRUNCATED)]
            illegal = seam + sum(not _legal(a % 4, b % 4) for a, b in zip(codes, codes[1:]))
            yield conv, segment, turns, low, high, *faults, illegal, cost, start, edits + tail


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits for every segment of `turns(conv_id, turn, role, text)`, stored with the session's checkpoints.

    Turns are ordered by number, those without one first; equal numbers go by
    role and text. Roles count by their first letter, and a NULL role or text as
    empty. Of several faults a turn has the first: blank, a duplicate of an
    earlier turn, truncated (it does not end with one of `.!?`). Rows without a
    conv_id are one conversation. Other columns are ignored.

    Each edit is a letter: keep K, change the role R, delete D, put in an empty
    turn I. Of equally cheap edits the first as text is taken.
    """
    shared_dir(turns.sparkSession)
    conv = StructField("conv_id", turns.schema["conv_id"].dataType)
    keyed = _keyed(turns)
    rows = keyed.select("conv_id", "segment", F.lit(1).alias("kind"), "turn", "role", "opening", "digest", _code(F.col("role"), F.col("text")).alias("code"))
    # Turns that recur in a later segment are made known there by a row of kind 0.
    recurring = keyed.groupBy("conv_id", "digest").agg(F.array_sort(F.collect_set("segment")).alias("segments")).where(F.size("segments") > 1)
    known = recurring.select("conv_id", F.explode(F.slice("segments", 2, F.size("segments"))).alias("segment"), F.lit(0).alias("kind"), "digest")
    ordered = rows.unionByName(known, allowMissingColumns=True).repartition("conv_id", "segment").sortWithinPartitions(*ORDER)

    def passed(frame: DataFrame, step: Callable, columns: str) -> DataFrame:
        schema = StructType([conv, *StructType.fromDDL(columns).fields])
        types = _arrow_types(schema)
        return frame.mapInArrow(lambda batches: _as_batches(step(batches), types), schema)

    segments = passed(ordered, _sum_up, "segment long, codes binary, turns long, low long, high long, moves array<long>").checkpoint()
    role_at = lambda place: F.conv(F.hex(F.substring("codes", place, 1)), 16, 10).cast("int") % 4
    ends = segments.select("conv_id", "segment", "moves", role_at(1).alias("first"), role_at(-1).alias("last"))
    routes = passed(ends.repartition("conv_id").sortWithinPartitions("conv_id", "segment"), _route, "at long, start int, end int, tail string, seam int")
    routes = routes.withColumnRenamed("conv_id", "of")
    joined = segments.join(routes, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("segment") == F.col("at")))
    return passed(joined.select("conv_id", "segment", "codes", "turns", "low", "high", "start", "end", "tail", "seam"), _solve,
                  "segment long, turns long, low long, high long, blank long, duplicate long, truncated long, illegal long, cost long, start int, edits string").checkpoint()


def _arrow_types(schema: StructType) -> list[pa.DataType]:
    return [to_arrow_type(f.dataType) for f in schema]


def fault_report(plan: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, and the cost and letters of its repair."""
    total = lambda c: F.sum(c).alias(c)
    return plan.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *map(total, ["blank", "duplicate", "truncated", "illegal", "cost"]),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("segment", "edits"))), lambda s: s["edits"]), "").alias("audit"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The repaired turns of each segment; its first row brings the edits."""
    slices = text_slices(batches)
    for (conv, segment), rows in _groups(slices, 2):
        head = next(rows)
        state, place = head[8], 0
        for edit in head[9]:
            turn, role, text = (None, None, "") if edit == "I" else itemgetter(3, 4, 7)(next(rows))
            if edit == "D":
                continue
            state = LETTERS[role[0]] if edit == "K" else _next(state)
            yield conv, segment, place, turn, role if edit == "K" else ROLES[state], text, edit
            place += 1


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """`(conv_id, segment, place, turn, role, text, edit)`: what is left of `turns` after the edits of its plan.

    `segment` and `place` give the order. Put-in turns have no number and an
    empty text.
    """
    rows = _keyed(turns).select("conv_id", "segment", F.lit(1).alias("kind"), "turn", "role", "opening", "digest", "text")
    heads = plan.select("conv_id", "segment", F.lit(0).alias("kind"), "start", "edits")
    schema = StructType([StructField("conv_id", turns.schema["conv_id"].dataType),
                         *StructType.fromDDL("segment long, place long, turn long, role string, text string, edit string").fields])
    types = _arrow_types(schema)
    ordered = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id", "segment").sortWithinPartitions(*ORDER)
    return ordered.mapInArrow(lambda batches: _as_batches(_apply(batches), types, lambda row: 100 + 4 * len(row[5])), schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """`(conv_id, sha256)` of the lines `role:text` of each conversation in repaired turns.

    A digest needs the turns one after another, so a conversation passes through
    one task, which keeps none of it.
    """
    schema = StructType([turns.schema["conv_id"], StructField("sha256", turns.schema["role"].dataType)])
    types = _arrow_types(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv,), rows in _groups(text_slices(batches), 1):
            state, gap = hashlib.sha256(), ""
            for _, _, _, role, text in rows:
                state.update(f"{gap}{role}:{text}".encode())
                gap = "\n"
            yield conv, state.hexdigest()

    ordered = turns.select("conv_id", "segment", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place")
    return ordered.mapInArrow(lambda batches: _as_batches(digest(batches), types), schema)
