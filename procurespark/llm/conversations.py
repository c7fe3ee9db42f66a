"""Repair of chat structure at the least cost, with the edits spelled out.

A sound conversation has an optional system turn and then user and assistant
turns in pairs, or nothing at all. Each turn may be kept, given the role that is due (``R``), or deleted (``D``);
turns without text may be inserted (``I``). Blank turns and repeats of an earlier turn must go.

The cheapest edits follow from a table of costs between four states (start, after system, after user, after
assistant). Consecutive turns of one kind form a run, and a run of any length is crossed with the stored
powers (1, 2, 4, ... turns) of its kind's table, under (min, +) instead of (+, *). A second walk from the
front then picks the edits; of equally cheap ones, those whose letters come first in ASCII.

Turns stand in the order of their number (null first), then of role and text. A null role or text counts as empty.
Rows stream through the tasks in that order. For a conversation a task holds its runs and its audit, one letter per
edit, but never its texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurespark.llm.frames import stream_rows

NEVER = 1 << 60
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# Where the next user or assistant turn leads: each state allows one of the two.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
RENAME, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
GONE = "x"  # the kind of turns that must be deleted; other kinds are a role's initial and whether the text breaks off

Costs = tuple[tuple[int, ...], ...]


def kept_state(state: int, initial: str) -> int | None:
    """The state after keeping a turn of this role, or None where the role is not allowed."""
    if initial == "s":
        return SYSTEM if state == START else None
    return DUE[state] if ROLES[DUE[state]][0] == initial else None


def edits(kind: tuple[str, bool] | str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: (letter, cost, next state), in ASCII order of the letters."""
    found = [("D", DELETE, state)]
    if kind != GONE:
        initial, unfinished = kind
        extra = UNFINISHED * unfinished
        after = kept_state(state, initial)
        if after is not None:
            found.append(("K", extra, after))
        found.append(("R", RENAME + extra, DUE[state]))
    return found


def _product(a: Costs, b: Costs) -> Costs:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in STATES) for j in STATES) for i in STATES)


def _inserts() -> Costs:
    """Cost of getting from state to state by insertions only."""
    one = tuple(tuple(0 if i == j else INSERT if DUE[i] == j else NEVER for j in STATES) for i in STATES)
    return _product(_product(one, one), one)


@cache
def power(kind: tuple[str, bool] | str, exponent: int) -> Costs:
    """Costs between states over ``2 ** exponent`` turns of one kind."""
    if exponent:
        half = power(kind, exponent - 1)
        return _product(half, half)
    row = [[NEVER] * 4 for _ in STATES]
    for state in STATES:
        for _, cost, after in edits(kind, state):
            row[state][after] = min(row[state][after], cost)
    return _product(_inserts(), tuple(map(tuple, row)))


def _before(table: Costs, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least remaining cost per state before some turns, from that after them."""
    return tuple(min(cost + rest for cost, rest in zip(row, after)) for row in table)


# Least remaining cost at the end, where the conversation must be empty or end with the assistant.
END = tuple(min(row[START], row[ASSISTANT]) for row in _inserts())


def repair(runs: list[tuple[tuple[str, bool] | str, int]]) -> tuple[int, str]:
    """Least cost, and the letters of the edits, for turns given as (kind, how many) in order."""
    ahead = [END]
    for kind, length in reversed(runs):
        costs = ahead[-1]
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                costs = _before(power(kind, exponent), costs)
        ahead.append(costs)
    state, audit = START, []

    def step(kind: tuple[str, bool] | str, before: tuple[int, ...], after: tuple[int, ...]) -> None:
        """Spell out one turn, given the least remaining cost per state before and after it."""
        nonlocal state
        while True:
            cheapest = [(letter, then) for letter, cost, then in edits(kind, state) if cost + after[then] == before[state]]
            if INSERT + before[DUE[state]] == before[state] and not (cheapest and cheapest[0][0] < "I"):
                audit.append("I")
                state = DUE[state]
                continue
            audit.append(cheapest[0][0])
            state = cheapest[0][1]
            return

    def walk(kind: tuple[str, bool] | str, length: int, after: tuple[int, ...]) -> None:
        """Spell out a run: its last 2 ** k turns are cut off until single turns are left."""
        while length > 1:
            exponent = (length - 1).bit_length() - 1
            walk(kind, length - (1 << exponent), _before(power(kind, exponent), after))
            length = 1 << exponent
        step(kind, _before(power(kind, 0), after), after)

    for (kind, length), after in zip(runs, ahead[-2::-1]):
        walk(kind, length, after)
    while END[state]:
        audit.append("I")
        state = DUE[state]
    return ahead[-1][START], "".join(audit)


def _with_keys(rows: DataFrame) -> DataFrame:
    """The columns that order a conversation's turns: number, role, opening words, and a digest for what follows them."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return rows.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, 32).alias("opening"),
                       F.unhex(F.md5(text.cast("binary"))).alias("text_key"), text.alias("text"))


ORDER = ["turn", "role", "opening", "text_key"]


def judge(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): its faults and its repair.

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault: no word, role and
    text seen before, or no closing sign at the end. ``illegal`` counts neighbours whose roles don't follow each
    other. ``cost`` and ``audit`` are those of the cheapest repair. An empty table gives an empty result.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    # Equal rows become one with a count before anything shuffles.
    turns = _with_keys(rows).groupBy("conv_id", *ORDER, last.alias("last")).agg(F.count(F.lit(1)).alias("n"))
    keys = ["conv_id", "role", "text_key"]
    # Null turn numbers stand first.
    place = F.struct(F.isnotnull("turn").alias("numbered"), "turn")
    first = turns.groupBy(*(F.col(k).alias(f"first_{k}") for k in keys)).agg(F.min(place).alias("first"))
    same = [F.col(k).eqNullSafe(F.col(f"first_{k}")) for k in keys]
    marked = turns.join(first, same[0] & same[1] & same[2]).select("conv_id", *ORDER, "last", "n", (place > F.col("first")).alias("seen"))
    return stream_rows(marked.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER), _judged,
                       "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _judged(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, itemgetter("conv_id")):
        runs: list[list] = []
        count, numbers, low, high, before, illegal = Counter(), 0, None, None, None, 0
        for row in turns:
            turn, initial, last, n = row["turn"], row["role"][:1], row["last"], row["n"]
            if turn is not None and turn != high:
                low, high, numbers = turn if low is None else low, turn, numbers + 1
            illegal += (before is not None and before + initial not in ("su", "ua", "au")) + n - 1
            before = initial
            if not last:
                found = [("blank", n)]
            elif row["seen"]:
                found = [("duplicate", n)]
            else:
                found = [("sound" if last in ".!?" else "truncated", 1), ("duplicate", n - 1)]
            for fault, times in found:
                kind = GONE if fault in ("blank", "duplicate") else (initial, fault == "truncated")
                count[fault] += times
                if runs and runs[-1][0] == kind:
                    runs[-1][1] += times
                elif times:
                    runs.append([kind, times])
        cost, audit = repair(runs)
        gaps = 0 if high is None else high - low + 1 - numbers
        yield conv_id, gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, audit


def repaired_turns(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """The conversations after their repair: conv_id, place (from 0), role and text.

    Each audit is sorted before the turns of its conversation and applied to them as they stream by. All turns of a
    conversation lie in one partition, in order.
    """
    turns = _with_keys(rows).select("conv_id", F.lit(1).alias("part"), *ORDER, "text")
    audits = judged.select("conv_id", F.lit(0).alias("part"), F.col("audit").alias("text"))
    return stream_rows(turns.unionByName(audits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", *ORDER).select("conv_id", "part", "role", "text"), _applied, "conv_id long, place long, role string, text string")


def _applied(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, itemgetter("conv_id")):
        audit, state, place = iter(next(turns)["text"]), START, 0

        def next_letter() -> Iterator[tuple]:
            """Yield the inserted turns before the next letter that concerns a turn, and return that letter."""
            nonlocal state, place
            for letter in audit:
                if letter != "I":
                    return letter
                state = DUE[state]
                yield conv_id, place, ROLES[state], ""
                place += 1

        for row in turns:
            letter = yield from next_letter()
            if letter != "D":
                state = DUE[state] if letter == "R" else kept_state(state, row["role"][:1])
                yield conv_id, place, ROLES[state] if letter == "R" else row["role"], row["text"]
                place += 1
        yield from next_letter()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Lowercase hex SHA-256 of each conversation, written as ``role:text`` lines, for the result of ``repaired_turns``."""
    return stream_rows(turns.sortWithinPartitions("conv_id", "place"), _digested, "conv_id long, sha256 string")


def _digested(turns: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, group in groupby(turns, itemgetter("conv_id")):
        total = hashlib.sha256()
        for row in group:
            total.update(f"{chr(10) if row['place'] else ''}{row['role']}:{row['text']}".encode())
        yield conv_id, total.hexdigest()
