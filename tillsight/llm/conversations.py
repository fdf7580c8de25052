"""Repairing the structure of chat conversations at the least cost.

A sound conversation is empty, or an optional system message followed by pairs
of user and assistant messages. Messages can be kept, given another role,
deleted, or inserted. The cheapest edits are found by a depth-first
branch-and-bound: lower bounds on the cost of what is left say which edit to try
first and which need not be tried, the best repair so far (cost, then edits) is
the incumbent, and a table per place remembers the best way there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import takewhile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; keeping a message is free

# What a repaired conversation so far ends with: nothing, or the initial of its
# last role. A message with a given initial may follow as listed.
START = ""
FOLLOWS = {START: "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = (START, "a")
NEVER = float("inf")

# A message of a conversation as the search sees it: its role's initial and its
# fault ("blank", "duplicate", "truncated" or none).
Message = tuple[str, str]


def _steps(message: Message | None, state: str) -> Iterator[tuple[str, int, int, str]]:
    """Edits possible after `state`: initial, cost, messages used, next state."""
    role = FOLLOWS[state][-1]  # the one role to insert or to give here
    yield "I", INSERT, 0, role
    if message is None:
        return
    initial, fault = message
    yield "D", DELETE, 1, state
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault else 0
        yield "R", REROLE + more, 1, role
        if initial and initial in FOLLOWS[state]:
            yield "K", more, 1, initial


def lower_bounds(messages: list[Message], ends: tuple[str, ...]) -> list[dict[str, float]]:
    """For every place and state, the least cost of what is left up to one of
    `ends`, computed from the last message back."""
    after: dict[str, float] = {state: 0.0 if state in ends else NEVER for state in FOLLOWS}
    bounds = []
    for message in [None, *reversed(messages)]:
        here = {
            state: min((cost + after[then] for _, cost, used, then in _steps(message, state) if used), default=NEVER)
            for state in FOLLOWS
        } if message else dict(after)
        # Inserting one or two messages first; more would lead in a circle.
        for _ in range(2):
            here = {s: min(bound, INSERT + here[FOLLOWS[s][-1]]) for s, bound in here.items()}
        bounds.append(here)
        after = here
    return bounds[::-1]


@dataclass(frozen=True)
class Path:
    """A way through the messages: its cost, its edits, and where it began."""

    state: str
    cost: int
    edits: str
    begin: str = START


def cheapest(messages: list[Message], begins: list[Path], ends: tuple[str, ...] = COMPLETE) -> Path | None:
    """The cheapest continuation of one of `begins` over all messages, in a
    state of `ends`. Of equally cheap ones the edits that come first in ASCII
    order win. None if there is no way."""
    bounds = lower_bounds(messages, ends)
    best: Path | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, b) for b in sorted(begins, key=lambda b: (b.cost + bounds[0][b.state], b.edits), reverse=True)]
    while stack:
        at, path = stack.pop()
        least = path.cost + bounds[at][path.state]
        if least == NEVER:
            continue
        if best and (least, path.edits) > (best.cost, best.edits[:len(path.edits)]):
            continue
        label = path.cost, path.edits
        if (known := reached.get((at, path.state))) and known <= label:
            continue
        reached[at, path.state] = label
        if at == len(messages) and path.state in ends and (best is None or label < (best.cost, best.edits)):
            best = path
        message = messages[at] if at < len(messages) else None
        # The most promising edit is put last, to be tried next.
        for edit, cost, used, then in sorted(
                _steps(message, path.state), key=lambda x: (x[1] + bounds[at + x[2]][x[3]], x[0]), reverse=True):
            stack.append((at + used, Path(then, path.cost + cost, path.edits + edit, path.begin)))
    return best


def apply_edits(lines: list[tuple[str, str]], edits: str, state: str = START) -> list[tuple[str, str]]:
    """The (role, text) messages that `edits` make of `lines`."""
    repaired, rest = [], iter(lines)
    for edit in edits:
        role = FOLLOWS[state][-1]
        line = (ROLES[role], "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit == "R":
            line = ROLES[role], line[1]
        repaired.append(line)
        state = line[0][:1]
    return repaired


STRETCH = 512  # messages searched at a time


class Repair:
    """Repairs one conversation, whose messages are added in order.

    A long conversation is searched in stretches. After each one the cheapest way to every
    state it can end in is kept, and what these ways have in common is final and
    moves to `repaired`, as (role, text) messages to be taken from there. So only the
    texts of the last stretches are in memory, besides a digest of every message and
    one letter per edit.
    """

    def __init__(self):
        self.repaired: list[tuple[str, str]] = []
        self.lines: list[tuple[str, str]] = []
        self.messages: list[Message] = []
        self.ways: dict[str, tuple[int, tuple]] = {START: (0, ())}  # cost and undecided parts by state
        self.seen: set[bytes] = set()
        self.turns: list[int] = []  # smallest, largest and number of different turns
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.edits: list[str] = []
        self.previous: str | None = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            low, high, n = self.turns or (turn, turn, 0)
            self.turns = [low, turn, n + (n == 0 or turn != high)]
        digest = hashlib.blake2b(f"{role}\0{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        shown = text.rstrip(WHITE_SPACE)
        if not shown:
            fault = "blank"
        elif digest in self.seen:
            fault = "duplicate"
        else:
            fault = "" if shown.endswith(SENTENCE_ENDS) else "truncated"
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.previous is not None and self.previous + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.previous = initial
        if len(self.lines) == STRETCH:
            self._search([(state,) for state in FOLLOWS])
        self.lines.append((role, text))
        self.messages.append((initial, fault))

    def _search(self, goals: list[tuple[str, ...]]) -> None:
        begins = [
            Path(state, cost, "".join(edits for edits, _ in parts), state) for state, (cost, parts) in self.ways.items()]
        ways = {}
        for ends in goals:
            path = cheapest(self.messages, begins, ends)
            if path:
                parts = self.ways[path.begin][1]
                edits = path.edits[sum(len(e) for e, _ in parts):]
                ways[path.state] = path.cost, (*parts, (edits, apply_edits(self.lines, edits, path.begin)))
        common = len(list(takewhile(
            lambda parts: all(part is parts[0] for part in parts), zip(*(parts for _, parts in ways.values())))))
        for edits, repaired in next(iter(ways.values()))[1][:common]:
            self.edits.append(edits)
            self.repaired += repaired
        self.ways = {state: (cost, parts[common:]) for state, (cost, parts) in ways.items()}
        self.lines, self.messages = [], []

    def finish(self) -> dict[str, int | str]:
        """Ends the conversation and tells what was wrong and what was done."""
        self._search([COMPLETE])
        low, high, n = self.turns or (0, -1, 0)
        (cost, _), = self.ways.values()
        return {"gaps": high - low + 1 - n, **self.counts, "cost": cost, "audit": "".join(self.edits)}


def _repairs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, list[tuple[str, str]], dict | None]]:
    """Repairs conversations whose rows follow each other in order. Yields
    the conversation, its next repaired messages, and at its end the report."""
    key, repair = None, None
    for batch in batches:
        for conversation, turn, role, text in zip(batch["conv"], batch["turn"], batch["role"], batch["text"]):
            if repair is None or conversation != key:
                if repair:
                    report = repair.finish()
                    yield key, repair.repaired, report
                key, repair = conversation, Repair()
            repair.add(None if turn is None else int(turn), role, text)
            if repair.repaired:
                yield key, repair.repaired, None
                repair.repaired = []
    if repair:
        report = repair.finish()
        yield key, repair.repaired, report


ROWS_OUT = 2_000


def _map_conversations(rows: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Applies `work` to the messages of whole conversations, by turn, role and
    text; a NULL role or text counts as one space."""
    blank = F.lit(" ")
    ordered = rows.select(
        F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("string").alias("turn"),
        F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"), F.col("turn").alias("_turn"),
    ).repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("_turn"), "role", "text").drop("_turn")
    done = ordered.mapInPandas(work, schema)
    return done.select(F.col("conv").cast(rows.schema["conv_id"].dataType).alias("conv_id"), *done.columns[1:])


def repair_report(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its cheapest repair does.

    `rows` has conv_id, turn, role and text; other columns are ignored. Messages
    are taken by turn, those without one first; equal turns by role and text. A
    message counts by its first fault: blank, duplicate (role and text came
    before) or truncated (no sentence end). `gaps` is how many turns are missing,
    `illegal` how many neighbours have roles that can't follow each other. Blank
    and duplicate messages are deleted; keeping a truncated one adds to the cost.
    `audit` has one letter per edit: Keep, Rerole, Delete or Insert.
    `repaired_sha256` is the digest of the repaired messages as `role:text`
    lines. An empty table gives an empty report.

    All messages of a conversation are read by one task, in order. It holds
    a few stretches of texts, so a conversation may be far larger than memory.
    """
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest, between, found = hashlib.sha256(), "", []
        for key, lines, result in _repairs(batches):
            for role, text in lines:
                digest.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
                between = "\n"
            if result:
                found.append({"conv": key, **result, "repaired_sha256": digest.hexdigest()})
                digest, between = hashlib.sha256(), ""
            if len(found) == ROWS_OUT:
                yield pd.DataFrame(found)
                found = []
        if found:
            yield pd.DataFrame(found)

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return _map_conversations(rows, report, f"conv string, {counts}, audit string, repaired_sha256 string")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The repaired conversations, one row per message: conv_id, position (from
    0), role and text. See `repair_report` for the rules. A conversation of which
    nothing is left has no rows."""

    def messages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        position, done = 0, []
        for key, lines, result in _repairs(batches):
            done += [(key, position + i, *line) for i, line in enumerate(lines)]
            position = 0 if result else position + len(lines)
            if len(done) >= ROWS_OUT:
                yield pd.DataFrame(done, columns=["conv", "position", "role", "text"])
                done = []
        if done:
            yield pd.DataFrame(done, columns=["conv", "position", "role", "text"])

    return _map_conversations(rows, messages, "conv string, position long, role string, text string")
