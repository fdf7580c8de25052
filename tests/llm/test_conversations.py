"""Conversation repair against a brute-force search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
import time

import pytest

from tillsight.llm import conversations
from tillsight.llm.conversations import COMPLETE, START, Path, Repair, cheapest, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def brute_force(messages):
    """Tries edits in the order of (cost, letters) until the roles are sound."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(messages) and SOUND.fullmatch(roles):
            return cost, edits
        options = [("I", 3, 0, r) for r in "ua"] if len(roles) < 9 else []
        if at < len(messages):
            initial, fault = messages[at]
            options.append(("D", 4, 1, ""))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                options += [("K", more, 1, initial)] + [("R", 3 + more, 1, r) for r in "ua"]
        for edit, price, used, role in options:
            # Made-up limit that keeps the search finite: no role sequence below may be completed.
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + price, edits + edit, at + used, roles + role))


@pytest.mark.parametrize("seed", range(120))
def test_search_equals_brute_force(seed):
    rng = random.Random(seed)
    messages = [(rng.choice("suax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(7))]
    found = cheapest(messages, [Path(START, 0, "")], COMPLETE)
    assert (found.cost, found.edits) == brute_force(messages)


def repaired(lines, stretch):
    repair, out = Repair(), []
    for turn, (role, text) in enumerate(lines):
        repair.add(turn, role, text)
        out += repair.repaired
        repair.repaired = []
    report = repair.finish()
    return report, out + repair.repaired


@pytest.mark.parametrize("seed", range(30))
def test_searching_in_stretches_changes_nothing(seed, monkeypatch):
    rng = random.Random(seed)
    lines = [(rng.choice(["user", "assistant", "user", "assistant", "system", ""]), rng.choice([f"Text {i}.", f"text {i}", "Again.", " "]))
             for i in range(rng.randrange(60))]
    whole = repaired(lines, None)
    monkeypatch.setattr(conversations, "STRETCH", rng.randrange(1, 9))
    assert repaired(lines, None) == whole


def test_a_very_long_conversation_takes_linear_time():
    start = time.perf_counter()
    report, out = repaired([(("user", "assistant", "assistant")[i % 3], f"Message {i}.") for i in range(30_000)], None)
    assert report["cost"] == 30_000 and len(report["audit"]) >= 30_000
    assert time.perf_counter() - start < 20


def test_report_counts_first_faults_and_digests_the_repair(spark):
    # Chat turns made up for the test.
    rows = spark.createDataFrame([
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", None),
        (1, 5, "user", "Is it open"), (1, None, "system", "Be kind."),
        (2, 7, "user", "\t\n"), (3, None, "assistant", "Yes."), (3, None, None, "No."),
    ], SCHEMA)
    found = {r.conv_id: r.asDict() for r in repair_report(rows).collect()}
    first = found[1]
    assert [first[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [2, 1, 1, 1, 2]
    assert (first["cost"], first["audit"]) == (4 + 4 + 4, "KKKDDD")
    text = "system:Be kind.\nuser:Hello there.\nassistant:Hi!"
    assert first["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert (found[2]["cost"], found[2]["audit"], found[2]["repaired_sha256"]) == (4, "D", hashlib.sha256(b"").hexdigest())
    assert (found[3]["gaps"], found[3]["cost"], found[3]["audit"]) == (0, 3, "RK")


def test_repaired_messages_take_turns_and_ignore_other_columns(spark):
    rows = spark.createDataFrame(
        [(1, 0, "assistant", "Good morning.", "x"), (1, 1, "user", "One tea, please.", "x"), (2, 0, "user", " ", "x")],
        SCHEMA + ", position string")
    assert [tuple(r) for r in repair_conversations(rows).orderBy("position").collect()] == [
        (1, 0, "user", ""), (1, 1, "assistant", "Good morning."), (1, 2, "user", "One tea, please."), (1, 3, "assistant", "")]
    assert repair_conversations(rows.limit(0)).count() == repair_report(rows.limit(0)).count() == 0
