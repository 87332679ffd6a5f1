"""Conversation repair against trying all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from freightlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place string"
WHITE = " \t\n\r\x0b\x0c"
GRAMMAR = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def expected(turns):
    """Faults and repair of one conversation, from the last turn to the first."""
    turns = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    seen, faults = set(), []
    for _, role, text in turns:
        shown = text.strip(WHITE)
        faults.append("b" if not shown else "d" if (role, text) in seen else "t" if shown[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(at, last, inserted):
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def add(price, edit, to, line, inserts=0):
            cost, edits, lines = best(to, after, inserts)
            ways.append((cost + price, edit + edits, (line, *lines)))

        if at < len(turns):
            cost, edits, lines = best(at + 1, last, 0)
            ways.append((cost + 3, "D" + edits, lines))
        for initial, after in GRAMMAR[last].items():
            name = {"u": "user", "a": "assistant"}.get(initial)
            if name and inserted < 3:
                add(2, "I", at, f"{name}:", inserted + 1)
            if at < len(turns) and faults[at] not in ("b", "d"):
                _, role, text = turns[at]
                if role[:1] == initial:
                    add(faults[at] == "t", "K", at + 1, f"{role}:{text}")
                elif name:
                    add(2 + (faults[at] == "t"), "R", at + 1, f"{name}:{text}")
        return min(ways, default=(10**6, "", ()))

    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits, lines = best(0, "", 0)
    return gaps, *map(faults.count, "bdt"), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(8)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Ahoy", "", " \n", None, "Why?", "é. "]
    return {c: [(draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))] for c in range(150)}


@pytest.mark.parametrize("bits", [10, 1])
def test_repairs_equal_trying_all_edits(spark, monkeypatch, made_up, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    rows = [(c, *turn, "x", "y") for c, turns in made_up.items() for turn in turns]
    ids = spark.createDataFrame([(c,) for c in [*made_up, 999, 999]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: expected(turns) for c, turns in made_up.items()}


def test_long_conversation_and_long_text(spark):
    # Two thousand made-up turns, of which one is far longer than the rest and one is missing.
    turns = [(i, ["user", "assistant"][i % 2], f"Turn {i}." if i != 7 else "word " * 200_000 + ".") for i in range(2000) if i != 1001]
    frame = spark.createDataFrame([(1, *t, "", "") for t in turns], SCHEMA)
    found = conversations.repair_report(frame, frame).first()
    assert (found.gaps, found.cost, found.illegal) == (1, 2, 1)
    assert found.audit == "K" * 1001 + "I" + "K" * 998


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(empty, empty).count() == 0
