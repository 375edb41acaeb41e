"""Repairs of conversations agree with a search over all ways to edit them. All messages are made up."""

import hashlib
import random

import numpy as np
import pytest

from payguard.llm import conversations as chat
from payguard.llm.queries import conversation_repairs


def cheapest_edits(messages):
    """The least cost and edits of ``(initial, fault)`` pairs, by trying everything."""
    found = []

    def go_on(place, last, cost, edits, inserted):
        if cost > 4 * len(messages):
            return
        following = "a" if last == "u" else "u"
        if place == len(messages) and last in ("", "a"):
            found.append((cost, edits))
        if inserted < 3:
            go_on(place, following, cost + 3, edits + "I", inserted + 1)
        if place < len(messages):
            initial, fault = messages[place]
            go_on(place + 1, last, cost + 4, edits + "D", 0)
            if fault in (chat.FINE, chat.TRUNCATED):
                cost += 3 * (fault == chat.TRUNCATED)
                go_on(place + 1, following, cost + 3, edits + "R", 0)
                if initial == following or (initial == "s" and not last):
                    go_on(place + 1, initial, cost, edits + "K", 0)

    go_on(0, "", 0, "", 0)
    return min(found)


def test_edits_of_random_conversations():
    rng = random.Random(5)
    for _ in range(300):
        made = [[(rng.choice("uaua" "suax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(1, 6))] for _ in range(4)]
        initials = np.array([" sua".index(i) if i != "x" else 0 for own in made for i, _ in own])
        faults = np.array([f for own in made for _, f in own])
        bounds = np.r_[0, np.cumsum([len(own) for own in made])]
        assert [chat.cheapest(m) for m in chat.transfers(initials, faults, bounds)] == [cheapest_edits(own) for own in made]


def test_rules_give_back_the_symbols():
    symbols = np.random.default_rng(1).integers(0, 3, 200)
    bounds = np.array([0, 1, 40, 90, 200])
    left, parts, rules = chat.re_pair(symbols, bounds, 3)

    def spelled(symbol):
        return [symbol] if symbol < 3 else [s for own in rules[symbol - 3] for s in spelled(own)]

    for (a, b), (c, d) in zip(zip(bounds, bounds[1:]), zip(parts, parts[1:])):
        assert symbols[a:b].tolist() == [s for symbol in left[c:d].tolist() for s in spelled(symbol)]
    assert len(left) < 100


def plain_report(messages):
    """The report on one conversation, from its messages in order."""
    seen, marks, counts = set(), [], dict.fromkeys(["blank", "duplicate", "truncated"], 0)
    for _, role, text in messages:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        marks.append((role[:1], {"": 0, "truncated": 1, "blank": 2, "duplicate": 3}[fault]))
    turns = {t for t, *_ in messages if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marks, marks[1:]))
    cost, audit = cheapest_edits(marks) if messages else (0, "")
    lines, left, last = [], iter(messages), ""
    for edit in audit:
        _, role, text = (0, "", "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            lines.append(f"{role}:{text}")
            last = role[:1]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *counts.values(), illegal, cost, audit, digest)


@pytest.mark.parametrize("batch", [10_000, 3])
def test_a_table_of_conversations(spark, batch):
    rng = random.Random(batch)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", ""], ["Yes.", "No!\n", "Well", " ", "", "é?", "Yes. "]
    rows = []
    for conversation in [*range(40), None]:
        turns = sorted(rng.sample(range(12), rng.randint(1, 8)))
        rows += [(conversation, t, rng.choice(roles), rng.choice(texts), "x") for t in turns]
    rows += [(50, None, "user", "Hi.", "x"), (50, 0, "user", "Hi.", None), (51, 3, None, None, None), (52, 1, "user", "Hi.", "x")] * 2
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(4)
    ids = spark.createDataFrame([(i,) for i in [*range(40), 50, 51, 52, 99]], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {r.conv_id: tuple(r)[1:] for r in conversation_repairs(table, ids).collect()}
        alone = chat.plan_repairs(table).filter("id IS NULL").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    order = sorted(rows, key=lambda r: (-1 if r[1] is None else r[1]))
    for i in found:
        own = [(t, " " if role is None else role, " " if text is None else text) for c, t, role, text, _ in order if c == i]
        assert found[i] == plain_report(own), own
    assert len(found) == 44 and len(alone) == 1


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.plan_repairs(table).collect() == []
    assert conversation_repairs(table, table).collect() == []
