"""Runs of repeated words agree with a search over all places and periods."""

import numpy as np
import pytest

from payguard.llm import periodic


def plain_runs(words, shortest):
    """Start, length and period of every run, found period by period."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for place in range(len(words) - period + 1):
            if place + period < len(words) and words[place] == words[place + period]:
                continue
            length = place + period - start
            part = words[start : start + length]
            whole = length >= max(shortest, 2 * period)
            if whole and not any(part[q:] == part[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = place + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def some_words(rng):
    """Made-up words from a small alphabet, often with a tail that repeats."""
    words = rng.integers(0, rng.choice([1, 2, 4, 9]), rng.integers(0, 70), endpoint=True).tolist()
    if len(words) > 5 and rng.random() < 0.7:
        first = int(rng.integers(len(words) - 4))
        period = int(rng.integers(1, (len(words) - first) // 2 + 1))
        words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
    return words


def test_lyndon_words_of_both_orders():
    rng = np.random.default_rng(3)
    for _ in range(300):
        words = some_words(rng)
        for own in (words, [-w for w in words]):
            ends = [next((j for j in range(i + 1, len(own)) if own[j:] < own[i:]), len(own)) for i in range(len(own))]
            assert periodic.lyndon_lengths(own) == [end - i for i, end in enumerate(ends)]


@pytest.mark.parametrize("shortest", [2, 7, 12])
def test_runs_of_several_texts(shortest):
    rng = np.random.default_rng(shortest)
    for _ in range(300):
        texts = [some_words(rng) for _ in range(3)]
        bounds = np.r_[0, np.cumsum([len(t) for t in texts])]
        expected = [(s + b, n, p) for t, b in zip(texts, bounds) for s, n, p in plain_runs(t, shortest)]
        found = periodic.runs(np.array(sum(texts, []), np.int64), bounds, shortest)
        assert [tuple(run) for run in found.tolist()] == expected


def test_a_table_of_texts(spark):
    line = "one two three four five six"
    rows = [
        (1, f"start  {line}\n{line}\t{line} end", "x"),
        (2, "la " * 40, "x"),
        (3, line, "x"),
        (4, None, None),
        (4, "", "x"),
        (None, " \n", "x"),
        (5, "no " * 5 + line, "x"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {(r.doc_id, r.collapsed): [tuple(run) for run in r.runs] for r in periodic.periodic_runs(table).collect()}
    assert found == {
        (1, f"start {line} end"): [(1, 18, 6)],
        (2, "la"): [(0, 40, 1)],
        (3, line): [],
        (4, ""): [],
        (None, ""): [],
        (5, "no no no no no " + line): [],
    }
    assert periodic.periodic_runs(table).count() == len(rows)
    assert periodic.periodic_runs(table.limit(0)).collect() == []
