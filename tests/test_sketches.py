"""Approximate and sampled views keep their error bounds against exact figures."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from payguard.operators import sketches
from payguard.plans import queries


@pytest.fixture(scope="module")
def silver(spark, sf001):
    frame = queries.scored_transactions(spark, sf001)
    frame = frame.select("transaction_id", "transaction_type", "amount", "sender_id", "receiver_id", "ingestion_date")
    return frame.persist()


@pytest.fixture(scope="module")
def rows(silver):
    return silver.collect()


def test_distinct_accounts_are_within_five_percent(silver, rows):
    exact = defaultdict(lambda: (set(), set()))
    for r in rows:
        for accounts, account in zip(exact[r.ingestion_date], (r.sender_id, r.receiver_id)):
            accounts.update([account] if account is not None else [])
    found = {r.ingestion_date: r for r in sketches.approx_unique_accounts_daily(silver).collect()}
    assert found.keys() == exact.keys()
    for date, (senders, receivers) in exact.items():
        assert found[date].est_senders == pytest.approx(len(senders), rel=0.05)
        assert found[date].est_receivers == pytest.approx(len(receivers), rel=0.05)


def test_quantiles_are_amounts_near_their_rank(silver, rows):
    amounts = defaultdict(list)
    for r in rows:
        if r.transaction_type is not None and r.amount is not None and not math.isnan(r.amount):
            amounts[r.transaction_type].append(r.amount)
    found = {r.transaction_type: r[1:] for r in sketches.approx_amount_quantiles(silver).collect()}
    assert found.keys() == amounts.keys()
    for kind, own in amounts.items():
        own.sort()
        for share, value in zip((0.5, 0.9, 0.99), found[kind]):
            first, last = bisect.bisect_left(own, value) + 1, bisect.bisect_right(own, value)
            assert first <= last
            assert first - 0.01 * len(own) <= share * len(own) <= last + 0.01 * len(own) + 1


def test_heavy_receivers_are_exact(silver, rows):
    counts = Counter(r.receiver_id for r in rows)
    found = {r.receiver_id: r.est_count for r in sketches.heavy_hitter_receivers(silver).collect()}
    assert found == {account: n for account, n in counts.items() if n >= 0.01 * len(rows)}


def test_a_sample_has_its_share_of_each_type_and_repeats(silver, rows):
    sizes = Counter(r.transaction_type for r in rows)
    sample = sketches.sample_by_type(silver).collect()
    drawn = Counter(r.transaction_type for r in sample)
    for kind, n in sizes.items():
        assert abs(drawn[kind] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    assert len({r.transaction_id for r in sample}) == len(sample)
    assert sorted(sample, key=str) == sorted(sketches.sample_by_type(silver.repartition(5)).collect(), key=str)
