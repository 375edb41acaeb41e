"""Graph jobs agree with brute-force results on the sf0.001 silver rows."""

import numpy as np

from payguard.operators import graph
from payguard.plans import queries
from tests import graph_oracles


def test_components_hops_and_rank_match_brute_force(spark, sf0001):
    silver_df = queries.scored_transactions(spark, sf0001)
    silver = silver_df.toPandas()

    comps = {r.account_id: (r.component_id, r.component_size) for r in graph.transfer_components(silver_df).collect()}
    assert comps == graph_oracles.components(silver)

    hops = {r.account_id: r.hops for r in graph.fraud_exposure_hops(silver_df).collect()}
    assert hops == graph_oracles.hops(silver)

    ranks = {r.account_id: r.rank for r in graph.account_rank(silver_df).collect()}
    expected = graph_oracles.pagerank(silver)
    assert set(ranks) == set(expected)
    keys = sorted(expected)
    got = np.array([ranks[k] for k in keys])
    want = np.array([expected[k] for k in keys])
    assert np.max(np.abs(got - want) / want) < 1e-8
    assert abs(got.sum() - 1.0) < 1e-9


def test_components_on_made_up_edges(spark):
    # Made-up accounts: two chains and an isolated pair with a self-loop.
    edges = spark.createDataFrame(
        [("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("z", "z")], "src string, dst string"
    )
    nodes = edges.selectExpr("src AS id").union(edges.selectExpr("dst AS id"))
    got = {r.id: r.component_id for r in graph.connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "z"}


def test_components_of_a_long_shuffled_chain(spark):
    # Made-up accounts: one chain of 5,000 whose names are in random order along it.
    names = [int(x) for x in np.random.default_rng(3).permutation(5000)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    nodes = spark.range(5002)
    got = {r.id: r.component_id for r in graph.connected_components(nodes, edges).collect()}
    assert got == {i: 0 for i in range(5000)} | {5000: 5000, 5001: 5001}


def test_fraud_funds_match_a_walk_through_the_steps(spark, sf0001, odd):
    for folder in (sf0001, odd):
        silver = queries.scored_transactions(spark, folder)
        found = {r.account_id: (r.first_step, r.cash_out_step) for r in graph.trace_fraud_funds(silver).collect()}
        assert found and found == graph_oracles.fraud_funds(silver.toPandas())


def test_fraud_funds_on_a_long_chain(spark):
    # Made-up accounts: money goes from C0 on to C25, one step at a time; a detour is too early and a loop comes back.
    rows = [(f"C{i}", f"C{i + 1}", i + 1, int(i == 0), "TRANSFER") for i in range(25)]
    rows += [("C5", "C99", 5, 0, "TRANSFER"), ("C9", "C0", 20, None, "TRANSFER"), ("C3", "M1", 3, 0, "CASH_OUT")]
    rows += [("C3", "M1", 7, 0, "CASH_OUT"), ("C3", "M1", 9, 0, "CASH_OUT")]
    silver = spark.createDataFrame(rows, "sender_id string, receiver_id string, step int, isFraud int, transaction_type string")
    found = {r.account_id: (r.first_step, r.cash_out_step) for r in graph.trace_fraud_funds(silver).collect()}
    assert found == {f"C{i}": (i or 20, 7 if i == 3 else None) for i in range(26)}
    assert graph.trace_fraud_funds(silver.filter("isFraud = 0")).collect() == []
