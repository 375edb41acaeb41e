"""Brute-force graph results on small inputs, for checking the Spark jobs."""

from collections import defaultdict, deque

import numpy as np
import pandas as pd


def components(silver: pd.DataFrame) -> dict[str, tuple[str, int]]:
    t = silver[silver.transaction_type == "TRANSFER"]
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(t.sender_id, t.receiver_id):
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    out = {}
    for members in groups.values():
        least = min(members)
        for m in members:
            out[m] = (least, len(members))
    return out


def pagerank(silver: pd.DataFrame, damping: float = 0.85) -> dict[str, float]:
    nodes = sorted(set(silver.sender_id) | set(silver.receiver_id))
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    pairs = {(a, b) for a, b in zip(silver.sender_id, silver.receiver_id) if a != b}
    out_degree = np.zeros(n)
    for a, _ in pairs:
        out_degree[index[a]] += 1
    # Solve r = (1-d)/N + d * (M r + (dangling . r)/N) exactly by iteration to machine precision.
    rows = np.array([index[b] for _, b in pairs], dtype=int)
    cols = np.array([index[a] for a, _ in pairs], dtype=int)
    weights = np.array([1.0 / out_degree[index[a]] for a, _ in pairs])
    dangling = out_degree == 0
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        received = np.bincount(rows, weights=weights * r[cols], minlength=n)
        new = (1 - damping) / n + damping * (received + r[dangling].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    return dict(zip(nodes, r))


def hops(silver: pd.DataFrame, max_hops: int = 3) -> dict[str, int]:
    c = silver[silver.sender_id.str.startswith("C") & silver.receiver_id.str.startswith("C")]
    adj = defaultdict(set)
    for a, b in zip(c.sender_id, c.receiver_id):
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    f = silver[silver.isFraud == 1]
    seeds = {x for x in list(f.sender_id) + list(f.receiver_id) if x.startswith("C")}
    dist = {s: 0 for s in seeds}
    queue = deque(seeds)
    while queue:
        x = queue.popleft()
        if dist[x] == max_hops:
            continue
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    return dist


def fraud_funds(silver: pd.DataFrame) -> dict[str, tuple[int, int | None]]:
    """First step and cash-out step of accounts that may hold fraud money, by walking the steps in order."""
    first: dict[str, int] = {}
    for step, rows in silver[silver.transaction_type == "TRANSFER"].groupby("step"):
        reached = [r.receiver_id for r in rows.itertuples() if r.isFraud == 1 or first.get(r.sender_id, step) < step]
        for account in reached:
            first.setdefault(account, step)
    outs = silver[silver.transaction_type == "CASH_OUT"]
    later = {a: [r.step for r in outs[outs.sender_id == a].itertuples() if r.step > s] for a, s in first.items()}
    return {a: (s, min(later[a], default=None)) for a, s in first.items()}
