"""Payment-graph analytics as iterative DataFrame jobs.

Every iteration is a join plus an aggregation whose partial step combines
rows on the map side, so hub accounts do not concentrate work in one task
(AQE additionally splits skewed join partitions). Each iteration's result
is stored in the session's checkpoint folder: lineage stays short
and a lost executor recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.sources.tables import stored

DAMPING = 0.85


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component_id`` where component_id is the least id of the component.

    Star contraction: a round first links every node's larger neighbours to
    its least neighbour, then every node's smaller neighbours likewise. Both
    steps keep the components, and the links shrink towards one star per
    component around its least node, in about the logarithm of the longest
    path rounds. The loop ends when a round leaves the links as they were.
    """
    links = stored(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    digest = (F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")))
    before = links.agg(*digest).first()
    while before[0]:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        links = stored(_to_least(_to_least(both, larger=True), larger=False).distinct())
        after = links.agg(*digest).first()
        if after == before:
            break
        before = after
    roots = links.select(F.col("src").alias("id"), F.col("dst").alias("_root"))
    return (
        nodes.select("id")
        .distinct()
        .join(roots, "id", "left")
        .select("id", F.coalesce("_root", "id").alias("component_id"))
    )


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only its larger ones, or all) and itself to the least among them."""
    least = links.groupBy("src").agg(F.min("dst").alias("_least")).withColumn("_least", F.least("_least", "src"))
    if larger:
        moved = links.join(least, "src").filter(F.col("dst") > F.col("src"))
        return moved.select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    moved = links.join(least, "src").filter(F.col("dst") != F.col("_least"))
    return moved.select(F.col("dst").alias("src"), F.col("_least").alias("dst")).unionByName(
        least.select("src", F.col("_least").alias("dst"))
    )


def numbered(nodes: DataFrame) -> DataFrame:
    """``id, number``: each distinct node with a number of its own, which takes less room in joins than a name."""
    return stored(nodes.select("id").distinct().withColumn("number", F.monotonically_increasing_id()))


def with_numbers(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """``src, dst`` of the edges as numbers of :func:`numbered`."""
    for end in ("src", "dst"):
        named = numbers.select(F.col("id").alias(end), F.col("number").alias(f"_{end}"))
        edges = edges.join(named, end)
    return edges.select(F.col("_src").alias("src"), F.col("_dst").alias("dst"))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-12,
    max_iterations: int = 400,
) -> DataFrame:
    """``id, rank``: the PageRank fixed point, ranks summing to 1.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/outdeg(u) + D/N), where
    D is the rank held by nodes without out-edges. Power iteration stops
    when the L1 change falls below ``tolerance``. Only two scalars (D and the
    change) reach the driver per iteration.
    """
    links = stored(edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct())
    out_degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    weighted = stored(
        links.join(out_degree, "src").select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("weight"))
    )
    vertex = nodes.select("id").distinct()
    vertex = stored(
        vertex.join(out_degree.select(F.col("src").alias("id"), F.lit(False).alias("_has_out")), "id", "left").select(
            "id", F.col("_has_out").isNull().alias("dangling")
        )
    )
    n = vertex.count()
    if n == 0:
        return vertex.select("id", F.lit(None).cast("double").alias("rank"))
    ranks = stored(vertex.withColumn("rank", F.lit(1.0 / n)))
    dangling_mass = ranks.filter("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iterations):
        received = (
            weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("weight")).alias("received"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        updated = stored(
            vertex.join(received, "id", "left").select(
                "id", "dangling", (F.lit(base) + damping * F.coalesce(F.col("received"), F.lit(0.0))).alias("rank")
            )
        )
        previous = ranks.select("id", F.col("rank").alias("_previous"))
        stats = (
            updated.join(previous, "id")
            .agg(
                F.sum(F.abs(F.col("rank") - F.col("_previous"))).alias("change"),
                F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dangling_mass"),
            )
            .first()
        )
        ranks = updated
        dangling_mass = stats.dangling_mass
        if stats.change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_iterations} rounds")
    return ranks.select("id", "rank")


def hops_from_seeds(seeds: DataFrame, edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """``id, hops``: shortest undirected distance to any seed, up to ``max_hops``.

    Breadth-first expansion: each round joins only the newest frontier with
    the adjacency and drops nodes already reached.
    """
    adjacency = stored(_undirected(edges))
    reached = stored(seeds.select("id").distinct().withColumn("hops", F.lit(0)))
    frontier = reached
    for hop in range(1, max_hops + 1):
        step = (
            frontier.select(F.col("id").alias("src"))
            .join(adjacency, "src")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(reached.select("id"), "id", "left_anti")
            .withColumn("hops", F.lit(hop))
        )
        frontier = stored(step)
        reached = stored(reached.unionByName(frontier))
    return reached


# --- payment-graph views over silver -------------------------------------------------------


def transfer_components(silver: DataFrame) -> DataFrame:
    """Accounts linked by TRANSFER rows, grouped into connected components."""
    transfers = silver.filter(F.col("transaction_type") == "TRANSFER").select(
        F.col("sender_id").alias("src"), F.col("receiver_id").alias("dst")
    )
    transfers = transfers.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = transfers.select(F.col("src").alias("id")).unionByName(transfers.select(F.col("dst").alias("id")))
    labels = connected_components(nodes, transfers)
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(
        F.col("id").alias("account_id"), "component_id", "component_size"
    )


def account_rank(silver: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of accounts over distinct (sender, receiver) payment pairs."""
    pairs = stored(silver.select(F.col("sender_id").alias("src"), F.col("receiver_id").alias("dst")).distinct())
    nodes = pairs.select(F.col("src").alias("id")).unionByName(pairs.select(F.col("dst").alias("id")))
    numbers = numbered(nodes.filter(F.col("id").isNotNull()))
    ranks = pagerank(numbers.select(F.col("number").alias("id")), with_numbers(pairs, numbers), damping)
    ranks = ranks.withColumnRenamed("id", "number").join(numbers, "number")
    return ranks.select(F.col("id").alias("account_id"), "rank")


def fraud_exposure_hops(silver: DataFrame, max_hops: int = 3) -> DataFrame:
    """Customer accounts within ``max_hops`` of an account in a fraud row."""
    links = customer_links(silver)
    fraud = silver.filter(F.col("isFraud") == 1)
    seeds = (
        fraud.select(F.col("sender_id").alias("id"))
        .unionByName(fraud.select(F.col("receiver_id").alias("id")))
        .filter(F.col("id").startswith("C"))
    )
    return hops_from_seeds(seeds, links, max_hops).select(F.col("id").alias("account_id"), F.col("hops").cast("int"))


def trace_fraud_funds(silver: DataFrame) -> DataFrame:
    """``account_id, first_step, cash_out_step``: accounts that may hold money from a fraudulent transfer.

    An account may hold such money from the step at which it receives it: from
    a fraud, or by a transfer that its sender made strictly after it may have
    held some itself. Each round passes on only the accounts whose first step
    has just become earlier, until none does, so there are as many rounds as
    transfers in the longest chain. Amounts play no part.
    """
    transfers = silver.filter(F.col("transaction_type") == "TRANSFER").groupBy(
        F.col("sender_id").alias("src"), F.col("receiver_id").alias("id"), "step"
    )
    transfers = stored(transfers.agg(F.max(F.coalesce(F.col("isFraud") == 1, F.lit(False))).alias("fraud")))
    passed_on = transfers.select("src", "id", "step")
    held = stored(transfers.filter("fraud").groupBy("id").agg(F.min("step").alias("first_step")))
    newest = held
    while not newest.isEmpty():
        senders = newest.select(F.col("id").alias("src"), F.col("first_step").alias("_since"))
        reached = passed_on.join(senders, "src").filter(F.col("step") > F.col("_since"))
        reached = reached.groupBy("id").agg(F.min("step").alias("first_step"))
        known = held.withColumnRenamed("first_step", "_known")
        earlier = F.col("_known").isNull() | (F.col("first_step") < F.col("_known"))
        newest = stored(reached.join(known, "id", "left").filter(earlier).select("id", "first_step"))
        held = stored(held.join(newest.select("id"), "id", "left_anti").unionByName(newest))
    cash_outs = silver.filter(F.col("transaction_type") == "CASH_OUT").select(F.col("sender_id").alias("id"), "step").distinct()
    later = cash_outs.join(held, "id").filter(F.col("step") > F.col("first_step"))
    later = later.groupBy("id").agg(F.min("step").alias("cash_out_step"))
    return held.join(later, "id", "left").select(F.col("id").alias("account_id"), "first_step", "cash_out_step")


def near_pairs(marked: DataFrame, edges: DataFrame) -> DataFrame:
    """``account_a, account_b, hops``: pairs of marked accounts that are one to three undirected links apart.

    Pairs meet in the middle: at a common neighbour, or over a link between a
    neighbour of one and a neighbour of the other. So only links near marked
    accounts are followed.
    """
    adjacency = stored(_undirected(edges))
    ends = marked.select("id").distinct()
    beside = stored(ends.withColumnRenamed("id", "src").join(adjacency, "src").select("src", F.col("dst").alias("id")))
    neighbours = beside.select("id").distinct()
    inner = adjacency.join(neighbours.withColumnRenamed("id", "src"), "src", "left_semi")
    inner = inner.join(neighbours.withColumnRenamed("id", "dst"), "dst", "left_semi")
    two_away = beside.join(inner.select(F.col("src").alias("id"), "dst"), "id").select("src", F.col("dst").alias("id")).distinct()
    other = beside.select(F.col("src").alias("account_b"), "id")
    direct = beside.join(ends, "id", "left_semi").select("src", F.col("id").alias("account_b"), F.lit(1).alias("hops"))
    found = direct
    for hops, reached in ((2, beside), (3, two_away)):
        found = found.unionByName(reached.join(other, "id").select("src", "account_b", F.lit(hops).alias("hops")))
    pairs = found.filter(F.col("src") < F.col("account_b")).withColumnRenamed("src", "account_a")
    return pairs.groupBy("account_a", "account_b").agg(F.min("hops").alias("hops"))


def customer_links(silver: DataFrame) -> DataFrame:
    """``src, dst`` for each payment between two customers."""
    between = silver.filter(F.col("sender_id").startswith("C") & F.col("receiver_id").startswith("C"))
    return between.select(F.col("sender_id").alias("src"), F.col("receiver_id").alias("dst"))


def fraud_senders_graph_overlap(silver: DataFrame, fraud_senders: DataFrame) -> DataFrame:
    """Pairs of repeat fraud senders within three hops of each other, with the frauds of both."""
    frauds = stored(fraud_senders.select("sender_id", "frauds"))
    pairs = near_pairs(frauds.select(F.col("sender_id").alias("id")), customer_links(silver))
    for side in ("a", "b"):
        pairs = pairs.join(frauds.toDF(f"account_{side}", f"frauds_{side}"), f"account_{side}")
    return pairs.select("account_a", "account_b", "hops", "frauds_a", "frauds_b")
