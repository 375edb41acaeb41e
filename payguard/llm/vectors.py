"""Near-duplicate embeddings, linked by cosine within their label.

A flat proximity graph finds the links. Vectors go to the shards of their few
nearest centroids, so shards overlap. Each shard links its members to their
nearest and to some far ones, prunes every list so that no neighbour hides
behind a closer one, and adds the way back, without which the rim of a dense
group could not be reached. The lists of all shards are united. Then each shard
searches the graph for its own vectors: greedily from the medoid, and from
there on to everything within reach. Links are verified in double precision,
and a brute-force audit of some vectors measures the recall; should it fall
short, the search runs again with more overlap.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.words import ragged_take
from payguard.operators.graph import connected_components
from payguard.sources.tables import checkpointed

SLACK = 0.06
#: Only vectors that agree in these columns are compared.
SPACE = ["label", "size"]


@dataclass(frozen=True)
class Links:
    """What a task found among the members of its shard: pairs of their positions, each once."""

    left: np.ndarray
    right: np.ndarray


def centroids(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Spherical k-means over the rows of a sample of unit vectors."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def pruned_neighbours(
    units: np.ndarray, degree: int = 20, near: int = 40, far: int = 16, alpha: float = 1.2, seed: int = 1
) -> np.ndarray:
    """Neighbours of each member by robust pruning, -1 where there are fewer.

    From the nearest candidate on, each one kept removes those that are
    nearer to it, by the factor alpha, than to the member.
    """
    size = len(units)
    chosen = np.full((size, degree), -1)
    rng = np.random.default_rng(seed)
    for start in range(0, size, 256):
        own = np.arange(start, min(start + 256, size))
        likeness = units[own] @ units.T
        likeness[np.arange(len(own)), own] = -2
        close = np.argpartition(-likeness, min(near, size - 1), axis=1)[:, :near]
        others = np.concatenate([close, rng.integers(0, size, (len(own), far))], axis=1)
        found = np.take_along_axis(likeness, others, axis=1)
        order = np.argsort(-found, axis=1)
        others, found = np.take_along_axis(others, order, axis=1), np.take_along_axis(found, order, axis=1)
        open_ = found > -2
        for place in range(degree):
            best = open_.argmax(axis=1)
            some = open_[np.arange(len(own)), best]
            if not some.any():
                break
            picked = others[np.arange(len(own)), best]
            chosen[own[some], place] = picked[some]
            between = np.einsum("qcd,qd->qc", units[others], units[picked])
            open_ &= ~(some[:, None] & (alpha * (1 - between) <= 1 - found)) & (others != picked[:, None])
    return chosen


def both_ways(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of each member in either direction, one list after the other, and their offsets."""
    member, place = np.nonzero(chosen >= 0)
    other = chosen[member, place]
    size = len(chosen)
    links = np.unique(np.concatenate([member * size + other, other * size + member]))
    return links % size, np.searchsorted(links, np.arange(size + 1) * size)


def search(
    units: np.ndarray, graph: tuple[np.ndarray, np.ndarray], queries: np.ndarray, cosine: float, beam: int = 12
) -> Links:
    """Members within ``cosine`` of each query, itself a member, by greedy search and range expansion."""
    medoid = int((units @ units.mean(axis=0)).argmax())
    left, right = [], []
    for start in range(0, len(queries), 128):
        own = queries[start : start + 128]
        seen = np.zeros((len(own), len(units)), bool)
        likeness = np.full((len(own), len(units)), -2, np.float32)
        expanded = np.zeros_like(seen)

        def visit(query: np.ndarray, member: np.ndarray) -> None:
            new = ~seen[query, member]
            flat = np.unique(query[new] * len(units) + member[new])
            query, member = np.divmod(flat, len(units))
            seen[query, member] = True
            for part in range(0, len(flat), 1 << 16):
                q, m = query[part : part + (1 << 16)], member[part : part + (1 << 16)]
                likeness[q, m] = np.einsum("nd,nd->n", units[own[q]], units[m])

        def expand(query: np.ndarray, member: np.ndarray) -> None:
            expanded[query, member] = True
            for part in range(0, len(query), 1 << 16):
                q, m = query[part : part + (1 << 16)], member[part : part + (1 << 16)]
                neighbours, bounds = ragged_take(*graph, m)
                visit(np.repeat(q, np.diff(bounds)), neighbours)

        every = np.arange(len(own))
        visit(every, np.full(len(own), medoid))
        visit(every, own)  # a query is in the graph, so its own place is an entry too
        while True:  # greedy: the best members seen, as many as the beam holds, until all are expanded
            top = np.argpartition(-likeness, min(beam, len(units) - 1), axis=1)[:, :beam]
            waiting = np.take_along_axis(seen & ~expanded, top, axis=1)
            if not waiting.any():
                break
            expand(np.repeat(every, waiting.sum(axis=1)), top[waiting])
        while len((reached := np.nonzero((likeness >= cosine - SLACK) & ~expanded))[0]):
            expand(*reached)
        query, member = np.nonzero(likeness >= cosine - 1e-4)
        left.append(own[query])
        right.append(member)
    left, right = (np.concatenate([queries[:0], *side]) for side in (left, right))
    pairs = np.unique(np.minimum(left, right) * len(units) + np.maximum(left, right))
    left, right = np.divmod(pairs, len(units))
    return Links(left[left != right], right[left != right])


def roots(size: int, links: Links) -> np.ndarray:
    """For each member the least one it is connected with."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, links.left, before[links.right])
        np.minimum.at(root, links.right, before[links.left])
        root = root[root]
        if (root == before).all():
            return root


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    overlap: int = 3,
    shard_size: int = 1000,
    sample_size: int = 20_000,
    least_recall: float = 0.9,
    id_column: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: one row for each vector.

    Vectors that are null, zero or hold null or non-finite components, and
    those without a label, link with nothing. Vectors of different lengths do
    not link either.
    Equal vectors of a label are merged before the search and counted after
    it. Centroids come from at most ``sample_size`` vectors; all are indexed.
    """
    source = vectors.select(
        F.col(id_column).alias("id"), F.col(embedding).alias("embedding"), F.col(label).alias("label")
    )
    real = F.col("embedding").isNotNull() & F.col("label").isNotNull() & F.col("id").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = source.filter(real & finite & F.exists("embedding", lambda x: x != 0))
    merged = usable.groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    merged = checkpointed(merged.withColumn("size", F.size("embedding")))
    known = usable.join(merged.withColumnRenamed("id", "first"), ["label", "embedding"]).select("id", "first", "copies")

    sample = merged.orderBy(F.xxhash64("id"), "id").limit(sample_size).select(*SPACE, "embedding").toPandas()
    total = merged.count()
    centres = {}
    for value, rows in sample.groupby(SPACE):
        count = -(-len(rows) * total // max(len(sample), 1) // shard_size)
        centres[value] = centroids(_unit(_matrix(rows["embedding"])), min(count, max(len(rows) // 8, 1)))
    while True:
        links, edges = _find_links(merged, centres, cosine, overlap)
        if total == 0 or _recall(merged, links, cosine) >= least_recall or overlap >= max(map(len, centres.values())):
            break
        overlap *= 2
    components = connected_components(merged.select("id"), edges).withColumnRenamed("id", "first")
    result = source.select("id").join(known, "id", "left").join(links.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce(F.col("component_id"), F.col("id")).alias("component_id")
    counted = F.coalesce(F.col("copies") - 1 + F.coalesce(F.col("links"), F.lit(0)), F.lit(0)).cast("long")
    result = result.join(components, "first", "left").select(F.col("id").alias("vec_id"), counted.alias("n_links"), component)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _find_links(merged: DataFrame, centres: dict, cosine: float, overlap: int) -> tuple[DataFrame, DataFrame]:
    """``id, links`` with the linked vectors of each merged one, and ``src, dst`` edges that connect the linked."""
    id_type, label_type = (merged.schema[c].dataType.simpleString() for c in ("id", "label"))
    shared = merged.sparkSession.sparkContext.broadcast(centres)

    def place(batches):
        for rows in batches:
            for value, own in rows.groupby(SPACE):
                units = _unit(_matrix(own["embedding"]))
                # Vectors of a label and length without a sampled one are a single shard.
                centre = shared.value.get(value, units[:1] * 0)
                order = np.argsort(-(units @ centre.T), axis=1, kind="stable")[:, :overlap]
                yield own[[*SPACE, "id", "copies"]].assign(unit=list(units), shards=list(order))

    schema = f"label {label_type}, size int, id {id_type}, copies long, unit array<double>, shards array<long>"
    members = checkpointed(merged.mapInPandas(place, schema)).withColumn("shard", F.explode("shards"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids = rows["id"].to_numpy()
        neighbours, bounds = both_ways(pruned_neighbours(_matrix(rows["unit"]).astype(np.float32)))
        return pd.DataFrame({"id": ids, "neighbours": np.split(ids[neighbours], bounds[1:-1])})

    lists = members.groupBy(*SPACE, "shard").applyInPandas(build, f"id {id_type}, neighbours array<{id_type}>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids, units, shard = rows["id"].to_numpy(), _matrix(rows["unit"]), rows["shard"].iloc[0]
        copies, shards = rows["copies"].to_numpy(), rows["shards"].to_numpy()
        listed = np.concatenate([ids[:0], *rows["neighbours"]])
        at = np.minimum(np.searchsorted(ids, listed), len(ids) - 1)
        here = ids[at] == listed  # the others are members of other shards alone
        bounds = np.r_[0, np.cumsum(here)][np.r_[0, np.cumsum(rows["neighbours"].map(len))]]
        graph = at[here], bounds
        home = np.array([s[0] for s in shards])
        links = search(units.astype(np.float32), graph, np.flatnonzero(home == shard), cosine)
        left, right = links.left, links.right
        exact = np.concatenate(
            [np.zeros(0), *(np.einsum("nd,nd->n", units[left[i : i + 65536]], units[right[i : i + 65536]]) for i in range(0, len(left), 65536))]
        )
        # A pair that two shards can find counts in the lower one.
        member = np.stack([np.asarray(s) for s in shards])
        elsewhere = np.where(home[left] == shard, home[right], home[left])
        twice = ((member[left] == elsewhere[:, None]).any(axis=1)) & ((member[right] == elsewhere[:, None]).any(axis=1))
        counted = (exact >= cosine) & ~(twice & (elsewhere < shard))
        left, right = left[counted], right[counted]
        sums = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        root = roots(len(ids), Links(left, right))
        found = pd.DataFrame({"id": ids, "links": sums.astype(np.int64), "root": ids[root]})
        return found[found["links"] > 0]

    found = members.join(united, "id").groupBy(*SPACE, "shard").applyInPandas(find, f"id {id_type}, links long, root {id_type}")
    found = checkpointed(found)
    edges = found.select(F.col("id").alias("src"), F.col("root").alias("dst"))
    return found.groupBy("id").agg(F.sum("links").alias("links")), edges


def _recall(merged: DataFrame, links: DataFrame, cosine: float, most: int = 500) -> float:
    """Share of the true links of some vectors, compared with all others, that were found."""
    drawn = merged.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(most).toPandas()
    queries = {value: (own["id"].to_numpy(), _unit(_matrix(own["embedding"]))) for value, own in drawn.groupby(SPACE)}
    shared = merged.sparkSession.sparkContext.broadcast(queries)
    id_type = merged.schema["id"].dataType.simpleString()

    def compare(batches):
        for rows in batches:
            for value, own in rows.groupby(SPACE):
                if value in shared.value:
                    ids, units = shared.value[value]
                    near = units @ _unit(_matrix(own["embedding"])).T >= cosine
                    near &= ids[:, None] != own["id"].to_numpy()
                    yield pd.DataFrame({"id": ids, "true": near @ own["copies"].to_numpy()})

    true = merged.mapInPandas(compare, f"id {id_type}, true long").groupBy("id").agg(F.sum("true").alias("true"))
    both = true.join(links, "id", "left").agg(F.sum(F.least("true", F.coalesce("links", F.lit(0)))), F.sum("true"))
    found, there = both.first()
    return found / there if there else 1.0
