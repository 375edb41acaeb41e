"""Text quality by co-training on two views of a document.

One classifier sees what a text is made of, the other only what is known about
it: its source, language and size. Over some rounds each gives the other the
unlabelled documents it is surest of, with its own verdict as their label. In
the end both are calibrated on labelled documents that neither learnt from,
and their calibrated views are joined into one score.

The classifiers learn from bounded samples; scoring covers every row and reads
whole texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.words import pieces, split_words, string_bytes, strings

CONTENT_FEATURES = 260
METADATA_FEATURES = 65


def content_features(texts: pa.Array) -> np.ndarray:
    """For each text the shares of its byte values, its size, and how much its words and lines repeat."""
    texts = strings(texts)
    data, bounds = string_bytes(texts)
    result = np.zeros((len(texts), CONTENT_FEATURES), np.float32)
    words = split_words(texts)
    for row in range(len(texts)):
        own = data[bounds[row] : bounds[row + 1]]
        codes = words.codes[words.offsets[row] : words.offsets[row + 1]]
        lines = [line for line in own.tobytes().split(b"\n") if line]
        shares = np.sqrt(np.bincount(own, minlength=256) / max(len(own), 1))
        different = len(np.unique(codes)) / max(len(codes), 1)
        result[row, :256] = 4 * shares
        result[row, 256:] = np.log1p(len(own)) / 8, different, len(set(lines)) / max(len(lines), 1), len(own) == 0
    return result


def metadata_buckets(columns: Sequence[Column]) -> Column:
    """The positions of a document's metadata among the features of that view."""
    places = [F.pmod(F.xxhash64(F.lit(i), c.cast("string")), F.lit(METADATA_FEATURES - 1)) for i, c in enumerate(columns)]
    return F.array(*[p.cast("int") for p in places])


def _metadata_features(buckets: pa.Array) -> np.ndarray:
    result = np.zeros((len(buckets), METADATA_FEATURES), np.float32)
    lists = np.stack(buckets.to_numpy(zero_copy_only=False)) if len(buckets) else np.zeros((0, 1), int)
    np.put_along_axis(result, lists, 1, axis=1)
    return result


@dataclass(frozen=True)
class Logistic:
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 12) -> "Logistic":
        """Newton's method with a ridge penalty on all but the bias."""
        x = np.c_[features, np.ones(len(features))].astype(np.float64)
        weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
        ridge[-1] = 1e-3
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (p - labels) + ridge * weights
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
            weights = weights - np.linalg.solve(curve, slope)
        return cls(weights)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return np.clip(features @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass(frozen=True)
class CoTrained:
    views: tuple[Logistic, Logistic]
    joint: Logistic

    def scores(self, *features: np.ndarray) -> tuple[np.ndarray, ...]:
        """The joint probability, then that of each view alone."""
        logits = [view.logits(x) for view, x in zip(self.views, features)]
        return tuple(1 / (1 + np.exp(-x)) for x in (self.joint.logits(np.stack(logits, axis=1)), *logits))


def co_train(
    labelled: Sequence[np.ndarray], labels: np.ndarray, unlabelled: Sequence[np.ndarray], rounds: int = 4, share: float = 0.05
) -> CoTrained:
    """Train two views; each round hands over ``share`` of the unlabelled rows, split between the labels as known."""
    held = np.arange(len(labels)) % 4 == 3
    if len(set(labels[~held].tolist())) < 2 or len(set(labels[held].tolist())) < 2:
        held = np.zeros(len(labels), bool)
    known, positive = labels[~held], labels.mean() if len(labels) else 0.5
    taught = [{}, {}]  # for each view, rows it was taught by the other, with their labels

    def fitted(view: int) -> Logistic:
        rows = list(taught[view])
        features = np.concatenate([labelled[view][~held], unlabelled[view][rows]])
        return Logistic.fit(features, np.r_[known, [taught[view][r] for r in rows]])

    for _ in range(rounds):
        views = fitted(0), fitted(1)
        for view in (0, 1):
            logits = views[view].logits(unlabelled[view])
            order = np.array([r for r in np.argsort(logits, kind="stable") if r not in taught[1 - view]], int)
            most = int(share * len(logits))
            high = min(round(most * positive), len(order))
            taught[1 - view] |= {r: 0 for r in order[: most - high] if logits[r] < 0}
            taught[1 - view] |= {r: 1 for r in order[len(order) - high :] if logits[r] > 0}
    views = fitted(0), fitted(1)
    trial = held if held.any() else ~held
    logits = np.stack([v.logits(x[trial]) for v, x in zip(views, labelled)], axis=1)
    return CoTrained(views, Logistic.fit(logits, labels[trial]))


def _features(rows: DataFrame, kept: str) -> DataFrame:
    """Both views of each row as arrays of floats, beside the columns ``kept``."""

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            both = np.c_[content_features(batch.column("text")), _metadata_features(batch.column("buckets"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(both))], ["label", "features"])

    return rows.mapInArrow(computed, f"{kept}, features array<float>")


def _view(documents: DataFrame, id_column: str, text: str, metadata: Sequence[str]) -> DataFrame:
    size = F.floor(F.log2(F.length(F.coalesce(F.col(text), F.lit(""))) + 1))
    buckets = metadata_buckets([*[F.col(m) for m in metadata], size])
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"), buckets.alias("buckets"))


def train(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    examples: int = 4000,
    others: int = 4000,
    id_column: str = "doc_id",
    text: str = "text",
    metadata: Sequence[str] = ("source", "lang"),
) -> CoTrained:
    """Learn from at most ``examples`` labelled and ``others`` unlabelled documents, drawn by a hash of their ids."""
    known = labels.select(F.col(id_column).alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.filter(F.col("doc_id").isNotNull())
    rest = documents.select(F.col(id_column).alias("doc_id")).join(known, "doc_id", "left_anti")
    drawn = known.filter(F.col("label").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    spare = rest.filter(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(others)
    drawn = drawn.unionByName(spare.withColumn("label", F.lit(-1)))
    sample = _view(documents, id_column, text, metadata).join(drawn, "doc_id").orderBy("doc_id", "text")
    found = _features(sample, "label int").toPandas()
    width = CONTENT_FEATURES + METADATA_FEATURES
    features = np.stack([*found["features"], np.zeros(width)])[:-1].astype(np.float64)
    views = features[:, :CONTENT_FEATURES], features[:, CONTENT_FEATURES:]
    is_known, values = (found["label"] >= 0).to_numpy(), found["label"].to_numpy()
    return co_train([v[is_known] for v in views], values[is_known], [v[~is_known] for v in views])


def score(
    documents: DataFrame,
    model: CoTrained,
    id_column: str = "doc_id",
    text: str = "text",
    metadata: Sequence[str] = ("source", "lang"),
) -> DataFrame:
    """``doc_id, score, text_score, metadata_score, predicted`` for every row; null texts are empty."""
    source = _view(documents, id_column, text, metadata)
    id_type = source.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "score", "text_score", "metadata_score", "predicted"]

    def scored(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows):
            found = shared.value.scores(content_features(batch.column("text")), _metadata_features(batch.column("buckets")))
            columns = [*map(pa.array, found), pa.array((found[0] >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    schema = f"doc_id {id_type}, score double, text_score double, metadata_score double, predicted int"
    return source.mapInArrow(scored, schema)
