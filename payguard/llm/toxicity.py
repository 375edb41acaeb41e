"""Toxicity scores of texts from the character n-grams of their words.

A word's vector is the mean of the embeddings of its character n-grams and of
the word itself; a text's vector is the mean over its words, and a linear
softmax turns it into two classes. Embeddings and softmax are trained jointly,
so a misspelling never seen in training still shares most of its n-grams with
the word it stems from.

The classifier learns from a bounded sample of the labelled texts. Scoring
covers every row and reads whole texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.words import Words, pieces, split_words, string_bytes

GRAM_SIZES = (3, 4, 5)
#: Texts scored at once; their n-grams take many times this memory.
SCORED_BYTES = 2 << 20


def word_grams(vocabulary: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word between marks of its start and end, then of the whole; and their offsets."""
    data, bounds = string_bytes(vocabulary)
    lengths = np.diff(bounds) + 2
    ends = np.cumsum(lengths)
    marked = np.zeros(ends[-1] if len(ends) else 0, np.uint32)  # zero bytes mark the ends of words
    word = np.repeat(np.arange(len(lengths)), lengths)
    inside = np.ones(len(marked), bool)
    inside[ends - 1] = inside[ends - lengths] = False
    marked[inside] = data + np.uint32(1)
    grams, owners = [], []
    rolling = np.zeros(len(marked), np.uint32)
    for size in range(1, max(GRAM_SIZES) + 1):
        rolling = rolling[: len(marked) - size + 1] * np.uint32(0x01000193) + marked[size - 1 :]
        if size in GRAM_SIZES:
            fits = np.flatnonzero(word[: len(rolling)] == word[size - 1 :])
            grams.append(_mixed(rolling[fits] + np.uint32(size)))
            owners.append(word[fits])
    powers = np.cumprod(np.full(max(lengths, default=1), 0x85EBCA6B, np.uint32))
    place = np.arange(len(marked)) - np.repeat(ends - lengths, lengths)
    whole = np.add.reduceat(marked * powers[place], ends - lengths, dtype=np.uint32) if len(ends) else marked
    grams.append(_mixed(whole))
    owners.append(np.arange(len(lengths)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    offsets = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(lengths)))]
    return (np.concatenate(grams)[order] % np.uint32(buckets)).astype(np.int32), offsets


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint32(16))) * np.uint32(0x7FEB352D)
    return values ^ (values >> np.uint32(15))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the rows between offsets; empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = offsets[:-1] < offsets[1:]
    if filled.any():
        sums[filled] = np.add.reduceat(values, offsets[:-1][filled], axis=0)
    return sums


@dataclass(frozen=True)
class SubwordClassifier:
    """The trained model with softmax and embeddings multiplied out: one weight an n-gram."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the positive class for each text."""
        words = split_words(texts)
        grams, offsets = word_grams(words.vocabulary, len(self.weights))
        of_word = segment_sums(self.weights[grams].astype(np.float64), offsets) / np.maximum(np.diff(offsets), 1)
        logits = segment_sums(of_word[words.codes], words.offsets) / np.maximum(words.counts, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


class _Mean:
    """The linear map from rows to the means of chosen rows, and its transpose."""

    def __init__(self, index: np.ndarray, offsets: np.ndarray, rows: int):
        self.index, self.offsets = index, offsets
        counts = np.diff(offsets)
        self.share = (1 / np.maximum(counts, 1)).astype(np.float32)[:, None]
        self.back = np.repeat(np.arange(len(counts)), counts)[np.argsort(index, kind="stable")]
        self.back_offsets = np.r_[0, np.cumsum(np.bincount(index, minlength=rows))]

    def forward(self, rows: np.ndarray) -> np.ndarray:
        return segment_sums(rows[self.index], self.offsets) * self.share

    def backward(self, gradient: np.ndarray) -> np.ndarray:
        return segment_sums((gradient * self.share)[self.back], self.back_offsets)


def _repeated(words: Words) -> Words:
    """Only the words that stand in two texts or more; the others tell nothing that carries over."""
    pairs = np.unique(words.codes.astype(np.int64) * len(words.counts) + words.texts)
    kept = np.bincount(pairs // len(words.counts), minlength=len(words.vocabulary)) > 1
    stays = kept[words.codes]
    codes = (np.cumsum(kept) - 1)[words.codes[stays]]
    return Words(codes, np.r_[0, np.cumsum(stays)][words.offsets], words.vocabulary.filter(pa.array(kept)))


def fit(
    words: Words,
    labels: np.ndarray,
    positive_share: float,
    buckets: int = 1 << 19,
    dimensions: int = 2,
    steps: int = 60,
    rate: float = 0.5,
    decay: float = 2e-6,
    seed: int = 7,
) -> SubwordClassifier:
    """Train embeddings and softmax together by Adam over the whole sample.

    ``positive_share`` is the share of positive labels where the sample comes
    from; the bias is moved from the sample's share to it.
    """
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        share = np.clip(positive_share, 1e-6, 1 - 1e-6)
        return SubwordClassifier(np.zeros(1, np.float32), float(np.log(share / (1 - share))))
    words = _repeated(words)
    grams, offsets = word_grams(words.vocabulary, buckets)
    used, compact = np.unique(grams, return_inverse=True)
    of_word = _Mean(compact, offsets, len(used))
    of_text = _Mean(words.codes, words.offsets, len(words.vocabulary))
    rng = np.random.default_rng(seed)
    parameters = [
        rng.normal(0, 0.01, (len(used), dimensions)).astype(np.float32),
        rng.normal(0, 1, (dimensions, 2)).astype(np.float32),
        np.zeros(2, np.float32),
    ]
    first = [np.zeros_like(p) for p in parameters]
    second = [np.zeros_like(p) for p in parameters]
    targets = np.eye(2, dtype=np.float32)[labels]
    for step in range(1, steps + 1):
        embeddings, softmax, bias = parameters
        vectors = of_text.forward(of_word.forward(embeddings))
        logits = vectors @ softmax + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - targets) / len(labels)
        gradients = [
            of_word.backward(of_text.backward(error @ softmax.T)) + decay * embeddings,
            vectors.T @ error,
            error.sum(axis=0),
        ]
        for p, g, m, v in zip(parameters, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    embeddings, softmax, bias = parameters
    weights = np.zeros(buckets, np.float32)
    weights[used] = embeddings @ (softmax[:, 1] - softmax[:, 0])
    share, sampled = np.clip([positive_share, labels.mean()], 1e-6, 1 - 1e-6)
    prior = np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return SubwordClassifier(weights, float(bias[1] - bias[0] + prior))


def train(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    examples: int = 1500,
    id_column: str = "doc_id",
    text: str = "text",
) -> SubwordClassifier:
    """Fit on at most ``examples`` positive and twice as many negative texts, drawn by a hash of their ids.

    ``labels`` holds the ids to learn from, with 0 or 1 in ``label``; rows
    where either is null are left out. Without any labels the share of
    positives counts as a half.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
    known = known.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    share = known.agg(F.avg("label")).first()[0]
    drawn = [
        known.filter(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(most)
        for value, most in ((1, examples), (0, 2 * examples))
    ]
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    sample = texts.join(drawn[0].unionByName(drawn[1]), "id").orderBy("id", "text").toArrow()
    words = split_words(sample.column("text").combine_chunks().cast(pa.string()))
    return fit(words, sample.column("label").to_numpy().astype(np.int64), 0.5 if share is None else share)


def score(
    documents: DataFrame, model: SubwordClassifier, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, score, predicted`` for every row; a null or empty text scores by the share of positives alone."""
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows, limit=SCORED_BYTES):
            scores = shared.value.scores(batch.column("text"))
            flags = pa.array((scores >= 0.5).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), flags], ["doc_id", "score", "predicted"]
            )

    return source.mapInArrow(scored, f"doc_id {id_type}, score double, predicted int")


def without_toxic(documents: DataFrame, model: SubwordClassifier, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows, in all their columns, whose text scores below the threshold."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def kept(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows, text, SCORED_BYTES):
            yield batch.filter(pa.array(shared.value.scores(batch.column(text)) < threshold))

    return documents.mapInArrow(kept, documents.schema)
