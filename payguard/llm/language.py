"""Language of texts by interpolated Kneser-Ney models of their characters.

Each language has a model of the letters of its words. All models share
sorted arrays of n-gram hashes, one an order, with a probability for each
language beside each hash, so one binary search serves every language. A text
gets the language with the lowest cross-entropy a character; a text that
costs more than nearly all texts of its language did is marked unreliable.

The models learn from a bounded sample of texts of each language. Prediction
covers every row and reads whole texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.llm.toxicity import segment_sums
from payguard.llm.words import Words, pieces, split_words, strings

UNDETERMINED = "und"
DISCOUNT = 0.75
ALPHABET = 1 << 16
#: Bytes of text whose words are weighed at once; each character takes some hundred bytes meanwhile.
BATCH_BYTES = 4 << 20


def letter_words(texts: pa.Array) -> Words:
    """Words of letters and their marks, in lower case; all else separates them, marks without a letter too."""
    words = split_words(strings(texts))
    letters = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", " ")
    letters = pc.replace_substring_regex(letters, r"(^| )\pM+", " ")
    parts = split_words(letters, lower=False)
    counts = parts.counts[words.codes]
    ends = np.r_[0, np.cumsum(counts)]
    starts = parts.offsets[words.codes]
    codes = parts.codes[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], counts)]
    return Words(codes, ends[words.offsets], parts.vocabulary)


def _grams(vocabulary: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each character, by order (zero where a word is too short), and owners."""
    text = "".join(f"\x02{w}\x03" for w in vocabulary.to_pylist())
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    first = characters == 2
    place = np.arange(len(characters)) - np.maximum.accumulate(np.where(first, np.arange(len(characters)), 0))
    owner = np.cumsum(first) - 1
    rolling, hashes = np.zeros(len(characters), np.uint64), []
    for n in range(order):  # the n-gram of order n + 1 adds the character n places back
        shifted = np.r_[np.zeros(n, np.uint64), characters][: len(characters)]
        rolling = rolling + (shifted + np.uint64(1)) * np.uint64(pow(0x9E3779B97F4A7C15, 2 * n + 1, 1 << 64))
        mixed = (rolling ^ (rolling >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        hashes.append(np.where(place >= n, mixed ^ (mixed >> np.uint64(32)), np.uint64(0)))
    return hashes, owner, place


@dataclass(frozen=True)
class _Order:
    """One order of all models: log-probabilities of seen n-grams, log back-off weights of seen contexts."""

    grams: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray

    def extend(self, lower: np.ndarray, grams: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        at, known = _find(self.contexts, contexts)
        result = lower + np.where(known[:, None], self.backoff[at], np.float32(0))
        at, known = _find(self.grams, grams)
        result[known] = self.seen[at[known]]
        return result


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class LanguageModels:
    languages: list[str]
    orders: list[_Order]
    sharpness: float = 1.0
    ceilings: np.ndarray | None = None

    def word_costs(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Natural-log cost of each word in each language, and its predicted characters."""
        hashes, owner, place = _grams(vocabulary, len(self.orders))
        predicted = np.flatnonzero(place)
        costs = np.full((len(predicted), len(self.languages)), -np.log(ALPHABET), np.float32)
        for n, order in enumerate(self.orders):
            long_enough = place[predicted] >= n
            at = predicted[long_enough]
            contexts = hashes[n - 1][at - 1] if n else np.zeros(len(at), np.uint64)
            costs[long_enough] = order.extend(costs[long_enough], hashes[n][at], contexts)
        bounds = np.searchsorted(owner[predicted], np.arange(len(vocabulary) + 1))
        return -segment_sums(costs.astype(np.float64), bounds), np.diff(bounds)

    def costs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy a character of each text in each language, and the texts' characters (zero: no letters)."""
        words = letter_words(texts)
        cost, size = self.word_costs(words.vocabulary)
        sizes = segment_sums(size[words.codes], words.offsets)
        return segment_sums(cost[words.codes], words.offsets) / np.maximum(sizes, 1)[:, None], sizes

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language (-1 without letters), its probability, and whether its cost is usual."""
        costs, sizes = self.costs(texts)
        best = costs.argmin(axis=1)
        gaps = (costs - costs.min(axis=1, keepdims=True)) * self.sharpness
        probability = np.where(sizes > 0, 1 / np.exp(-gaps).sum(axis=1), 0.0)
        usual = (sizes > 0) & (costs.min(axis=1) <= self.ceilings[best])
        return np.where(sizes > 0, best, -1), probability, usual


def fit(texts: pa.Array, languages: np.ndarray, order: int = 4) -> LanguageModels:
    """Count n-grams on four fifths of the texts of each language and calibrate on the others."""
    names = sorted(set(languages.tolist()))
    index = np.searchsorted(names, languages)
    held = np.zeros(len(index), bool)
    for k in range(len(names)):
        held[np.flatnonzero(index == k)[4::5]] = True
    words = letter_words(texts)
    counts = np.zeros((len(words.vocabulary), len(names)))
    learnt = ~held[words.texts]
    np.add.at(counts, (words.codes[learnt], index[words.texts[learnt]]), 1)
    models = LanguageModels(names, _orders(words.vocabulary, counts, order))
    trial = texts.filter(pa.array(held)) if held.any() else texts
    truth = index[held] if held.any() else index
    costs, sizes = models.costs(trial)
    costs, truth = costs[sizes > 0], truth[sizes > 0]
    if not len(truth):
        return LanguageModels(names, models.orders, 1.0, np.full(len(names), np.inf))
    own = costs[np.arange(len(truth)), truth]
    ceilings = np.array([np.quantile(own[truth == k], 0.995) if (truth == k).any() else np.inf for k in range(len(names))])

    def loss(sharpness: float) -> float:
        scaled = -(costs - own[:, None]) * sharpness
        return float(np.logaddexp.reduce(scaled, axis=1).mean())

    return LanguageModels(names, models.orders, min(2.0 ** np.arange(0, 8), key=loss), ceilings)


def _orders(vocabulary: pa.Array, counts: np.ndarray, order: int) -> list[_Order]:
    """Interpolated Kneser-Ney estimates; below the top order an n-gram counts by the characters seen before it."""
    hashes, owner, place = _grams(vocabulary, order)
    predicted = np.flatnonzero(place)
    result: list[_Order] = []
    for n in range(order):
        at = predicted[place[predicted] >= n]
        grams, first, row = np.unique(hashes[n][at], return_index=True, return_inverse=True)
        weight = np.zeros((len(grams), counts.shape[1]))
        np.add.at(weight, row, counts[owner[at]])
        if n + 1 < order:
            longer = at[place[at] > n]
            _, one, gram = np.unique(hashes[n + 1][longer], return_index=True, return_inverse=True)
            occurs = np.zeros((len(one), counts.shape[1]))
            np.add.at(occurs, gram, counts[owner[longer]])
            before = np.zeros_like(weight)
            np.add.at(before, row[np.searchsorted(at, longer[one])], occurs > 0)
            inner = np.zeros(len(grams), bool)
            inner[row[np.searchsorted(at, longer)]] = True
            weight = np.where(inner[:, None], before, weight)
        last = at[first]
        contexts, context = np.unique(hashes[n - 1][last - 1] if n else np.zeros(len(last), np.uint64), return_inverse=True)
        total, kinds = np.zeros((len(contexts), counts.shape[1])), np.zeros((len(contexts), counts.shape[1]))
        np.add.at(total, context, weight)
        np.add.at(kinds, context, weight > 0)
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1e-300), 1.0)
        lower = np.full((len(last), counts.shape[1]), -np.log(ALPHABET), np.float32)
        for m, known in enumerate(result):
            own = hashes[m][last]
            lower = known.extend(lower, own, hashes[m - 1][last - 1] if m else np.zeros(len(last), np.uint64))
        share = np.maximum(weight - DISCOUNT, 0) / np.maximum(total, 1e-300)[context]
        seen = np.log(share + backoff[context] * np.exp(lower.astype(np.float64)))
        result.append(_Order(grams, seen.astype(np.float32), contexts, np.log(backoff).astype(np.float32)))
    return result


def train(
    documents: DataFrame,
    texts_a_language: int = 500,
    order: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> LanguageModels | None:
    """Learn from at most so many texts of each language, drawn by a hash of their ids; None without any."""
    known = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(language).alias("language"))
    known = known.filter(F.col("text").isNotNull() & F.col("language").isNotNull())
    drawn = known.select("id", "language", F.xxhash64("id").alias("draw"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy("draw", "id"))
    drawn = drawn.withColumn("rank", rank).filter(F.col("rank") <= texts_a_language).select("id").distinct()
    # At most so many ids a language, so they go to every task and no other text is shuffled.
    sample = known.join(F.broadcast(drawn), "id").orderBy("id", "text").toArrow()
    if not sample.num_rows:
        return None
    languages = np.array(sample.column("language").to_pylist())
    return fit(sample.column("text").combine_chunks().cast(pa.string()), languages, order)


def predict(
    documents: DataFrame, models: LanguageModels | None, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, lang_pred, score, reliable`` for every row.

    Texts without a letter, null ones among them, are ``und`` with score 0,
    as is everything when nothing was learnt. ``reliable`` is false where
    even the best language explains the text worse than nearly all texts of
    that language, as with a language that was not learnt.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def predicted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows, limit=BATCH_BYTES):
            if shared.value is None:
                best, score, usual = np.full(batch.num_rows, -1), np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool)
                names = [UNDETERMINED]
            else:
                best, score, usual = shared.value.predict(batch.column("text"))
                names = [*shared.value.languages, UNDETERMINED]
            named = pa.array(names).take(pa.array(np.where(best < 0, len(names) - 1, best)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), named, pa.array(score), pa.array(usual)],
                ["doc_id", "lang_pred", "score", "reliable"],
            )

    return source.mapInArrow(predicted, f"doc_id {id_type}, lang_pred string, score double, reliable boolean")
