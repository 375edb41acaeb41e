"""Log-likelihoods of texts under a hidden Markov language model.

Latent states follow each other through a text, and each state emits symbols.
Words that make up a fair share of the corpus are symbols of their own; the
others emit the class of their spelling and then, whatever the state, the
word by its share of the class. So the part of the model that depends on
states has a fixed size at any size of the corpus, while the counts of all
words stay a distributed table.

Baum-Welch trains the states: texts are stored as symbols once, tasks run the
scaled forward and backward recursions over them, Spark sums the expected
counts, and the next part of the texts starts from the new model. Every pass
covers all texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.words import Words, pieces, split_words, string_bytes
from payguard.sources.tables import checkpointed, scratch_root

CLASSES = 4096
PSEUDO_COUNT = 0.5
#: How symbols are stored; shares of at least a ten-thousandth and the classes leave far fewer than it can tell apart.
SYMBOL = np.dtype("<u2")
#: Texts encoded at once; their numbers take many times this memory.
ENCODED_BYTES = 8 << 20


def spelling_classes(vocabulary: pa.Array) -> np.ndarray:
    """A class for each word from its last three bytes and whether all of it is ASCII."""
    data, bounds = string_bytes(vocabulary)
    if not len(vocabulary):
        return np.zeros(0, np.int64)
    ascii_only = np.maximum.reduceat(data, bounds[:-1]) < 128
    padded = np.r_[np.zeros(2, np.uint8), data].astype(np.uint64)
    code = ascii_only.astype(np.uint64)
    for back in range(3):
        inside = bounds[1:] - 1 - back >= bounds[:-1]
        code = code * np.uint64(257) + np.where(inside, padded[np.maximum(bounds[1:] + 1 - back, 0)] + np.uint64(1), 0)
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)


@dataclass(frozen=True)
class Frequent:
    """The words above a fixed share of all tokens, so there are never more than that share allows."""

    words: pa.Array
    counts: np.ndarray
    symbols: int
    end_count: int

    def look_up(self, vocabulary: pa.Array) -> np.ndarray:
        """The place of each word among the frequent ones, or -1."""
        index = pa.compute.index_in(vocabulary, value_set=self.words)
        return pa.compute.fill_null(index, -1).to_numpy().astype(np.int64)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts with their end symbol, and offsets. Symbols: own words, classes, then the end."""
        place = self.look_up(words.vocabulary)
        own = (place >= 0) & (place < self.symbols)
        symbol = np.where(own, place, self.symbols + spelling_classes(words.vocabulary))
        offsets = words.offsets + np.arange(len(words.offsets))
        encoded = np.full(offsets[-1], self.symbols + CLASSES, np.int64)
        inner = np.ones(len(encoded), bool)
        inner[offsets[1:] - 1] = False
        encoded[inner] = symbol[words.codes]
        return encoded, offsets


@dataclass(frozen=True)
class StateModel:
    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray  # a row for each symbol, a column for each state


@dataclass(frozen=True)
class _Layout:
    """Texts side by side, longest first: all their first symbols, then all second ones, and so on."""

    order: np.ndarray
    active: np.ndarray
    starts: np.ndarray
    source: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray) -> "_Layout":
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), "right")
        starts = np.r_[0, np.cumsum(active)]
        step = np.repeat(np.arange(len(active)), active)
        return cls(order, active, starts, offsets[order][np.arange(starts[-1]) - starts[step]] + step)


def _forward(model: StateModel, symbols: np.ndarray, layout: _Layout, keep: bool = True):
    """Scaled state probabilities at each place, and the scale of each place."""
    emitted = model.emissions[symbols[layout.source]]
    states = emitted if keep else None
    scales = np.empty(len(emitted))
    now = None
    for start, end in zip(layout.starts[:-1], layout.starts[1:]):
        now = (model.start if now is None else now[: end - start] @ model.moves) * emitted[start:end]
        scale = now.sum(axis=1)
        now = now / scale[:, None]
        scales[start:end] = scale
        if keep:
            states[start:end] = now
    return states, scales


def log_likelihoods(model: StateModel, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Natural-log probability of each text's symbols, by the scaled forward recursion."""
    result = np.zeros(len(offsets) - 1)
    for texts in _parts(offsets):
        own = offsets[texts.start : texts.stop + 1]
        layout = _Layout.of(own)
        _, scales = _forward(model, symbols, layout, keep=False)
        place = np.arange(len(scales)) - np.repeat(layout.starts[:-1], layout.active)
        result[texts.start + layout.order] = np.bincount(place, np.log(scales), minlength=len(layout.order))
    return result


def expected_counts(model: StateModel, symbols: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Expected starts, moves and emissions of all texts: the counts of one Baum-Welch round."""
    starts, moves, emissions = np.zeros_like(model.start), np.zeros_like(model.moves), np.zeros_like(model.emissions)
    for texts in _parts(offsets):
        layout = _Layout.of(offsets[texts.start : texts.stop + 1])
        states, scales = _forward(model, symbols, layout)
        read = symbols[layout.source]
        later = np.ones_like(states)  # scaled probability of what follows, by state
        ahead = np.zeros_like(states)  # the same with the symbol itself, as seen from the place before
        for step in range(len(layout.active) - 1, 0, -1):
            here = slice(layout.starts[step], layout.starts[step + 1])
            ahead[here] = later[here] * model.emissions[read[here]] / scales[here, None]
            before = layout.starts[step - 1]
            later[before : before + layout.active[step]] = ahead[here] @ model.moves.T
        first = layout.active[0]
        step = np.repeat(np.arange(1, len(layout.active)), layout.active[1:])
        previous = np.arange(first, len(states)) - layout.active[step - 1]
        moves += model.moves * (states[previous].T @ ahead[first:])
        shares = states * later
        starts += shares[:first].sum(axis=0)
        for state in range(len(starts)):
            emissions[:, state] += np.bincount(read, shares[:, state], minlength=len(emissions))
    return [starts, moves, emissions]


def _parts(offsets: np.ndarray, tokens: int = 400_000) -> Iterator[range]:
    """Runs of texts of about so many tokens, or a single longer one."""
    part = offsets[1:] // tokens
    bounds = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
    return (range(a, b) for a, b in zip(bounds[:-1], bounds[1:]))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, class, count`` over a column ``text``, summed within each batch before the shuffle."""

    def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows):
            words = split_words(batch.column("text"))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            columns = [words.vocabulary, pa.array(spelling_classes(words.vocabulary)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "class", "count"]).filter(pa.array(counts > 0))
        pa.default_memory_pool().release_unused()

    counted_batches = texts.select("text").mapInArrow(counted, "word string, class long, count long")
    return counted_batches.groupBy("word", "class").agg(F.sum("count").alias("count"))


def store_symbols(texts: DataFrame, frequent: Frequent, folder: str, parts: int) -> None:
    """Write the symbols of all texts once, as 16-bit numbers, dealt to ``parts`` parts of about equal size."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def encoded(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun = TaskContext.get().partitionId()
        for batch in pieces(rows, limit=ENCODED_BYTES):
            symbols, offsets = shared.value.encode(split_words(batch.column("text")))
            buffers = [None, pa.py_buffer(offsets * SYMBOL.itemsize), pa.py_buffer(symbols.astype(SYMBOL))]
            symbols = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, buffers).cast(pa.binary())
            part = (begun + np.arange(batch.num_rows)) % parts
            begun += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(part), symbols], ["part", "symbols"])

    texts.select("text").mapInArrow(encoded, "part long, symbols binary").write.partitionBy("part").parquet(folder)
    shared.unpersist()


def _expected(symbols: DataFrame, model: StateModel) -> np.ndarray:
    """The counts of :func:`expected_counts` over all rows of ``symbols``: starts, then moves, then emissions."""
    shared = symbols.sparkSession.sparkContext.broadcast(model)
    states = len(model.start)
    names = [f"state_{k}" for k in range(states)]

    def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + states + len(model.emissions), states))
        for batch in pieces(rows, "symbols", 8 << 20):
            data, bounds = string_bytes(batch.column("symbols"))
            own = np.frombuffer(data.tobytes(), SYMBOL).astype(np.int64)
            starts, moves, emissions = expected_counts(shared.value, own, bounds // SYMBOL.itemsize)
            total += np.concatenate([starts[None], moves, emissions])
        used = np.flatnonzero(total.any(axis=1))
        columns = [pa.array(used), *(pa.array(total[used, k]) for k in range(states))]
        yield pa.RecordBatch.from_arrays(columns, ["row", *names])

    schema = ", ".join(["row long", *(f"{n} double" for n in names)])
    summed = symbols.select("symbols").mapInArrow(counted, schema).groupBy("row").agg(*[F.sum(n).alias(n) for n in names])
    found = summed.toPandas()
    shared.unpersist()
    table = np.zeros((1 + states + len(model.emissions), states))
    table[found["row"].to_numpy()] = found[names].to_numpy()
    return table


def baum_welch(spark: SparkSession, folder: str, model: StateModel, passes: int, parts: int) -> StateModel:
    """Train on the stored symbols. Every pass covers all texts.

    The model is estimated anew after each part, from the latest counts of
    every part seen so far, so a pass brings it as far as several rounds that
    wait for all texts.
    """
    states = len(model.start)
    latest: dict[int, np.ndarray] = {}
    for _ in range(passes):
        for part in range(parts):
            symbols = spark.read.schema("symbols binary, part long").parquet(folder).filter(F.col("part") == part)
            latest[part] = _expected(symbols, model)
            total = sum(latest.values())
            if total.any():
                model = _estimate(total[0], total[1 : 1 + states], total[1 + states :])
    return model


def _estimate(starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> StateModel:
    """Shares of the counts; each state is smoothed by the overall share of every symbol."""
    overall = emissions.sum(axis=1) + PSEUDO_COUNT
    emissions = emissions + 20 * (overall / overall.sum())[:, None]
    starts, moves = starts + PSEUDO_COUNT, moves + PSEUDO_COUNT
    return StateModel(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emissions / emissions.sum(axis=0))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: bounded parts for every task, and the table of all word counts."""

    frequent: Frequent
    states: StateModel
    class_tokens: np.ndarray
    class_words: np.ndarray
    train_tokens: int
    distinct: int
    counts: DataFrame


def train(
    documents: DataFrame,
    states: int = 8,
    own_symbol_share: float = 1e-4,
    frequent_share: float = 2e-6,
    passes: int = 3,
    parts: int = 4,
    text: str = "text",
    seed: int = 7,
) -> LanguageModel:
    """Learn word counts and states from all rows; null texts are empty.

    Words above ``own_symbol_share`` of all tokens are symbols; counts of
    words above ``frequent_share`` go to every task.
    """
    texts = documents.select(F.col(text).alias("text"))
    counts = checkpointed(word_counts(texts))
    ends = texts.count()
    of_class = counts.groupBy("class").agg(F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("words")).toPandas()
    tokens = int(of_class["tokens"].sum()) + ends
    top = counts.filter(F.col("count") >= max(1.0, frequent_share * tokens)).toPandas()
    top = top.sort_values(["count", "word"], ascending=[False, True])
    own = int((top["count"] >= max(2.0, own_symbol_share * tokens)).sum())
    frequent = Frequent(pa.array(top["word"], pa.string()), top["count"].to_numpy(np.int64), own, ends)
    shown = top[:own].groupby("class")["count"].agg(["sum", "size"])
    sizes = np.zeros((2, CLASSES), np.int64)
    sizes[:, of_class["class"]] = of_class[["tokens", "words"]].to_numpy().T
    sizes[:, shown.index] -= shown.to_numpy().T

    usual = np.r_[top["count"].to_numpy()[:own], sizes[0], ends] + PSEUDO_COUNT
    noise = np.random.default_rng(seed).lognormal(0, 0.5, (len(usual), states))
    model = _estimate(np.ones(states), np.eye(states) * 20 * states + 1, usual[:, None] * noise)
    if ends:
        folder = scratch_root(texts.sparkSession, "symbols")
        store_symbols(texts, frequent, folder, parts)
        model = baum_welch(texts.sparkSession, folder, model, passes, parts)
    return LanguageModel(frequent, model, *sizes, tokens, counts.count() + (ends > 0), counts)


def score(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row, as log10 probabilities.

    ``base_score`` takes each word by its count alone. Repeated rows and null
    ids return once for each row; null texts are the end token alone.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    parts = replace(model, counts=None)
    shared = documents.sparkSession.sparkContext.broadcast(parts)
    fields = ["key", "word", "doc_id", "n_tokens", "n_known", "base", "latent"]

    def scored(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: LanguageModel = shared.value
        next_key = TaskContext.get().partitionId() << 40
        for batch in pieces(rows, limit=ENCODED_BYTES):
            words = split_words(batch.column("text"))
            keys = next_key + np.arange(batch.num_rows)
            next_key += batch.num_rows
            count, base, latent = _local_scores(known, words)
            columns = [keys, None, batch.column("doc_id"), words.counts + 1, count, base, latent]
            columns[1] = pa.array([f" {k}" for k in keys])  # no word holds a blank, so these meet nothing
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], fields)
            rare = known.frequent.look_up(words.vocabulary) < 0
            pairs = (words.texts * len(words.vocabulary) + words.codes)[rare[words.codes]]
            pairs, times = np.unique(pairs, return_counts=True)
            none = pa.nulls(len(pairs), pa.float64())
            columns = [
                pa.array(keys[pairs // max(len(words.vocabulary), 1)]),
                words.vocabulary.take(pa.array(pairs % max(len(words.vocabulary), 1))),
                pa.nulls(len(pairs), batch.column("doc_id").type),
                pa.array(times),
                *([pa.nulls(len(pairs), pa.int64()), none, none]),
            ]
            yield pa.RecordBatch.from_arrays(columns, fields)

    schema = f"key long, word string, doc_id {id_type}, n_tokens long, n_known long, base double, latent double"
    rare = model.counts.filter(F.col("count") < max(1.0, _floor(model))).select("word", "count")
    rows = source.mapInArrow(scored, schema).join(rare, "word", "left")
    is_text = F.col("base").isNotNull()
    cost = F.when(~is_text, F.col("n_tokens") * F.log10(F.coalesce("count", F.lit(0)) + F.lit(PSEUDO_COUNT)))

    def total(column: Column, name: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).alias(name)

    summed = rows.groupBy("key").agg(
        F.max("doc_id").alias("doc_id"),
        F.max(F.when(is_text, F.col("n_tokens"))).alias("n_tokens"),
        (total(F.col("n_known"), "_") + total(F.when(F.col("count") > 0, F.col("n_tokens")), "_")).alias("n_known"),
        total(F.col("base"), "base"),
        total(F.col("latent"), "latent"),
        total(cost, "rare"),
    )
    return summed.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("base") + F.col("rare")).alias("base_score"),
        (F.col("latent") + F.col("rare")).alias("score"),
    )


def _floor(model: LanguageModel) -> float:
    """Words with at least this count are among the frequent ones."""
    return float(model.frequent.counts.min()) if len(model.frequent.counts) else float("inf")


def _local_scores(model: LanguageModel, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a text's score owes to all but the counts of its rarer words."""
    frequent = model.frequent
    place = frequent.look_up(words.vocabulary)
    known = place >= 0
    share = np.zeros(len(place))
    share[known] = np.log10(frequent.counts[place[known]] + PSEUDO_COUNT)
    norm = np.log10(model.train_tokens + PSEUDO_COUNT * (model.distinct + 1))
    of_class = np.log10(model.class_tokens + PSEUDO_COUNT * (model.class_words + 1))
    in_class = ~known | (place >= frequent.symbols)
    latent = np.where(in_class, share - of_class[spelling_classes(words.vocabulary)], 0.0)
    texts, rows = words.texts, len(words.counts)
    counted = np.bincount(texts, known[words.codes], minlength=rows).astype(np.int64) + (frequent.end_count > 0)
    base = np.bincount(texts, share[words.codes], minlength=rows) + np.log10(frequent.end_count + PSEUDO_COUNT)
    chain = log_likelihoods(model.states, *frequent.encode(words)) / np.log(10)
    return counted, base - norm * (words.counts + 1), np.bincount(texts, latent[words.codes], minlength=rows) + chain
