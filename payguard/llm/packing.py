"""Packing of tokenized documents into fixed-length training sequences.

Harmonic packing: a piece of a document belongs to the class of the largest
count j of equal pieces that still fit a sequence, and a class fills each of
its sequences with j pieces. So every worker places its pieces by counting,
without looking at anyone else's. Documents are cut at whole fractions of the
capacity, which fill their sequences without a gap; only a document's last,
short piece can leave padding.
"""

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payguard.llm.words import pieces, ragged_take, split_words
from payguard.sources.tables import checkpointed

#: About how many bytes an encoded word takes besides its letters.
WORD_SIZE = 250
#: The tokenizer's own result takes far more memory than the ids, so few words are encoded together.
WORDS_AT_ONCE = 4096
#: Words that are not cut at punctuation: they may name a special token, or lower-case to a letter and a mark.
WHOLE_WORDS = "<\\||İ"
PIECE_FIELDS = "start long, length long, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """Ids of texts from a tokenizer file, encoding each different word once.

    For tokenizers that drop white space and never join letters with the
    punctuation after them, as BPE with word ends does. Encoded words are
    remembered until they take about ``remembered`` bytes.
    """

    def __init__(self, file: str, remembered: int = 32 << 20):
        self._tokenizer = Tokenizer.from_file(file)
        self._remembered = remembered
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._closes = np.zeros(self._tokenizer.get_vocab_size() if suffix else 0, bool)
        if suffix:
            self._closes[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        """Free the memory of all encoded words."""
        self._known: dict[str, int] = {}
        self._size = 0
        self._ids, self._bounds = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All remembered ids, their bounds, and the place of each part in them."""
        if self._size > self._remembered:
            self.forget()
        if new := [p for p in parts if p not in self._known]:
            self._size += sum(map(len, new)) + WORD_SIZE * len(new)
            letters = [p for p in new if p.isalpha()] if len(self._closes) else []
            others = [p for p in new if not p.isalpha()] if letters else new
            for words, encode in ((letters, self._encode_joined), (others, self._encode_each)):
                self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
                for start in range(0, len(words), WORDS_AT_ONCE):
                    ids, lengths = encode(words[start : start + WORDS_AT_ONCE])
                    self._ids.append(ids)
                    self._bounds.append(self._bounds[-1][-1] + np.cumsum(lengths))
            self._ids, self._bounds = [np.concatenate(self._ids)], [np.concatenate(self._bounds)]
        return self._ids[0], self._bounds[0], np.array([self._known[p] for p in parts], np.int64)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """The ids of some words, and how many each has."""
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), [len(own) for own in ids]

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray | list[int]]:
        """:meth:`_encode_each` for words of letters, as one text, which takes half the time.

        Each such word ends with the only one of its ids that closes a word. If
        there are more of these than words, some word was split after all.
        """
        joined = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, np.uint32)
        ends = np.flatnonzero(self._closes[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._encode_each(words)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        words = split_words(texts, lower=False)
        vocabulary = words.vocabulary
        plain = pc.invert(pc.match_substring_regex(vocabulary, WHOLE_WORDS))
        apart = pc.replace_substring_regex(pc.ascii_lower(vocabulary), r"(\pL)([!-&(-/:-@\[-`{-~])", r"\1 \2")
        parts = split_words(pc.if_else(plain, apart, vocabulary), lower=False)
        part_ids, part_bounds, place = self._encode(parts.vocabulary.to_pylist())
        ids, bounds = ragged_take(part_ids, part_bounds, place[parts.codes])
        bounds = bounds[parts.offsets]
        for start, end in zip(words.offsets[:-1], words.offsets[1:]):
            yield ragged_take(ids, bounds, words.codes[start:end])[0]


def counts_per_sequence(capacity: int, exact: int = 64) -> np.ndarray:
    """The classes: every count up to ``exact``, then counts that grow by half or a third."""
    larger = [c for k in range(capacity.bit_length()) for c in (exact << k, (exact * 3 // 2) << k) if c <= capacity]
    return np.unique([*range(1, min(exact, capacity) + 1), *larger])


def cuts(tokens: int, capacity: int) -> list[int]:
    """Lengths to cut a document into: whole fractions of the capacity, then one piece under an eighth of it."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest >= max(capacity // 8, 1):
        lengths.append(capacity // -(-capacity // rest))
        rest -= lengths[-1]
    return [*lengths, rest] if rest else lengths


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 2,
    keep_ids: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row a piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``start`` counts the document's ids before the piece, ``offset`` the ids
    before it in its sequence. With ``keep_ids`` the ids themselves follow as
    little-endian unsigned 32-bit numbers in ``ids``. Null and empty texts
    are documents of the end id alone; rows that repeat an id are packed each
    on its own; an empty table gives no piece.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    classes = counts_per_sequence(capacity)

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, worker, placed = _tokenizer(tokenizer_file), TaskContext.get().partitionId(), Counter()
        for batch in pieces(rows, limit=4 << 20):
            found, parts = [], []
            for row, ids in enumerate(encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                start = 0
                for length in cuts(len(ids), capacity):
                    part = ids[start : start + length]
                    fill = int(classes[np.searchsorted(classes, capacity // length, "right") - 1])
                    found.append((row, start, length, zlib.crc32(part), len(ids), fill, placed[fill]))
                    if keep_ids:
                        parts.append(part.tobytes())
                    placed[fill] += 1
                    start += length
            row, *columns = zip(*found)
            columns = [batch.column("doc_id").take(pa.array(row)), *(pa.array(c, pa.int64()) for c in columns)]
            columns.append(pa.array(np.full(len(row), worker, np.int64)))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "fill", "place", "worker"]
            if keep_ids:
                columns, names = [*columns, pa.array(parts, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)
        encode.forget()
        pa.default_memory_pool().release_unused()

    schema = f"doc_id {id_type}, {PIECE_FIELDS}, fill long, place long, worker long" + ", ids binary" * keep_ids
    placed = _in_sequences(checkpointed(source.mapInArrow(cut, schema)), capacity)
    before = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    return placed.select(*kept, offset, *["ids"] * keep_ids)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(file: str) -> WordTokenizer:
    """The tokenizer of this Python worker, read once for all its tasks."""
    if file not in _TOKENIZERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks run side by side already, and threads take memory
        _TOKENIZERS[file] = WordTokenizer(file)
    return _TOKENIZERS[file]


def _in_sequences(cut: DataFrame, capacity: int) -> DataFrame:
    """Number the pieces of each class over all workers and deal them to sequences.

    What is left of each class, under one sequence of pieces, is packed
    together; its size depends on the capacity alone.
    """
    of_worker = cut.groupBy("fill", "worker").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("fill").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    first = of_worker.select("fill", "worker", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("first"))
    totals = {r.fill: r.pieces for r in of_worker.groupBy("fill").agg(F.sum("pieces").alias("pieces")).collect()} or {1: 0}
    bases, sequences = {}, 0
    for fill in sorted(totals):
        bases[fill] = sequences
        sequences += totals[fill] // fill
    table = F.create_map(*[F.lit(int(x)) for f in totals for x in (f, bases[f])])
    full = F.create_map(*[F.lit(int(x)) for f in totals for x in (f, totals[f] // f * f)])
    ranked = cut.join(first, ["fill", "worker"]).withColumn("rank", F.col("first") + F.col("place"))
    ranked = ranked.withColumn("whole", F.coalesce(F.col("rank") < full[F.col("fill")].cast("long"), F.lit(False)))
    ranked = ranked.drop("worker", "first", "place")
    dealt = ranked.filter("whole").withColumn(
        "sequence_id", table[F.col("fill")].cast("long") + F.floor(F.col("rank") / F.col("fill"))
    )
    rest = ranked.filter(~F.col("whole")).withColumn("sequence_id", F.lit(0).cast("long"))
    rest = rest.groupBy("whole").applyInPandas(lambda rows: _first_fit(rows, capacity, sequences), rest.schema)
    return dealt.unionByName(rest)


def _first_fit(rows: pd.DataFrame, capacity: int, first_sequence: int) -> pd.DataFrame:
    rows = rows.sort_values(["length", "fill", "rank"], ascending=[False, True, True])
    room = np.full(len(rows), capacity)
    sequence = np.zeros(len(rows), np.int64)
    for i, length in enumerate(rows["length"]):
        sequence[i] = np.argmax(room >= length)
        room[sequence[i]] -= length
    return rows.assign(sequence_id=sequence + first_sequence, rank=np.arange(len(rows)))
