"""Removal of long passages that stand more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else. Such strings are found with a sparse suffix array:

* Each string of that length picks an anchor inside itself, the ``seed``
  bytes with the smallest hash. Equal strings pick equal anchors, so only
  suffixes that start around equal anchors need comparing.
* Neighbouring strings with one anchor form a block. Blocks that are equal as
  a whole are settled by their hash, in each batch first and then over all.
* Blocks that share an anchor but differ are cut from the texts. Sampled
  splitters range-partition them by the leading bytes of their anchors; each
  partition sorts the suffixes of its blocks by multikey quicksort, eight
  bytes a step, and marks equal neighbours. An anchor with more blocks than
  one bucket may hold is split over several, whose suffixes are then compared
  across the buckets' boundaries by their hashes.

Passages can be told by their number of words too, as the same number of words
may take few bytes or many. For that, each text is compared as the hashes of
its words, eight bytes a word.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.llm.words import pieces, split_words, string_bytes, strings
from payguard.sources.tables import stored

_RNG = np.random.default_rng(2024)
BYTE_CODES = _RNG.integers(1, 1 << 63, 256, np.uint64)
STEP = 0x9E3779B97F4A7C15
UNSTEP = pow(STEP, -1, 1 << 64)
WORD_BYTES = 8


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Blocks:
    """Blocks of the strings of ``length`` symbols in some data: anchor hash, content hash, first start, count."""

    def __init__(self, codes: np.ndarray, ends: np.ndarray, length: int, seed: int):
        """``codes`` are random numbers for the symbols; ``ends`` gives for each symbol where its text ends."""
        size, window = len(codes), length - seed + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes * _powers(STEP, size), out=sums[1:])
        back = _powers(UNSTEP, size)
        seeds = _mixed((sums[seed:] - sums[:-seed]) * back[: size - seed + 1])
        low = np.uint64((1 << max(size.bit_length(), 1)) - 1)
        least = (seeds & ~low) | (low - np.arange(len(seeds), dtype=np.uint64))
        reach = 1
        while reach * 2 <= window:
            least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
        if reach < window:
            least = np.minimum(least[: len(least) - (window - reach)], least[window - reach :])
        inside = np.arange(len(least)) + length <= ends[: len(least)]
        text_end = ends[: len(least)]
        change = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (text_end[1:] != text_end[:-1])
        first = np.flatnonzero(np.r_[True, change])
        count = np.diff(np.r_[first, len(least)])
        first, count = first[inside[first]], count[inside[first]]
        anchor = (low - (least[first] & low)).astype(np.int64)
        content = _mixed((sums[first + count - 1 + length] - sums[first]) * back[first])
        self.anchor = seeds[anchor].view(np.int64)
        self.content = _mixed(content + (anchor - first).astype(np.uint64)).view(np.int64)
        self.start, self.count, self.offset = first, count, anchor - first


def _text_blocks(texts: pa.Array, length: int, seed: int, unit: int = 1, step: int = 1 << 20) -> pd.DataFrame:
    """Blocks of all texts, with the row of their text and starts counted within it, all in bytes.

    With a ``unit`` of eight bytes, which are then a word's hash, strings start at whole words only.
    """
    data, bounds = string_bytes(strings(texts))
    if unit > 1:
        data, bounds, length, seed = np.frombuffer(data.tobytes(), np.uint64), bounds // unit, length // unit, seed // unit
    found = []
    start = 0
    while start < len(data):
        stop = min(start + step, len(data))  # strings that start before this may end after it
        part = data[start : min(stop + length - 1, len(data))]
        rows = np.searchsorted(bounds, np.arange(start, start + len(part)), "right") - 1
        if len(part) >= length:
            b = Blocks(BYTE_CODES[part] if unit == 1 else part, bounds[rows + 1] - start, length, seed)
            row = rows[b.start]
            first = (b.start + start - bounds[row]) * unit
            columns = {"row": row, "anchor": b.anchor, "content": b.content, "start": first}
            found.append(pd.DataFrame(columns | {"count": (b.count - 1) * unit + 1, "offset": b.offset * unit}))
        start = stop
    names = ["row", "anchor", "content", "start", "count", "offset"]
    return pd.concat(found) if found else pd.DataFrame({n: np.zeros(0, np.int64) for n in names})


def _blocks(texts: DataFrame, length: int, seed: int, unit: int) -> DataFrame:
    """Blocks of all texts, after each batch has settled the equal ones within it.

    Rows meet on ``key``. That is the anchor for at most one block a batch;
    further blocks of the anchor are known to be ``shared`` and meet only
    their equals, and further copies of a block are known to be ``repeated``
    and meet nobody. So no key gathers more rows than there are batches.
    """
    id_type = texts.schema["id"].dataType.simpleString()

    def found(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows):
            blocks = _text_blocks(batch.column("text"), length, seed, unit)
            if blocks.empty:
                continue
            blocks = blocks.iloc[np.lexsort((blocks["content"], blocks["anchor"]))]
            anchor, content = blocks["anchor"].to_numpy(), blocks["content"].to_numpy()
            new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
            new_content = new_anchor | np.r_[True, content[1:] != content[:-1]]
            same, group = np.cumsum(new_content) - 1, np.cumsum(new_anchor) - 1
            repeated = np.bincount(same)[same] > 1
            shared = np.bincount(group, new_content)[group] > 1
            unique = blocks["row"].to_numpy() * 0x5851F42D + blocks["start"].to_numpy() + (np.arange(len(same)) << 32)
            key = np.where(new_anchor, anchor, np.where(new_content, content, unique))
            columns = [batch.column("id").take(pa.array(blocks["row"].to_numpy())), key, anchor, content]
            columns += [blocks[n].to_numpy() for n in ("start", "count", "offset")] + [repeated, ~new_content, shared]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    names = ["id", "key", "anchor", "content", "start", "count", "offset", "repeated", "settled", "shared"]
    types = [id_type, *["long"] * 6, *["boolean"] * 3]
    return texts.mapInArrow(found, ", ".join(f"{n} {t}" for n, t in zip(names, types)))


def repeated_spans(texts: DataFrame, length: int = 400, seed: int = 240, bucket: int = 4096, unit: int = 1) -> DataFrame:
    """``id, start, end``: byte ranges that cover all repeated strings of ``id, text``; they may overlap."""
    met = _blocks(texts, length, seed, unit).repartition("key")
    equals = Window.partitionBy("key", "content")
    whole = F.col("repeated") | (F.count(F.lit(1)).over(equals) > 1)
    met = met.withColumn("whole", whole).withColumn("copy", F.row_number().over(equals.orderBy("start")))
    others = Window.partitionBy("key")
    differ = F.max("shared").over(others) | (F.min("content").over(others) != F.max("content").over(others))
    met = met.withColumn("differ", differ & ~F.col("settled") & (F.col("copy") == 1)).filter("whole OR differ")
    marked = stored(met.select("id", "anchor", "start", "count", "offset", "whole", "differ"))
    spans = marked.filter("whole").select("id", "start", (F.col("start") + F.col("count") - 1 + length).alias("end"))
    cut = _cut(texts, marked.filter("differ"), length, bucket)
    return spans.unionByName(_repeats_by_sorting(cut, length))


def repeated_word_spans(texts: DataFrame, words: int) -> DataFrame:
    """``id, start, end``: ranges of words that cover all repeated runs of so many words; they may overlap."""
    id_type = texts.schema["id"].dataType.simpleString()

    def hashed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows, limit=8 << 20):
            found = split_words(batch.column("text"), lower=False)
            vocabulary = found.vocabulary.cast(pa.binary()).to_pylist()
            digests = [hashlib.blake2b(w, digest_size=WORD_BYTES).digest() for w in vocabulary]
            data = np.frombuffer(b"".join(digests), np.uint64)[found.codes].tobytes()
            bounds = pa.array(found.offsets * WORD_BYTES).buffers()[1]
            coded = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, bounds, pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), coded.cast(pa.binary())], ["id", "text"])

    coded = texts.mapInArrow(hashed, f"id {id_type}, text binary")
    length = words * WORD_BYTES
    spans = repeated_spans(coded, length, max(words * 3 // 5, 1) * WORD_BYTES, unit=WORD_BYTES)
    first = F.ceil(F.col("start") / WORD_BYTES)  # only strings that start with a word count
    last = F.floor((F.col("end") - length) / WORD_BYTES)
    return spans.select("id", first.alias("start"), (last + words).alias("end")).filter(F.col("end") - F.col("start") >= words)


def repeated_word_counts(documents: DataFrame, words: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_repeated_words`` for documents with runs of ``words`` words that stand elsewhere too.

    Words count once, however many such runs cover them. Documents without an
    id are compared but not reported.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    spans = repeated_word_spans(texts, words).filter(F.col("id").isNotNull())
    spans = spans.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    nothing = F.struct(F.lit(0).cast("long").alias("count"), F.lit(0).cast("long").alias("reach"))

    def add(known: Column, span: Column) -> Column:
        reach = F.greatest(known["reach"], span["end"])
        return F.struct((known["count"] + reach - F.greatest(known["reach"], span["start"])).alias("count"), reach.alias("reach"))

    return spans.select(F.col("id").alias("doc_id"), F.reduce("spans", nothing, add)["count"].alias("n_repeated_words"))


def _cut(texts: DataFrame, blocks: DataFrame, length: int, bucket: int) -> DataFrame:
    """The bytes of each block, with the bucket it goes to among those of its anchor."""
    sizes = blocks.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / bucket).alias("buckets"))
    dealt = blocks.join(sizes, "anchor").withColumn("bucket", F.pmod(F.xxhash64("id", "start"), F.col("buckets")))
    fields = ["anchor", "buckets", "bucket", "start", "count", "offset"]
    wanted = dealt.groupBy("id").agg(F.collect_list(F.struct(*fields)).alias("blocks"))
    id_type = texts.schema["id"].dataType.simpleString()

    def slices(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows):
            data, bounds = string_bytes(strings(batch.column("text")))
            lists = batch.column("blocks")
            row = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(lists).to_numpy())
            columns = dict(zip(fields, lists.flatten().flatten()))
            first = bounds[row] + columns["start"].to_numpy()
            last = np.minimum(first + columns["count"].to_numpy() - 1 + length, bounds[row + 1])
            parts = [data[a:b].tobytes() for a, b in zip(first, last)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), *columns.values(), pa.array(parts, pa.binary())],
                ["id", *fields, "bytes"],
            )

    schema = f"id {id_type}, " + ", ".join(f"{f} long" for f in fields) + ", bytes binary"
    return texts.join(wanted, "id").mapInArrow(slices, schema)


def _repeats_by_sorting(blocks: DataFrame, length: int) -> DataFrame:
    """``id, start, end`` of strings that repeat among the suffixes of the blocks."""
    parts = blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = stored(blocks).repartitionByRange(int(parts), "anchor", "bucket").sortWithinPartitions("anchor", "bucket")
    id_type = blocks.schema["id"].dataType.simpleString()

    def marked(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_buckets(rows):
            data, bounds = string_bytes(batch.column("bytes"))
            anchor, bucket, start, count, offset = (
                batch.column(n).to_numpy() for n in ("anchor", "bucket", "start", "count", "offset")
            )
            new = np.r_[True, (anchor[1:] != anchor[:-1]) | (bucket[1:] != bucket[:-1])]
            owner = np.repeat(np.arange(len(count)), count)
            shift = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            group = (np.cumsum(new)[owner] << 20) + offset[owner] - shift
            place = bounds[owner] + shift
            order, run = sort_suffixes(data, place, group, length)
            times = np.bincount(run)[run] if len(run) else run
            split = batch.column("buckets").to_numpy()[owner[order]] > 1
            first = np.r_[True, run[1:] != run[:-1]][: len(run)]
            told = (times > 1) | (split & first)
            order, across = order[told], (split & first)[told]
            digests = [
                int.from_bytes(hashlib.blake2b(data[p : p + length], digest_size=8).digest(), "little", signed=True) if a else None
                for p, a in zip(place[order], across)
            ]
            begin = start[owner[order]] + shift[order]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(owner[order])),
                    pa.array(begin),
                    pa.array(begin + length),
                    pa.array(times[told] > 1),
                    pa.array(digests, pa.int64()),
                ],
                ["id", "start", "end", "repeated", "digest"],
            )

    schema = f"id {id_type}, start long, end long, repeated boolean, digest long"
    found = stored(ranged.mapInArrow(marked, schema))
    across = found.filter(F.col("digest").isNotNull())
    twice = F.count(F.lit(1)).over(Window.partitionBy("digest")) > 1
    across = across.withColumn("twice", twice).filter("twice")
    return found.filter("repeated").select("id", "start", "end").unionByName(across.select("id", "start", "end"))


def _whole_buckets(rows: Iterator[pa.RecordBatch], limit: int = 2000) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into some thousand blocks each, without cutting a bucket."""
    held: list[pa.RecordBatch] = []
    for batch in rows:
        if not batch.num_rows:
            continue
        anchor, bucket = batch.column("anchor").to_numpy(), batch.column("bucket").to_numpy()
        before = (held[-1]["anchor"][-1].as_py(), held[-1]["bucket"][-1].as_py()) if held else (None, None)
        new = np.r_[(anchor[0], bucket[0]) != before, (anchor[1:] != anchor[:-1]) | (bucket[1:] != bucket[:-1])]
        begun = 0
        for cut in np.flatnonzero(new):
            if sum(b.num_rows for b in held) + cut - begun >= limit:
                yield pa.Table.from_batches([*held, batch.slice(begun, cut - begun)]).combine_chunks().to_batches()[0]
                held, begun = [], cut
        held.append(batch.slice(begun))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def sort_suffixes(data: np.ndarray, place: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of the strings of ``length`` bytes at ``place``, each within its group.

    Returns the order and for each place in it the number of its run of equal
    strings. Each step splits runs by their next eight bytes; what stands
    alone is done, and runs that agree in those bytes need no sorting.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)]
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    order = np.argsort(group, kind="stable")
    run = np.cumsum(np.r_[False, group[order][1:] != group[order][:-1]])[: len(order)]
    open_ = np.arange(len(order))
    for depth in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        open_ = open_[np.bincount(run[open_], minlength=1)[run[open_]] > 1]
        if not len(open_):
            break
        word = np.ascontiguousarray(eight[place[order[open_]] + depth]).view(">u8").ravel().astype(np.uint64)
        own = run[open_]
        mixed = np.zeros(own[-1] + 1, bool)
        mixed[own[1:][(own[1:] == own[:-1]) & (word[1:] != word[:-1])]] = True
        if mixed.any():
            some = mixed[own]
            sub, keys = open_[some], word[some]
            by = np.lexsort((keys, own[some]))
            order[sub], keys = order[sub[by]], keys[by]
            starts = np.r_[True, run[1:] != run[:-1]]
            starts[sub[1:][keys[1:] != keys[:-1]]] = True
            run = np.cumsum(starts) - 1
    return order, run


def _joined_spans(documents: DataFrame, length: int, seed: int, id_column: str, text: str, words: int = 0) -> DataFrame:
    """``row, text, spans``: every document as a struct, with the repeated ranges of its text, in bytes or words."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    spans = repeated_spans(texts, length, seed).withColumn("in_words", F.lit(False))
    if words:
        spans = spans.unionByName(repeated_word_spans(texts, words).withColumn("in_words", F.lit(True)))
    spans = spans.filter(F.col("id").isNotNull())
    spans = spans.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end", "in_words"))).alias("spans"))
    rows = documents.select(F.struct(*[c for c in documents.columns if c != text]).alias("row"), F.col(text).alias("text"))
    return rows.join(spans, F.col(f"row.`{id_column}`") == F.col("id"), "left").select("row", "text", "spans")


def _word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end, as ``split_words`` tells them."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    change = np.diff(inside.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def _without_spans(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, bytes]]:
    """For each text its bytes, the removed ones, their runs, and what is left."""
    data, bounds = string_bytes(strings(batch.column("text")))
    for row, listed in enumerate(batch.column("spans")):
        own = data[bounds[row] : bounds[row + 1]]
        covered = np.zeros(len(own), bool)
        if listed.is_valid:
            start, end, in_words = (x.to_numpy(zero_copy_only=False) for x in listed.values.flatten())
            if in_words.any():
                begins, stops = _word_bounds(own)
                start, end = start.copy(), end.copy()
                start[in_words], end[in_words] = begins[start[in_words]], stops[end[in_words] - 1]
            for a, b in zip(start, end):
                covered[a:b] = True
        runs = int((np.diff(covered, prepend=False) & covered).sum())
        yield len(own), int(covered.sum()), runs, own[~covered].tobytes()


def remove_repeats(
    documents: DataFrame, length: int = 400, seed: int = 240, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: what is left of each text as UTF-8 bytes.

    All copies of a passage go, the first one too. Null texts are empty. Ids
    should tell rows apart: rows that share one lose the passages of both, and
    rows without one are compared but stay whole.
    """
    joined = _joined_spans(documents.select(id_column, text), length, seed, id_column, text)
    id_type = documents.schema[id_column].dataType.simpleString()

    def removed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows):
            *counts, kept = zip(*_without_spans(batch))
            columns = [batch.column("id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.select(F.col(f"row.`{id_column}`").alias("id"), "text", "spans").mapInArrow(removed, schema)


def without_repeats(
    documents: DataFrame,
    length: int = 400,
    seed: int = 240,
    id_column: str = "doc_id",
    text: str = "text",
    words: int = 0,
) -> DataFrame:
    """The rows, in all their columns, with repeated passages cut from their texts.

    Passages of ``length`` bytes go and, if ``words`` is given, also those of so many words.
    A character cut in half goes as a whole. Rows left without any text are
    dropped; rows that had none before stay.
    """
    joined = _joined_spans(documents, length, seed, id_column, text, words)

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows):
            before = batch.column("text")
            parts = [(gone, kept.decode("utf-8", "ignore")) for _, gone, _, kept in _without_spans(batch)]
            texts = pa.array([kept if gone else None for gone, kept in parts], pa.string())
            result = pa.RecordBatch.from_arrays([batch.column("row"), pa.compute.coalesce(texts, before)], ["row", "text"])
            yield result.filter(pa.array([not gone or bool(kept.strip()) for gone, kept in parts], pa.bool_()))

    fields = joined.select("row", "text").schema
    row = joined.select("row", "text", "spans").mapInArrow(cut, fields)
    return row.select(*[(F.col("text") if c == text else F.col(f"row.`{c}`")).alias(c) for c in documents.columns])
