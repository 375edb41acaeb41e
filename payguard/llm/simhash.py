"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one for each bit that is set in over half the
hashes of a text's word shingles. Documents whose fingerprints differ in few
bits are linked, and linked documents form a group.

Close fingerprints are found by the pigeonhole principle: cut into ``blocks``
pieces, two fingerprints with at most ``max_distance`` different bits agree in
at least ``blocks - max_distance`` whole pieces. Every choice of that many
pieces is one key; fingerprints meet on equal keys and are then compared in
full. Equal fingerprints are merged before that, so copies cost one row, and
a meeting place of many close fingerprints returns the links of a spanning
forest, one a fingerprint at most, not all pairs.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.words import pieces, split_words
from payguard.operators.graph import connected_components
from payguard.sources.tables import checkpointed

HASH_SEED = 42


def fingerprints(documents: DataFrame, shingle: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, fingerprint`` (a signed 64-bit long) of every row.

    A text with fewer words than a shingle has one shingle of all its words;
    a text without words, or null, has the fingerprint zero.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    return source.mapInArrow(lambda rows: marked_batches(rows, shingle), f"id {id_type}, fingerprint long")


def marked_batches(rows: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """``id, fingerprint`` of batches of ``id, text``. Words take many times a text's memory, so few are split at once."""
    for batch in pieces(rows, limit=2 << 20):
        marks = _fingerprints(batch.column("text"), shingle)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks)], ["id", "fingerprint"])


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = split_words(texts)
    result = np.zeros(len(texts), np.int64)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes] + 1
    for text in np.flatnonzero(words.counts):
        own = slice(words.offsets[text], words.offsets[text + 1])
        joined = " ".join(words.vocabulary.take(pa.array(words.codes[own])).to_pylist()).encode()
        ends = np.cumsum(lengths[own])
        starts = np.r_[0, ends[:-1]]
        ends = ends[min(shingle, len(ends)) - 1 :] - 1
        view = memoryview(joined)
        hashes = np.array(
            [xxhash.xxh64_intdigest(view[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())], ">u8"
        )
        result[text] = _majority(hashes)
    return result


def _majority(hashes: np.ndarray, step: int = 1 << 16) -> int:
    """The bits set in over half of the big-endian hashes, as a signed long."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), step):
        part = hashes[start : start + step].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def block_masks(blocks: int, max_distance: int) -> list[int]:
    """Signed 64-bit masks of every choice of ``blocks - max_distance`` pieces."""
    bounds = [round(i * 64 / blocks) for i in range(blocks + 1)]
    piece = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    chosen = [sum(c) for c in combinations(piece, blocks - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def near_duplicate_groups(
    documents: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    blocks: int = 6,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``id, fingerprint, component_id``: one row a document, with the least id of its group.

    Rows that repeat an id return once for each row. Null ids keep their
    fingerprint but join no group. With six blocks a key has 32 bits, so
    unrelated fingerprints seldom meet up to billions of different ones.
    """
    marked = checkpointed(fingerprints(documents, shingle, id_column, text))
    distinct = checkpointed(marked.filter(F.col("id").isNotNull()).groupBy("fingerprint").agg(F.min("id").alias("id")))
    groups = connected_components(distinct.select("id"), close_pairs(distinct, max_distance, blocks))
    labels = distinct.join(groups, "id").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def close_pairs(distinct: DataFrame, max_distance: int, blocks: int) -> DataFrame:
    """``src, dst``: links that connect all rows of ``id, fingerprint`` within the distance of each other."""
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in block_masks(blocks, max_distance)])
    keyed = distinct.select("id", "fingerprint", F.posexplode(keys).alias("choice", "key"))
    met = keyed.repartition("choice", "key").sortWithinPartitions("choice", "key")
    id_type = distinct.schema["id"].dataType.simpleString()

    def links(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(rows):
            marks = batch.column("fingerprint").to_numpy()
            choice, key = batch.column("choice").to_numpy(), batch.column("key").to_numpy()
            bounds = np.flatnonzero(np.r_[True, (choice[1:] != choice[:-1]) | (key[1:] != key[:-1]), True])
            sizes = np.diff(bounds)
            pairs = bounds[:-1][sizes == 2]
            pairs = pairs[np.bitwise_count(marks[pairs] ^ marks[pairs + 1]) <= max_distance]
            left, right = [pairs], [pairs + 1]
            for start, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2]):
                a, b = spanning_links(marks[start : start + size], max_distance)
                left.append(a + start)
                right.append(b + start)
            ids = batch.column("id")
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.concatenate(side))) for side in (left, right)], ["src", "dst"]
            )

    return met.mapInArrow(links, f"src {id_type}, dst {id_type}").distinct()


def _whole_groups(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no (choice, key) group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in rows:
        if not batch.num_rows:
            continue
        choice, key = batch.column("choice").to_numpy(), batch.column("key").to_numpy()
        other = np.flatnonzero((choice != choice[-1]) | (key != key[-1]))
        cut = other[-1] + 1 if len(other) else 0
        if held and (cut or (held[-1]["choice"][-1], held[-1]["key"][-1]) != (batch["choice"][0], batch["key"][0])):
            yield _joined([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def spanning_links(marks: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of links that connect what chains of close fingerprints connect, one a fingerprint at most.

    Breadth first: whatever a search has reached is compared only with
    what no search has reached yet.
    """
    open_ = np.arange(len(marks))
    left, right = [], []
    while len(open_):
        queue, open_ = [open_[0]], open_[1:]
        while queue and len(open_):
            at = queue.pop()
            near = np.bitwise_count(marks[open_] ^ marks[at]) <= max_distance
            found, open_ = open_[near], open_[~near]
            left.append(np.full(len(found), at))
            right.append(found)
            queue.extend(found)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])
