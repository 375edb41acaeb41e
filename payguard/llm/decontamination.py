"""Benchmark items that leaked into a corpus, verbatim or lightly edited.

An item may differ from the text by a share of its length in edits. Split
into one piece more than that budget, it must leave one piece intact wherever
it leaked, so an automaton looks for exact pieces in one pass over each text.
Around every hit Myers' bit-parallel algorithm computes the true edit distance
of the whole item; where hits overlap, it reads the text around them once.

Items go to the tasks in blocks of bounded size, each a pass over the texts,
so a benchmark of any size is compared in full.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from payguard.llm.words import pieces

HIT_FIELDS = "distance int, start long, item_chars long"


def normalized(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def best_match(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """Least edit distance of the pattern to any part of the text, and the end of the first such part.

    Myers' algorithm: one bit a pattern character tells whether the distance
    rises or falls from the character before it. None above the budget.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = defaultdict(int)
    for i, character in enumerate(pattern):
        where[character] |= 1 << i
    rises, falls, distance = full, 0, size
    best = None
    for end, character in enumerate(text, 1):
        equal = where.get(character, 0)
        kept = equal | falls
        equal |= (((equal & rises) + rises) ^ rises) | falls
        up = falls | (full & ~(equal | rises))
        down = rises & equal
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (full & ~(kept | up)), up & kept
        if distance <= budget and (best is None or distance < best[0]):
            best = distance, end
            if not distance:
                break
    return best


class Leaks:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple], error_share: float):
        self.items = [(item, text, int(error_share * len(text))) for item, text in items]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            bounds = [i * len(text) // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(bounds, bounds[1:]):
                places[text[start:end]].append((number, start))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """Least distance of each leaked item, by its number, and where it starts, give or take its edits."""
        text, found = normalized(text), {}
        begins: dict[int, set[int]] = defaultdict(set)  # where each item would start, by its pieces
        for last, (size, places) in self.pieces.iter(text):
            for number, offset in places:
                begins[number].add(last + 1 - size - offset)
        for number, starts in begins.items():
            _, item, budget = self.items[number]
            for start, end in _windows(starts, budget, len(item) + budget):
                match = best_match(item, text[start:end], budget)
                if match and (number not in found or match[0] < found[number][0]):
                    found[number] = match[0], max(start + match[1] - len(item), 0)
                if match and not match[0]:
                    break
        return found


def _windows(places: set[int], before: int, after: int) -> list[tuple[int, int]]:
    """The ranges around some places in a text, in order, with overlapping ones joined."""
    joined: list[tuple[int, int]] = []
    for place in sorted(places):
        start, end = max(place - before, 0), place + after
        if joined and start < joined[-1][1]:
            start = joined.pop()[0]
        joined.append((start, end))
    return joined


def item_blocks(
    benchmark: DataFrame, shortest: int, block_chars: int, item_column: str = "item_id", item_text: str = "text"
) -> Iterator[list[tuple]]:
    """The items long enough to prove a leak, normalized, in blocks of about so many characters."""
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text).alias("item"))
    chars = items.agg(F.coalesce(F.sum(F.length("item")), F.lit(0))).first()[0]
    blocks = 1 + chars // block_chars
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == block).collect()
        yield [(r.item_id, short) for r in own if len(short := normalized(r.item)) >= shortest]


def leaked_items(
    documents: DataFrame,
    benchmark: DataFrame,
    error_share: float = 0.08,
    shortest: int = 30,
    block_chars: int = 8 << 20,
    id_column: str = "doc_id",
    text: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``doc_id, item_id, distance, start, item_chars``: one row for each text and each item found in it.

    Texts and items are compared in lower case with single spaces, and
    ``start`` counts characters of that form. Items under ``shortest``
    characters, null ones among them, could be anyone's words and prove no
    leak; null texts hold none. A repeated item id returns a row for each of
    its rows, as does a repeated text.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    types = [source.schema["doc_id"].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()]

    item_type = to_arrow_type(benchmark.schema[item_column].dataType)

    def against(own: list[tuple]) -> DataFrame:
        shared = source.sparkSession.sparkContext.broadcast((own, pa.array([i for i, _ in own], item_type)))

        def found(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, ids = shared.value
            leaks = Leaks(known, error_share) if known else None
            for batch in pieces(rows) if leaks else ():
                hits = [
                    (row, number, distance, start, len(known[number][1]))
                    for row, value in enumerate(batch.column("text"))
                    for number, (distance, start) in leaks.find(value.as_py()).items()
                ]
                if hits:
                    row, number, distance, start, size = map(list, zip(*hits))
                    columns = [batch.column("doc_id").take(pa.array(row)), ids.take(pa.array(number))]
                    columns += [pa.array(distance, pa.int32()), pa.array(start), pa.array(size)]
                    yield pa.RecordBatch.from_arrays(columns, names)

        names = ["doc_id", "item_id", "distance", "start", "item_chars"]
        return source.mapInArrow(found, f"doc_id {types[0]}, item_id {types[1]}, {HIT_FIELDS}")

    blocks = item_blocks(benchmark, shortest, block_chars, item_column, item_text)
    return reduce(DataFrame.unionByName, map(against, blocks))


def without_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_share: float = 0.08,
    shortest: int = 30,
    block_chars: int = 8 << 20,
    text: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The rows, in all their columns, whose text holds no item of the benchmark."""

    def clean(rows: DataFrame, own: list[tuple]) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast(own)

        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            leaks = Leaks(shared.value, error_share)
            for batch in pieces(batches, text):
                yield batch.filter(pa.array([not leaks.find(t.as_py()) for t in batch.column(text)], pa.bool_()))

        return rows.mapInArrow(kept, rows.schema) if own else rows

    return reduce(clean, item_blocks(benchmark, shortest, block_chars, item_column, item_text), documents)
