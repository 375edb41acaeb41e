"""Runs of repeated words: stretches of a text that go on with one period.

By the runs theorem every run holds a Lyndon word of its period's length that
no longer Lyndon word begins with, either in the order of the words or in the
reverse order. Both sets of longest Lyndon words come straight from the first
phase of Baier's suffix sorter, which groups suffixes by just these words.
Each is then extended to both sides by longest common extensions.

A run of twelve words or more repeats each of its stretches of six words, so
only the parts of a text that such repeats cover are looked at.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.words import pieces, split_words

MIX = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word at each place, by Baier's grouping.

    Suffixes start out grouped by their symbol. Groups are taken from the
    greatest down; the word shared by a group is then final. It goes on the
    word of the nearest place before it that is still open, which moves that
    place to a new group right above its old one.
    """
    ranks = {symbol: rank for rank, symbol in enumerate(sorted(set(symbols)))}
    group = [ranks[s] for s in symbols]
    members: list[list[int]] = [[] for _ in ranks]
    for place, own in enumerate(group):
        members[own].append(place)
    length = [1] * len(ranks)
    below, above = list(range(-1, len(ranks) - 1)), list(range(1, len(ranks) + 1))
    before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    found = [0] * len(symbols)
    now = len(ranks) - 1
    while now >= 0:
        size, longer = length[now], []
        for place in members[now]:
            if group[place] != now:
                continue  # it has moved to a greater group
            found[place] = size
            open_before, open_after = before[place], after[place]
            if open_after < len(symbols):
                before[open_after] = open_before
            if open_before >= 0:
                after[open_before] = open_after
                if longer and longer[-1][0] == open_before:
                    longer[-1][1] += 1
                else:
                    longer.append([open_before, 1])
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in longer:
            moved.setdefault((group[place], times), []).append(place)
        for old, times in sorted(moved, reverse=True):  # more copies of a greater word make a greater suffix
            new = len(members)
            members.append(moved[old, times])
            length.append(length[old] + times * size)
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
            for place in members[new]:
                group[place] = new
        now = below[now]
    return found


def repeating_parts(codes: np.ndarray, bounds: np.ndarray, size: int = 6) -> np.ndarray:
    """Start and end of the parts that stretches of ``size`` words cover which their part holds twice.

    ``bounds`` are those of the texts. What is left is looked at again until
    hardly anything goes, as two equal stretches may have ended up apart.
    """
    parts = np.stack([bounds[:-1], bounds[1:]], axis=1)
    spread = (codes.astype(np.uint64) + np.uint64(1)) * MIX
    hashes = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for i in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX + spread[i : i + len(hashes)]
    covered = np.inf
    while len(parts := parts[parts[:, 1] - parts[:, 0] >= 2 * size]):
        lengths = parts[:, 1] - parts[:, 0] - size + 1
        if lengths.sum() > 0.9 * covered:
            break
        covered = lengths.sum()
        part = np.repeat(np.arange(len(parts)), lengths)
        place = np.arange(len(part)) + np.repeat(parts[:, 0] - np.cumsum(lengths) + lengths, lengths)
        own = hashes[place] ^ (part.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(own)
        same = np.r_[False, own[order][1:] == own[order][:-1], False]
        twice = np.sort(order[same[1:] | same[:-1]])
        if not len(twice):
            return parts[:0]
        place, part = place[twice], part[twice]
        new = np.flatnonzero(np.r_[True, (place[1:] > place[:-1] + size) | (part[1:] != part[:-1])])
        last = np.r_[new[1:], len(place)] - 1
        parts = np.stack([place[new], place[last] + size], axis=1)
    return parts


class CommonExtensions:
    """How far two places of some symbols agree, by names for all stretches whose length is a power of two."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self._names = [symbols.astype(np.int64)]
        while 1 << len(self._names) <= longest:
            half, names = 1 << (len(self._names) - 1), self._names[-1]
            pairs = names[: len(names) - half] * len(symbols) + names[half:]
            self._names.append(np.unique(pairs, return_inverse=True)[1])

    def ahead(self, left: np.ndarray, right: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Symbols from ``left`` on that equal those from ``right`` on, before ``end``; ``left`` is less than ``right``."""
        reach = np.zeros_like(left)
        for level in range(len(self._names) - 1, -1, -1):
            names, size = self._names[level], 1 << level
            fits = np.flatnonzero(right + reach + size <= end)
            at = reach[fits]
            reach[fits] += size * (names[left[fits] + at] == names[right[fits] + at])
        return reach

    def back(self, left: np.ndarray, right: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Symbols before ``left`` that equal those before ``right``, from ``start`` on."""
        reach = np.zeros_like(left)
        for level in range(len(self._names) - 1, -1, -1):
            names, size = self._names[level], 1 << level
            fits = np.flatnonzero(left - reach - size >= start)
            at = reach[fits] + size
            reach[fits] += size * (names[left[fits] - at] == names[right[fits] - at])
        return reach


def runs(codes: np.ndarray, bounds: np.ndarray, shortest: int = 12) -> np.ndarray:
    """All runs of ``shortest`` words or more, which take in two periods or more: start, length and period.

    Starts count over all texts together, in ascending order, then come periods.
    """
    parts = repeating_parts(codes, bounds, max(shortest // 2, 1))
    lengths = parts[:, 1] - parts[:, 0]
    if not lengths.sum():
        return np.zeros((0, 3), np.int64)
    offsets = np.r_[0, np.cumsum(lengths)]
    symbols = codes[np.arange(offsets[-1]) + np.repeat(parts[:, 0] - offsets[:-1], lengths)]
    symbols = np.unique(symbols, return_inverse=True)[1]
    roots = []
    for order in (symbols, -symbols):
        for start, end in zip(offsets[:-1], offsets[1:]):
            roots.extend(lyndon_lengths(order[start:end].tolist()))
    period = np.array(roots)
    place = np.tile(np.arange(offsets[-1]), 2)
    part = np.tile(np.repeat(np.arange(len(parts)), lengths), 2)
    extensions = CommonExtensions(symbols, int(lengths.max()))
    start = place - extensions.back(place, place + period, offsets[part])
    end = place + period + extensions.ahead(place, place + period, offsets[part + 1])
    found = end - start >= np.maximum(2 * period, shortest)
    shift = parts[part, 0] - offsets[part]
    return np.unique(np.stack([start + shift, end - start, period], axis=1)[found][:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def periodic_runs(documents: DataFrame, shortest: int = 12, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed``: the runs of each text, and the text with one period left of each.

    ``runs`` lists ``start, length, period`` in words, by start and then by
    period. ``collapsed`` joins the words that are kept with single blanks; a
    word goes if any run has it after its first period. Null, empty and blank
    texts have no runs and collapse to an empty text. Rows that repeat an id or
    have none come back once each; an empty table gives no row.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    fields = ["start", "length", "period"]

    def collapsed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows, limit=8 << 20):
            words = split_words(batch.column("text"), lower=False)
            found = runs(words.codes, words.offsets, shortest)
            start, length, period = found.T
            owner = np.searchsorted(words.offsets, start, "right") - 1
            times = np.bincount(owner, minlength=batch.num_rows)
            columns = [pa.array(c) for c in (start - words.offsets[owner], length, period)]
            listed = pa.ListArray.from_arrays(_offsets(times), pa.StructArray.from_arrays(columns, fields))
            change = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change[:-1]) == 0
            left = np.bincount(words.texts[kept], minlength=batch.num_rows)
            texts = pa.ListArray.from_arrays(_offsets(left), words.vocabulary.take(pa.array(words.codes[kept])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed, pc.binary_join(texts, " ")], names)

    names = ["doc_id", "runs", "collapsed"]
    listed = "array<struct<start: long, length: long, period: long>>"
    return source.mapInArrow(collapsed, f"doc_id {id_type}, runs {listed}, collapsed string")


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
