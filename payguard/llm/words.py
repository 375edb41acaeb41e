"""Words of Arrow text columns as numpy arrays, shared by the text operators."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Words:
    """The words of some texts: ``vocabulary[codes[offsets[i]:offsets[i + 1]]]`` are those of text i."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """The text each word stands in."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their texts stay near ``limit`` bytes (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // limit
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def strings(texts: pa.Array) -> pa.Array:
    """Null texts become empty ones."""
    return pc.fill_null(texts, "")


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words between ASCII white space, with A-Z lower-cased if asked; null texts have none."""
    texts = strings(texts)
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    encoded = lists.flatten().dictionary_encode()
    codes, vocabulary = encoded.indices.to_numpy(), encoded.dictionary
    blank = pc.index(vocabulary, pa.scalar("", vocabulary.type)).as_py()
    if blank >= 0:  # leading and trailing white space leaves empty strings
        real = codes != blank
        offsets = np.r_[0, np.cumsum(real)][offsets]
        codes = codes[real] - (codes[real] > blank)
        vocabulary = pa.concat_arrays([vocabulary[:blank], vocabulary[blank + 1 :]])
    return Words(codes, offsets, vocabulary)


def string_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array without nulls, and the offsets of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def ragged_take(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the slices ``values[offsets[i]:offsets[i + 1]]`` for i in ``index``; also their new offsets."""
    starts = offsets[index]
    lengths = offsets[index + 1] - starts
    bounds = np.r_[0, np.cumsum(lengths)]
    return values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)], bounds
