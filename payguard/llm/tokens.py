"""Token counts of texts, with a stored cache so that no text is encoded twice.

The cache is a Parquet table of counts by the digest of the tokenizer and the
digest of the normalised text. A run joins its texts with it, encodes each
different text that is missing once, and appends the new counts. So copies cost
one digest each, and a corpus that grows costs its new texts alone.
"""

import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.words import pieces, string_bytes
from payguard.sources.tables import append, read_table

#: How the tokenizer writes a blank; it cannot tell the two apart.
BLANK = "▁"
SPACE = 32


def tokenizer_digest(model_file: str) -> str:
    """Names a tokenizer by its file's content and its library's version, so that a change of either starts anew."""
    content = hashlib.sha256(Path(model_file).read_bytes())
    content.update(sentencepiece.__version__.encode())
    return content.hexdigest()


def normalised(text: Column) -> Column:
    """Texts that always have the same tokens become equal; null texts are empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANK, " ")


class PieceCounter:
    """Counts the tokens of many texts by encoding each different stretch between blanks once.

    No token of the vocabulary goes on past a blank that follows another
    character, so the stretches can be encoded apart. This also bounds the
    memory that a very long text takes.
    """

    def __init__(self, model_file: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        if any(re.search(f"[^{BLANK}]{BLANK}", name) for name in names):
            raise ValueError("the tokenizer has tokens that join words")
        self._lone_blank = len(self._model.encode("a ")) - len(self._model.encode("a"))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each normalised text."""
        data, bounds = string_bytes(texts)
        rows = np.flatnonzero(np.diff(bounds))
        cut = np.flatnonzero((data[1:] == SPACE) & (data[:-1] != SPACE)) + 1
        cut = cut[bounds[np.searchsorted(bounds, cut)] != cut]  # a blank that begins a text follows nothing
        row_of_cut = np.searchsorted(bounds, cut, "right") - 1
        own = np.sort(np.r_[rows, row_of_cut])
        starts = np.sort(np.r_[bounds[rows], cut + 1])
        offsets = np.r_[starts - np.searchsorted(cut, starts), len(data) - len(cut)]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(data, cut))]
        stretches = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        words = stretches.dictionary.to_pylist()
        counts = np.array([len(ids) for ids in self._model.encode(words, num_threads=1)], np.int64)
        if "" in words:  # a blank that ends a text
            counts[words.index("")] = self._lone_blank
        return np.bincount(own, counts[stretches.indices.to_numpy()], minlength=len(texts)).astype(np.int64)


def cached_counts(documents: DataFrame, cache: str, tokenizer: str) -> DataFrame | None:
    """``content, n_tokens`` that the cache holds for a tokenizer; a count stored twice comes once."""
    stored = read_table(documents.sparkSession, cache)
    if stored is None:
        return None
    return stored.filter(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    documents: DataFrame, model_file: str, cache: str, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row, without tokens that begin or end a text.

    ``cache`` is the folder of the stored counts, made by the first run. Null
    and empty texts have no token; rows that repeat an id or a text, and rows
    without an id, come back once each; an empty table gives no row. A run that
    stops before its counts are stored leaves the cache as it was.
    """
    tokenizer = tokenizer_digest(model_file)
    texts = documents.select(normalised(F.col(text)).alias("text"))
    texts = texts.select(F.unhex(F.sha2("text", 256)).alias("content"), "text")
    known = cached_counts(documents, cache, tokenizer)
    missing = texts if known is None else texts.join(known, "content", "left_anti")

    def encoded(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = PieceCounter(model_file)
        for batch in pieces(rows, limit=16 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(count(batch.column("text")))], names)

    names = ["content", "n_tokens"]
    fresh = missing.dropDuplicates(["content"]).mapInArrow(encoded, "content binary, n_tokens long")
    append(fresh.select(F.lit(tokenizer).alias("tokenizer"), *names), cache)

    content = F.unhex(F.sha2(normalised(F.col(text)), 256)).alias("content")
    length = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    rows = documents.select(F.col(id_column).alias("doc_id"), length, content)
    return rows.join(cached_counts(documents, cache, tokenizer), "content", "left").select("doc_id", "n_bytes", "n_tokens")
