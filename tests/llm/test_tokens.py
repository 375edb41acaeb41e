"""Token counts equal those of the tokenizer, and stored ones are not worked out again."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from payguard.llm import tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizer():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_counts_of_random_texts(tokenizer):
    rng = np.random.default_rng(7)
    alphabet = [*" " * 8, *"aeinrstlo.,'\n\t▁é中🙂0İ", "the", "ing", "<s>", "</s>", "\x00", " ", "  "]
    texts = ["".join(rng.choice(alphabet, rng.integers(0, 30))) for _ in range(5000)]
    texts += ["", " ", "  ", "a ", " a", "a  ", "x" * 20000, "word " * 5000]
    counts = tokens.PieceCounter(MODEL)(pa.array([t.replace("▁", " ") for t in texts]))
    assert counts.tolist() == [len(ids) for ids in tokenizer.encode(texts)]


def test_only_missing_texts_are_encoded(spark, scratch, tokenizer):
    cache = f"{scratch}/counts"
    texts = ["one two", "one two", "one▁two", None, "", "three", "é" * 50]
    rows = [(i if i != 5 else None, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, content string").repartition(3)

    def counted(frame):
        return sorted(tuple(r) for r in frame.select("doc_id", "n_bytes", "n_tokens").fillna(-1).collect())

    expected = [(-1 if i == 5 else i, len((t or "").encode()), len(tokenizer.encode(t or ""))) for i, t in enumerate(texts)]
    for _ in range(2):
        assert counted(tokens.count_tokens(table, MODEL, cache)) == sorted(expected)
        assert spark.read.parquet(cache).count() == 4  # one for each different text
    more = spark.createDataFrame([(9, "four", "x")], table.schema)
    assert tokens.count_tokens(table.unionByName(more), MODEL, cache).count() == 8
    assert spark.read.parquet(cache).count() == 5


def test_an_empty_table(spark, scratch):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.count_tokens(table, MODEL, f"{scratch}/none").collect() == []
    assert tokens.count_tokens(table, MODEL, f"{scratch}/none").collect() == []
