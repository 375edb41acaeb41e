"""The operators over a folder of corpus tables, with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm import (
    article,
    conversations,
    decontamination,
    language,
    likelihood,
    packing,
    periodic,
    quality,
    repeats,
    simhash,
    tokens,
    toxicity,
    vectors,
)
from payguard.sources.tables import checkpointed, scratch_root

#: Documents with more tokens than this do not fit one training sequence.
SEQUENCE_TOKENS = 4096

#: Passages of more than fifty words that stand in several places count as repeated, however short their words are.
PASSAGE_WORDS = 51


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(folds: int) -> Column:
    """A fixed part of the documents by their id, so that some can be held out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, from its content and its metadata."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.train(documents, labels.filter(fold(5) != 0))
    return quality.score(documents, model).withColumn("held_out", fold(5) == 0)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document under a language model learnt from the corpus itself."""
    documents = table(spark, folder, "documents")
    model = likelihood.train(documents.filter(fold(5) != 1))
    scores = likelihood.score(documents, model)
    return scores.select(
        "doc_id",
        (fold(5) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with their near-duplicates of the same label, grouped."""
    return vectors.near_duplicate_vectors(table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a digest of what is left without it."""
    documents = table(spark, folder, "documents")
    left = repeats.remove_repeats(documents)
    left = left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    in_words = repeats.repeated_word_counts(documents, PASSAGE_WORDS)
    return left.join(in_words, "doc_id", "left").fillna(0, "n_repeated_words")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return article.extract_articles(table(spark, folder, "pages"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    documents = table(spark, folder, "documents")
    models = language.train(documents.filter(fold(4) != 2))
    return language.predict(documents, models).withColumn("held_out", fold(4) == 2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document stands in the training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), word_tokenizer())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their SimHash fingerprints, grouped by near-duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select(F.col("id").alias("doc_id"), digits, "component_id")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in a document, verbatim or lightly edited."""
    return decontamination.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.SubwordClassifier:
    return toxicity.train(table(spark, folder, "documents"), table(spark, folder, "labels").filter(fold(5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    scores = toxicity.score(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.withColumn("held_out", fold(5) == 0)


def word_runs(documents: DataFrame) -> DataFrame:
    """How each document repeats itself: its number of runs, the longest one, and digests of all runs and of what is left."""
    found = periodic.periodic_runs(documents)
    longest = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), _longer)
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _longer(best: Column, run: Column) -> Column:
    """Of runs in ascending order the first one of the greatest length."""
    return F.when(best.isNull() | (run["length"] > best["length"]), run).otherwise(best)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it exceeds a training sequence."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = tokens.count_tokens(table(spark, folder, "documents"), model, scratch_root(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def conversation_repairs(turns: DataFrame, conversation_ids: DataFrame) -> DataFrame:
    """What is wrong with the structure of each conversation, its cheapest repair and a digest of the result.

    ``conversation_ids`` lists the conversations to report on; those without messages have nothing to repair.
    """
    plans = checkpointed(conversations.plan_repairs(turns))
    digests = conversations.digests(conversations.repaired_messages(turns, plans))
    found = plans.join(digests, "id", "left").withColumnRenamed("id", "conv_id")
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    nothing = F.sha2(F.lit(""), 256)
    return conversation_ids.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in figures],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", nothing).alias("repaired_sha256"),
    )
