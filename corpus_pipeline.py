"""From raw documents to packed training sequences, in stages.

Every stage takes the session, the documents its predecessor kept and the
folder of corpus tables. All but the last return documents in the same
columns; the last returns one row for each packed piece.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm import decontamination, packing, repeats, simhash, toxicity
from payguard.llm.queries import table, toxicity_model, word_tokenizer
from payguard.sources.tables import scratch_root

#: Passages of more than fifty words that stand in several places are cut, however short their words are.
PASSAGE_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learnt from the labelled ones, does not call toxic."""
    return toxicity.without_toxic(docs, toxicity_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least id; of rows that repeat it, one stays."""
    groups = simhash.near_duplicate_groups(docs)
    others = groups.filter("id <> component_id").select(F.col("id").alias("doc_id"))
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that stand in several places."""
    return repeats.without_repeats(docs, words=PASSAGE_WORDS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, dealt to training sequences."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored in the shared scratch folder and read again."""
    root = scratch_root(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
