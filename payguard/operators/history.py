"""Versions of silver over the runs that loaded it, and how published daily figures were revised by them.

A run loads the files delivered on one UTC day. Its rows replace those of
earlier runs with the same key, so a version of a payment holds from its run
until the next run that has the key. All runs are worked out in one pass over
the lines, grouped by run and key.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.operators import transactions as txn

VALID_FROM, VALID_TO = "valid_from", "valid_to"
EPOCH_DAY = datetime.date(1970, 1, 1)
DAY_MILLIS = 24 * 60 * 60 * 1000
#: Amounts are summed as decimals, so that what a later run takes away leaves no rounding error.
EXACT = "decimal(28,6)"


def with_delivery_day(batch: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``valid_from``, the UTC day on which a line's file was last written."""
    day = F.date_add(F.lit(EPOCH_DAY), F.floor(F.col("modification_time") / DAY_MILLIS).cast("int"))
    return batch.join(listing.select(F.col("file_path").alias("source_file"), day.alias(VALID_FROM)), "source_file")


def silver_history(validated: DataFrame) -> DataFrame:
    """Every version of every silver row, with the days from which and until which it held.

    ``validated`` has the run of each line in ``valid_from``. The current
    version has no ``valid_to``. Each run validates and dedupes its own lines.
    The versions of a payment lie together by the text of its key from then on,
    so following them shuffles nothing more.
    """
    versions = txn.surviving_lines_by_text(validated, apart=[VALID_FROM])
    runs_of_key = Window.partitionBy(txn.KEY_TEXT).orderBy(VALID_FROM)
    versions = versions.withColumn(VALID_TO, F.lead(VALID_FROM).over(runs_of_key))
    versions = versions.withColumn("transaction_id", F.sha2(txn.KEY_TEXT, 256)).drop(txn.KEY_TEXT)
    return txn.scored_transactions(versions)


def silver_as_of(history: DataFrame, day: datetime.date) -> DataFrame:
    """Silver as it stood after the run of a day; each key once."""
    held = (F.col(VALID_FROM) <= F.lit(day)) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.lit(day)))
    return history.filter(held).drop(VALID_FROM, VALID_TO)


def gold_revisions(history: DataFrame) -> DataFrame:
    """One row per run and date whose silver rows it changed, with the date's figures after that run.

    A version adds to its date in its first run and is taken away by the run
    that replaces it. Those changes are summed per run and date before they
    are added up over the runs, so the windows hold one row for each run.
    """
    fraud = F.coalesce(F.col("isFraud") == 1, F.lit(False))
    counted = fraud & F.col("amount").isNotNull() & ~F.isnan("amount")
    amount = F.when(counted, F.col("amount")).otherwise(F.lit(0.0)).cast(EXACT)
    runs = F.array(
        F.struct(F.col(VALID_FROM).alias("run_date"), F.lit(1).alias("sign")),
        F.struct(F.col(VALID_TO).alias("run_date"), F.lit(-1).alias("sign")),
    )
    changes = history.select(
        "ingestion_date",
        fraud.cast("int").alias("fraud"),
        (fraud & F.isnan("amount")).cast("int").alias("unknown"),
        amount.alias("amount"),
        F.inline(runs),
    ).filter(F.col("run_date").isNotNull())
    of_run = changes.groupBy("run_date", "ingestion_date").agg(
        F.sum("sign").alias("transactions_change"),
        F.sum(F.col("sign") * F.col("fraud")).alias("fraud"),
        F.sum(F.col("sign") * F.col("unknown")).alias("unknown"),
        F.sum(F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("amount"),
    )
    so_far = Window.partitionBy("ingestion_date").orderBy("run_date")
    fraud_amount = F.when(F.sum("unknown").over(so_far) > 0, F.lit(float("nan"))).otherwise(
        F.sum("amount").over(so_far).cast("double")
    )
    return of_run.select(
        "run_date",
        "ingestion_date",
        F.sum("transactions_change").over(so_far).alias("transactions"),
        F.sum("fraud").over(so_far).alias("frauds"),
        fraud_amount.alias("fraud_amount"),
        "transactions_change",
    )
