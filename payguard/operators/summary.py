"""Gold: fifteen daily fraud measures per file date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.schemas import GOLD_COLUMNS


def daily_summary(silver: DataFrame) -> DataFrame:
    """One gold row per ingestion_date present in silver.

    Sums and averages are combined on the map side; the two exact distinct
    counts are planned by Catalyst with an Expand, whose shuffle keys include
    the account, so a hot date or account does not pile onto one task.
    """
    fraud_amount = F.when(F.col("isFraud") == 1, F.col("amount")).otherwise(F.lit(0.0))
    measures = silver.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.countDistinct("sender_id").alias("unique_senders"),
        F.countDistinct("receiver_id").alias("unique_receivers"),
        F.sum("isFraud").cast("long").alias("total_frauds"),
        F.sum("isFlaggedFraud").cast("long").alias("total_flagged_frauds"),
        F.sum("amount").alias("total_transaction_value"),
        F.sum(fraud_amount).alias("fraud_amount"),
        F.avg(fraud_amount).alias("avg_fraud_amount"),
        F.sum("is_high_value").cast("long").alias("high_value_txns"),
        F.sum("is_full_depletion").cast("long").alias("full_depletion_events"),
        F.count(F.when(F.col("transaction_type") == "CASH_OUT", 1)).alias("cash_out_count"),
        F.count(F.when(F.col("transaction_type") == "TRANSFER", 1)).alias("transfer_count"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    )
    return with_gold_derived(measures)


def with_gold_derived(measures: DataFrame) -> DataFrame:
    """Add fraud_rate, fraud_ratio_percent and year_month, in gold column order."""
    rate = F.try_divide(F.col("total_frauds").cast("double"), F.col("total_transactions"))
    return (
        measures.withColumn("fraud_rate", rate)
        .withColumns(
            {
                "fraud_ratio_percent": F.col("fraud_rate") * 100,
                "year_month": F.date_format("ingestion_date", "yyyy_MM"),
            }
        )
        .select(*GOLD_COLUMNS)
    )


def month_of(date_col: str = "ingestion_date"):
    return F.date_format(date_col, "yyyy_MM")
