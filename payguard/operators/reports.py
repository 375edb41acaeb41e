"""Reports and dashboard feeds over silver and gold."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.schemas import GOLD_COLUMNS, GOLD_MEASURES

HIGH_RISK_SCORE = 7
TOP_SENDERS = 20


def daily_kpis(gold: DataFrame) -> DataFrame:
    return gold.select(
        "ingestion_date",
        "total_transactions",
        "total_transaction_value",
        "fraud_amount",
        "fraud_ratio_percent",
        "avg_risk_score",
        "high_value_txns",
    ).orderBy("ingestion_date")


def fraud_trend(gold: DataFrame) -> DataFrame:
    """Daily fraud trend; the percentage rounded half away from zero to 2 places."""
    return gold.select(
        "ingestion_date",
        "total_transactions",
        "total_frauds",
        F.round("fraud_ratio_percent", 2).alias("fraud_percentage"),
        "fraud_amount",
    ).orderBy("ingestion_date")


def high_risk(silver: DataFrame, min_score: int = HIGH_RISK_SCORE) -> DataFrame:
    """Every silver transaction scored at least ``min_score``, highest first."""
    return (
        silver.filter(F.col("risk_score") >= min_score)
        .select("transaction_id", "sender_id", "receiver_id", "amount", "transaction_type", "risk_score")
        .orderBy(F.col("risk_score").desc(), F.col("amount").desc_nulls_last(), F.col("transaction_id"))
    )


def top_senders(silver: DataFrame, limit: int = TOP_SENDERS) -> DataFrame:
    """Senders with the greatest rounded total sent; ties by sender_id.

    The per-sender sums are combined on the map side and the top rows are
    taken with a distributed take-ordered, so no task sees all senders.
    """
    per_sender = silver.groupBy("sender_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.round(F.sum("amount"), 2).alias("total_amount_sent"),
    )
    return per_sender.orderBy(F.col("total_amount_sent").desc_nulls_last(), F.col("sender_id")).limit(limit)


def type_analysis(silver: DataFrame) -> DataFrame:
    per_type = silver.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.round(F.sum("amount"), 2).alias("total_amount"),
        F.round(F.avg("amount"), 2).alias("avg_amount"),
    )
    return per_type.orderBy(F.col("total_amount").desc_nulls_last(), F.col("transaction_type").asc_nulls_last())


def dashboard_feed(gold: DataFrame) -> DataFrame:
    """Gold as the dashboard reads it: no year_month, stamp last, newest first."""
    columns = [c for c in GOLD_COLUMNS if c != "year_month"]
    return gold.select(*columns, F.col("gold_processed_timestamp").cast("timestamp")).orderBy(
        F.col("ingestion_date").desc()
    )


def filter_dates(gold: DataFrame, dates: Iterable | None = None) -> DataFrame:
    """Gold rows of the chosen dates; ``None`` keeps all, an empty list none."""
    if dates is None:
        return gold
    dates = list(dates)
    if not dates:
        return gold.limit(0)
    return gold.filter(F.col("ingestion_date").isin([F.lit(d).cast("date") for d in dates]))


def trend_series(gold: DataFrame) -> DataFrame:
    """The five daily series behind the dashboard charts."""
    return gold.select(
        "ingestion_date", "total_transactions", "total_frauds", "avg_risk_score", "fraud_amount", "high_value_txns"
    ).orderBy("ingestion_date")


def kpi_totals(gold: DataFrame) -> DataFrame:
    """Headline totals; the fraud percent is the unweighted mean of daily rates."""
    return gold.agg(
        F.coalesce(F.sum("total_transactions"), F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce(F.sum("total_frauds"), F.lit(0)).cast("long").alias("total_frauds"),
        F.coalesce(F.sum("fraud_amount"), F.lit(0.0)).alias("fraud_amount"),
        F.coalesce(F.sum("total_transaction_value"), F.lit(0.0)).alias("total_transaction_value"),
        F.avg("fraud_ratio_percent").alias("avg_fraud_percent"),
    )


def fraud_split(gold: DataFrame) -> DataFrame:
    """Two rows: Fraud and Non Fraud transaction counts over the chosen days."""
    totals = gold.agg(
        F.coalesce(F.sum("total_frauds"), F.lit(0)).cast("long").alias("frauds"),
        F.coalesce(F.sum("total_transactions"), F.lit(0)).cast("long").alias("transactions"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("Fraud").alias("Category"), F.col("frauds").alias("Count")),
                F.struct(
                    F.lit("Non Fraud").alias("Category"), (F.col("transactions") - F.col("frauds")).alias("Count")
                ),
            )
        ).alias("row")
    ).select("row.Category", "row.Count")


def available_dates(gold: DataFrame) -> DataFrame:
    return (
        gold.select(F.date_format("ingestion_date", "yyyy-MM-dd").alias("ingestion_date"))
        .distinct()
        .orderBy(F.col("ingestion_date").desc())
    )


def export_csv(gold: DataFrame, path: str) -> None:
    """Write the chosen gold days as CSV with a header line (no index column)."""
    gold.select(*GOLD_COLUMNS).write.mode("overwrite").option("header", True).csv(path)


def read_exported_csv(spark, path: str) -> DataFrame:
    """Read an export back with the gold schema."""
    schema = (
        "ingestion_date date, "
        + ", ".join(f"{m} {_gold_type(m)}" for m in GOLD_MEASURES)
        + ", fraud_ratio_percent double, year_month string"
    )
    return spark.read.schema(schema).option("header", True).csv(path)


def _gold_type(measure: str) -> str:
    if measure in ("fraud_rate", "total_transaction_value", "fraud_amount", "avg_fraud_amount", "avg_risk_score"):
        return "double"
    if measure == "max_risk_score":
        return "int"
    return "bigint"


def register_layers(spark, layers: dict[str, DataFrame]) -> None:
    """Register layer DataFrames as temporary views for ad hoc SQL."""
    for name, frame in layers.items():
        frame.createOrReplaceTempView(name)


def sql_over_layers(spark, layers: dict[str, DataFrame], query: str) -> DataFrame:
    """Run SQL against the named layer tables (e.g. silver_transactions)."""
    register_layers(spark, layers)
    return spark.sql(query)
