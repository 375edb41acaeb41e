"""Data-quality measures and the gate that holds back reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.schemas import METRICS_SCHEMA

DEFAULT_THRESHOLD = 0.05
SILVER = "silver"
GOLD = "gold"


def validation_counts(batch: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row: batch lines, quarantine rows, their difference and the rate.

    ``invalid_records`` counts collapsed quarantine rows, so repeats of an
    invalid line count once and ``valid_records`` is not the silver row
    count. Both counts come from one job over a union (no cross join).
    """
    tagged = batch.select(F.lit(1).alias("_line"), F.lit(0).alias("_bad")).unionByName(
        quarantine.select(F.lit(0).alias("_line"), F.lit(1).alias("_bad"))
    )
    totals = tagged.agg(
        F.coalesce(F.sum("_line"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("long").alias("invalid_records"),
    )
    return totals.select(
        "total_records",
        (F.col("total_records") - F.col("invalid_records")).alias("valid_records"),
        "invalid_records",
        F.coalesce(F.try_divide(F.col("invalid_records").cast("double"), F.col("total_records")), F.lit(0.0)).alias(
            "failure_rate"
        ),
        F.lit(None).cast("long").alias("aggregated_records"),
        F.lit(SILVER).alias("metric_type"),
    )


def metrics_row(spark, run_id, run_ts, metric_type, total, valid=None, invalid=None, rate=None, aggregated=None):
    """A metrics log row in the shared schema (silver or gold form)."""
    return spark.createDataFrame(
        [(run_id, int(total), valid, invalid, rate, aggregated, metric_type, run_ts)], METRICS_SCHEMA
    )


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """The newest silver row of the metrics log (zero or one row).

    Gold rows never qualify; identical repeated rows count once. A top-1 sort
    runs as a distributed take-ordered, not a global sort.
    """
    silver = metrics.filter(F.col("metric_type") == SILVER).dropDuplicates()
    ordered = silver.orderBy(
        F.col("created_timestamp").desc(), F.col("pipeline_run_id").desc(), F.col("total_records").desc()
    )
    return ordered.limit(1).select(*METRICS_SCHEMA.fieldNames())


def check_threshold(threshold: float) -> float:
    threshold = float(threshold)
    if not 0.0 <= threshold <= 1.0:
        raise ValueError(f"failure-rate threshold must lie in [0, 1], got {threshold}")
    return threshold


def quality_gate(metrics: DataFrame | None, threshold: float = DEFAULT_THRESHOLD, spark=None) -> DataFrame:
    """Verdict on the newest silver failure rate: one row.

    Passes when the rate is at most the threshold; fails when it is above or
    NULL. With no log or no silver row the verdict passes with NULL run id
    and rate (a warning, not a failure).
    """
    threshold = check_threshold(threshold)
    if metrics is None:
        return spark.createDataFrame(
            [(None, None, threshold, True)],
            "pipeline_run_id string, failure_rate double, threshold double, passed boolean",
        )
    latest = latest_metrics(metrics)
    # A global aggregate over zero or one row always yields exactly one row.
    one = latest.agg(
        F.first("pipeline_run_id").alias("pipeline_run_id"),
        F.first("failure_rate").alias("failure_rate"),
        F.count(F.lit(1)).alias("_rows"),
    )
    passed = F.when(F.col("_rows") == 0, F.lit(True)).otherwise(
        F.coalesce(F.col("failure_rate") <= F.lit(threshold), F.lit(False))
    )
    return one.select(
        "pipeline_run_id",
        "failure_rate",
        F.lit(threshold).alias("threshold"),
        passed.alias("passed"),
    )


def gate_history(metrics: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Replay the gate over every distinct logged silver run.

    ``had_gold`` tells whether a gold row was logged at or after the silver
    row and before the next later silver timestamp. The log holds one row per run, so the
    timeline window is small at any data volume.
    """
    threshold = check_threshold(threshold)
    rows = metrics.filter(F.col("metric_type").isin(SILVER, GOLD)).dropDuplicates()
    timeline = rows.select(
        "pipeline_run_id",
        "created_timestamp",
        "failure_rate",
        "metric_type",
        F.when(F.col("metric_type") == SILVER, 0).otherwise(1).alias("_kind"),
    )
    by_time = Window.orderBy("created_timestamp", "_kind", "pipeline_run_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Each gold row belongs to the latest silver timestamp at or before it;
    # silver rows sharing that timestamp all own it.
    silver_ts = F.when(F.col("_kind") == 0, F.col("created_timestamp"))
    owned = timeline.withColumn("_owner_ts", F.last(silver_ts, ignorenulls=True).over(by_time))
    with_gold = (
        owned.filter((F.col("_kind") == 1) & F.col("_owner_ts").isNotNull())
        .select(F.col("_owner_ts").alias("created_timestamp"))
        .distinct()
        .withColumn("had_gold", F.lit(True))
    )
    silver = rows.filter(F.col("metric_type") == SILVER).select("pipeline_run_id", "created_timestamp", "failure_rate")
    passed = F.coalesce(F.col("failure_rate") <= F.lit(threshold), F.lit(False))
    return silver.join(with_gold, "created_timestamp", "left").select(
        "pipeline_run_id",
        "created_timestamp",
        "failure_rate",
        passed.alias("passed"),
        F.coalesce("had_gold", F.lit(False)).alias("had_gold"),
    )
