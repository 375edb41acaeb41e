"""Named queries over a folder of stored tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the
landing listing (``landing_files``), the parsed landing lines
(``payment_lines``), the load tracker (``file_tracker``) and the metrics log
(``dq_metrics``) as Parquet, and returns a lazy DataFrame. Queries that only
read derive silver and gold from the landing tables on the fly; the daily
jobs that write tables live in :mod:`payguard.plans.jobs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import files as file_ops
from payguard.operators import analytics, graph, history, quality, reports, sketches
from payguard.operators import transactions as txn
from payguard.plans.layers import Landing, read_table
from payguard.sources.tables import stored


def _landing(spark: SparkSession, data_dir: str) -> Landing:
    return Landing.from_folder(spark, data_dir)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return _landing(spark, data_dir).silver()


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _landing(spark, data_dir).gold()


# --- files -----------------------------------------------------------------


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files a loader considers ('paysim' in the path, '.csv' ending)."""
    return file_ops.file_manifest(read_table(spark, data_dir, "landing_files"))


def file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business date of each listed file; badly named files rejected."""
    return file_ops.file_dates(file_manifest(spark, data_dir))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files with no SUCCESS row in the load tracker."""
    return file_ops.pending_files(file_manifest(spark, data_dir), read_table(spark, data_dir, "file_tracker"))


def file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and SUCCESS/FAILED status of each pending file."""
    return file_ops.file_outcomes(pending_files(spark, data_dir), read_table(spark, data_dir, "payment_lines"))


def tracker_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker rows that no longer match the landing listing."""
    return file_ops.tracker_drift(read_table(spark, data_dir, "file_tracker"), read_table(spark, data_dir, "landing_files"))


# --- validation and silver -----------------------------------------------------


def transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deterministic key of every landing line."""
    lines = read_table(spark, data_dir, "payment_lines")
    return lines.select("file_path", "line_no", txn.transaction_id().alias("transaction_id"))


def all_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted line and rule it breaks."""
    return txn.all_violations(_landing(spark, data_dir).validated_batch())


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct invalid accepted line per file, with all its reason codes."""
    return txn.quarantine_rows(_landing(spark, data_dir).validated_batch())


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of validating every accepted line as one batch."""
    validated = _landing(spark, data_dir).validated_batch()
    return quality.validation_counts(validated, txn.quarantine_rows(validated))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines whose key no invalid line shares."""
    kept = txn.valid_lines(_landing(spark, data_dir).validated_batch())
    return kept.select(F.col("source_file").alias("file_path"), "line_no", "transaction_id")


def deduped_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving delivery of each valid key."""
    survivors = txn.surviving_lines(_landing(spark, data_dir).validated_batch())
    return survivors.select("transaction_id", "source_file", "ingestion_date", "line_no")


def scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver: standardized, enriched, risk-scored transactions."""
    return _silver(spark, data_dir)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: fifteen fraud measures per file date."""
    return _gold(spark, data_dir)


# --- metrics log -------------------------------------------------------------------


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest silver row of the metrics log."""
    return quality.latest_metrics(read_table(spark, data_dir, "dq_metrics"))


def quality_gate(spark: SparkSession, data_dir: str, threshold: float = quality.DEFAULT_THRESHOLD) -> DataFrame:
    """Gate verdict on the newest silver failure rate."""
    return quality.quality_gate(read_table(spark, data_dir, "dq_metrics"), threshold, spark)


def gate_history(spark: SparkSession, data_dir: str, threshold: float = quality.DEFAULT_THRESHOLD) -> DataFrame:
    """The gate replayed over every logged silver run."""
    return quality.gate_history(read_table(spark, data_dir, "dq_metrics"), threshold)


# --- reports -------------------------------------------------------------------------


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_kpis(_gold(spark, data_dir))


def fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_trend(_gold(spark, data_dir))


def high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_risk(_silver(spark, data_dir))


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_senders(_silver(spark, data_dir))


def type_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.type_analysis(_silver(spark, data_dir))


def filter_dates(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    return reports.filter_dates(_gold(spark, data_dir), dates)


def trend_series(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    return reports.trend_series(filter_dates(spark, data_dir, dates))


def kpi_totals(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    return reports.kpi_totals(filter_dates(spark, data_dir, dates))


def fraud_split(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    return reports.fraud_split(filter_dates(spark, data_dir, dates))


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.available_dates(_gold(spark, data_dir))


# --- analytics -------------------------------------------------------------------------


def quarantine_by_reason_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.quarantine_by_reason_day(quarantine_reasons(spark, data_dir))


def file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.file_quality(_landing(spark, data_dir).validated_batch())


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_deliveries(_landing(spark, data_dir).accepted_batch())


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_lines(_landing(spark, data_dir).accepted_batch())


def flag_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.flag_confusion(_silver(spark, data_dir))


def fraud_by_type_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fraud_by_type_day(_silver(spark, data_dir))


def rolling_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_fraud_rate(_gold(spark, data_dir))


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.day_over_day(_gold(spark, data_dir))


def sender_day_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sender_day_velocity(_silver(spark, data_dir))


def receiver_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.receiver_fan_in(_silver(spark, data_dir))


def transfer_then_cash_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.transfer_then_cash_out(_silver(spark, data_dir))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.balance_reconciliation(_silver(spark, data_dir))


def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.risk_score_histogram(_silver(spark, data_dir))


def month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.month_summary(_silver(spark, data_dir))


def fraud_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fraud_senders(_silver(spark, data_dir))


def new_senders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.new_senders_per_day(_silver(spark, data_dir))


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders who move large sums within a day in payments that each stay within the high-value limit."""
    return analytics.split_payments(_silver(spark, data_dir))


# --- versions --------------------------------------------------------------------------


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    return history.silver_history(history.with_delivery_day(landing.validated_batch(), landing.listing))


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each payment over the daily runs, and the days on which it held."""
    columns = ["transaction_id", history.VALID_FROM, history.VALID_TO, "source_file", "ingestion_date"]
    return _history(spark, data_dir).select(*columns, "amount", "isFraud", "risk_score")


def gold_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each run revised the daily figures published before it."""
    return history.gold_revisions(_history(spark, data_dir))


# --- sketches and samples ---------------------------------------------------------------


def approx_unique_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_unique_accounts_daily(_silver(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles(_silver(spark, data_dir))


def heavy_hitter_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_receivers(_silver(spark, data_dir))


def sample_by_type(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return sketches.sample_by_type(_silver(spark, data_dir), fraction, seed)


# --- dashboard and ad hoc SQL ------------------------------------------------------------

def payment_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment against its sender's earlier behaviour; keys travel as bytes, half as long as their digits."""
    silver = _silver(spark, data_dir).select(
        F.unhex("transaction_id").alias("transaction_id"), "sender_id", "receiver_id", "step", "amount"
    )
    context = analytics.payment_in_context(stored(silver))
    return context.withColumn("transaction_id", F.lower(F.hex("transaction_id")))


LAYER_VIEWS = ("bronze_transactions", "silver_transactions", "gold_fraud_daily_summary")
DEFAULT_LAYER_SQL = (
    "SELECT g.ingestion_date, g.total_transactions, count(s.transaction_id) AS silver_rows, "
    "g.total_frauds, g.fraud_amount "
    "FROM gold_fraud_daily_summary g JOIN silver_transactions s USING (ingestion_date) "
    "GROUP BY g.ingestion_date, g.total_transactions, g.total_frauds, g.fraud_amount"
)


def line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the lines of every file ended up: in silver, or held back and why."""
    landing = _landing(spark, data_dir)
    return analytics.line_accounting(landing.lines, landing.listing)


def layer_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three layers derived from the landing tables, by their table names."""
    landing = _landing(spark, data_dir)
    silver = landing.silver()
    return {
        "bronze_transactions": landing.accepted_batch(),
        "silver_transactions": silver,
        "gold_fraud_daily_summary": analytics_gold(silver),
    }


def analytics_gold(silver: DataFrame) -> DataFrame:
    from payguard.operators.summary import daily_summary as summarize

    return summarize(silver)


def sql_over_layers(spark: SparkSession, data_dir: str, query: str = DEFAULT_LAYER_SQL) -> DataFrame:
    """Ad hoc SQL against the named bronze, silver and gold tables."""
    return reports.sql_over_layers(spark, layer_views(spark, data_dir), query)


# --- payment graph ------------------------------------------------------------------------


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.transfer_components(_silver(spark, data_dir))


def account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.account_rank(_silver(spark, data_dir))


def fraud_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.fraud_exposure_hops(_silver(spark, data_dir))


def trace_fraud_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.trace_fraud_funds(stored(_silver(spark, data_dir)))


def fraud_senders_graph_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = stored(_silver(spark, data_dir))
    return graph.fraud_senders_graph_overlap(silver, analytics.fraud_senders(silver))


# --- learned views ------------------------------------------------------------------------
