"""The daily jobs: bronze ingestion, silver refinement, the gate and gold.

Each job reads and writes the tables of a :class:`Warehouse`, logs one
audit row per outcome, and can be rerun after a stop at any point:

* bronze rows of a file replace those an earlier attempt wrote for it;
* quarantine rows of a source file replace earlier ones;
* silver and gold upserts rewrite whole touched partitions;
* incremental marks move only after the data they cover is written.

Only control data reaches the driver: touched dates and months, counts and
marks, and the paths of CSV files, which Spark's reader takes as a list.
"""

import datetime
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import files as file_ops
from payguard.operators import quality
from payguard.operators import transactions as txn
from payguard.operators.summary import daily_summary
from payguard.schemas import (
    AUDIT_SCHEMA,
    BRONZE_STORED_COLUMNS,
    GOLD_STORED_COLUMNS,
    RAW_COLUMNS,
    SILVER_COLUMNS,
)
from payguard.sources import keydates, tables
from payguard.sources.tables import Warehouse

PIPELINE_NAME = "payment_fraud_daily"


class GateFailed(RuntimeError):
    """The newest silver failure rate is above the threshold (or unknown)."""


@dataclass
class RunContext:
    """Identity and clock of one run; jobs stamp rows with these values."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    run_ts: datetime.datetime = field(default_factory=lambda: datetime.datetime.now(datetime.UTC))

    def later(self, seconds: float = 1.0) -> "RunContext":
        return RunContext(self.run_id, self.run_ts + datetime.timedelta(seconds=seconds))


# --- logs -------------------------------------------------------------------------


def write_audit(spark: SparkSession, wh: Warehouse, rows: list[tuple]) -> None:
    """Append audit rows ``(layer, run_id, status, records, error, ts)``."""
    if rows:
        frame = spark.createDataFrame([(PIPELINE_NAME, *row) for row in rows], AUDIT_SCHEMA)
        tables.append(frame, wh.path(tables.AUDIT))


def write_metrics(spark: SparkSession, wh: Warehouse, layer: str, batch: str, run_id: str, row: DataFrame) -> None:
    """Append a batch's metrics row once, however often the batch is repeated after a stop.

    The run that logs a batch is noted first, so a repeat can look for its row.
    """
    log, note = wh.path(tables.METRICS), wh.path(f"{layer}_batch")
    noted = tables.read_table(spark, note)
    earlier = noted.filter(F.col("batch") == batch).first() if noted is not None else None
    logged = tables.read_table(spark, log) if earlier else None
    if logged is not None and not logged.filter(F.col("pipeline_run_id") == earlier.run_id).isEmpty():
        return
    tables.overwrite(spark.createDataFrame([(batch, run_id)], "batch string, run_id string"), note)
    tables.append(row, log)


# --- bronze ---------------------------------------------------------------------------


def bronze_rows(lines: DataFrame, loaded: DataFrame, run_ts) -> DataFrame:
    """Bronze rows of the loaded files: raw values, key and lineage."""
    return with_lineage(dated_lines(lines, loaded), run_ts)


def dated_lines(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Lines of the loaded files with their file's date."""
    return lines.join(loaded.select("file_path", "ingestion_date"), "file_path")


def with_lineage(lines: DataFrame, run_ts) -> DataFrame:
    """Dated lines as bronze rows."""
    stamp = F.lit(run_ts).cast("timestamp")
    keyed = txn.keyed_batch(lines).withColumns({"ingestion_timestamp": stamp, "processing_timestamp": stamp})
    return keyed.select(*BRONZE_STORED_COLUMNS)


def ingest_bronze(spark: SparkSession, landing, wh: Warehouse, ctx: RunContext | None = None) -> dict:
    """Load every pending landing file into bronze; returns the run summary.

    ``landing`` provides ``listing`` and ``lines_for(files)``. One scan over
    all pending files counts lines per file; files with a valid name and at
    least one line are appended, the others are FAILED. A file that cannot be
    read does not stop the others: only after a failure are such files looked
    for, and the load is repeated without them.
    """
    ctx = ctx or RunContext()
    tracker = tables.read_table(spark, wh.path(tables.TRACKER))
    pending = tables.stored(file_ops.pending_files(file_ops.file_manifest(landing.listing), tracker))
    if pending.isEmpty():
        return {"run_id": ctx.run_id, "loaded_files": 0, "failed_files": 0, "loaded_rows": 0}
    try:
        return _load(spark, landing, wh, ctx, pending, {})
    except Exception:
        errors = unreadable_files(landing, pending)
        if not errors:
            raise
    return _load(spark, landing, wh, ctx, pending, errors)


def _load(spark: SparkSession, landing, wh: Warehouse, ctx: RunContext, pending: DataFrame, errors: dict) -> dict:
    """Load the pending files but for those with an error, and log every outcome.

    The tracker marks accepted files STARTED before the append and records
    the final status after it.
    """
    failed = spark.createDataFrame(list(errors.items()), "file_path string, _error string")
    readable = pending.join(failed, "file_path", "left_anti") if errors else pending
    outcomes = file_ops.file_outcomes(pending, landing.lines_for(readable))
    if errors:
        message = F.coalesce("_error", "error_message").alias("error_message")
        outcomes = outcomes.join(failed, "file_path", "left").select(*outcomes.columns[:-1], message)
    outcomes = tables.stored(outcomes)
    loaded = outcomes.filter(F.col("status") == file_ops.SUCCESS)
    stats = outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("files"), F.sum("row_count").alias("rows"))
    stats = {r.status: r for r in stats.collect()}

    if file_ops.SUCCESS in stats:
        update_tracker(spark, wh, loaded.withColumn("status", F.lit(file_ops.STARTED)), pending, ctx)
        lines = dated_lines(landing.lines_for(loaded), loaded)
        sources = loaded.select(F.col("file_path").alias("source_file"))
        finish = partial(with_lineage, run_ts=ctx.run_ts)
        # A file has one date, so the lines of large files need no shuffle to meet those of their date.
        gathered = tables.lie_together(lines, "ingestion_date")
        tables.replace_rows_of_sources(spark, lines, wh.path(tables.BRONZE), sources, finish=finish, gathered=gathered)
    update_tracker(spark, wh, outcomes, pending, ctx)
    tables.append(file_audit(outcomes, ctx), wh.path(tables.AUDIT))
    files = {status: r.files for status, r in stats.items()}
    return {
        "run_id": ctx.run_id,
        "loaded_files": files.get(file_ops.SUCCESS, 0),
        "failed_files": files.get(file_ops.FAILED, 0),
        "loaded_rows": stats[file_ops.SUCCESS].rows if file_ops.SUCCESS in stats else 0,
    }


def file_audit(outcomes: DataFrame, ctx: RunContext) -> DataFrame:
    """One audit row for each file."""
    records = F.when(F.col("status") == file_ops.SUCCESS, F.col("row_count")).otherwise(0)
    values = [F.lit(PIPELINE_NAME), F.lit("bronze"), F.lit(ctx.run_id), F.col("status"), records]
    values += [F.col("error_message"), F.lit(ctx.run_ts)]
    return outcomes.select(*[v.cast(f.dataType).alias(f.name) for v, f in zip(values, AUDIT_SCHEMA.fields)])


def unreadable_files(landing, files: DataFrame) -> dict[str, str]:
    """Files whose content cannot be read, with the error; found by halving, so good files cost few scans."""
    paths = [r.file_path for r in files.select("file_path").collect()]

    def search(own: list[str]) -> dict[str, str]:
        some = files.sparkSession.createDataFrame([(p,) for p in own], "file_path string")
        try:
            landing.lines_for(some).agg(F.count(F.lit(1)), F.max(F.struct(*RAW_COLUMNS))).collect()
            return {}
        except Exception as error:
            if len(own) == 1:
                return {own[0]: str(error)}
        half = len(own) // 2
        return search(own[:half]) | search(own[half:])

    return search(paths)


def update_tracker(spark: SparkSession, wh: Warehouse, outcomes: DataFrame, pending: DataFrame, ctx: RunContext) -> None:
    """Note the outcome of loading files, in place of what the tracker said of them."""
    tracker = tables.read_table(spark, wh.path(tables.TRACKER))
    updates = file_ops.tracker_updates(outcomes, pending, ctx.run_id, ctx.run_ts)
    merged = tables.stored(file_ops.merge_tracker(tracker, updates))
    tables.overwrite(merged, wh.path(tables.TRACKER))


# --- silver ---------------------------------------------------------------------------


def bronze_increment(bronze: DataFrame, mark, inclusive: bool = False) -> DataFrame:
    """Bronze rows loaded after the mark (all rows when there is no mark)."""
    if mark is None:
        return bronze
    stamp = F.col("ingestion_timestamp")
    return bronze.filter(stamp >= F.lit(mark) if inclusive else stamp > F.lit(mark))


def upsert_silver(
    spark: SparkSession,
    wh: Warehouse,
    scored: DataFrame,
    run_ts,
    decided: DataFrame | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> list:
    """Upsert scored rows on transaction_id; returns the touched dates.

    Touched dates are the batch's dates plus the dates its keys held before
    (a redelivered key moves to its new date), which the index of keys and
    dates tells without reading silver. Only those partitions are read and
    rewritten. The dates keys move away from are logged for gold before that:
    once silver is rewritten, a repeat could no longer find them.

    ``decided`` gives all keys the batch decides on, where some of them are to
    have no row any more; without it they are those of the rows. ``finish``
    makes scored rows of what is given, once they are gathered by date.
    """
    path = wh.path(tables.SILVER)

    def stamped(rows: DataFrame) -> DataFrame:
        rows = finish(rows) if finish else rows
        stamp = F.lit(run_ts).cast("timestamp").alias("silver_processing_timestamp")
        return rows.select(*SILVER_COLUMNS, stamp, *txn.new_columns(rows))

    target = tables.read_table(spark, path)
    if target is None:
        # There is nothing to replace. A stop before the index is whole makes the next upsert build it anew.
        tables.append(scored, path, "ingestion_date", stamped)
        written = tables.read_table(spark, path)
        if written is None:
            return []
        keydates.record(spark, wh, written)
        return sorted(r[0] for r in written.select("ingestion_date").distinct().collect())
    if not keydates.exists(spark, wh):
        keydates.record(spark, wh, target)
    with tables.briefly_stored(scored) as batch:
        return _upsert(spark, wh, target, batch, run_ts, stamped(batch) if decided is None else decided, stamped)


def _key_digest() -> dict:
    """A key as 128 bits, which take a quarter of its length to shuffle and tell any number of keys apart."""
    return {"_key1": F.xxhash64("transaction_id"), "_key2": F.xxhash64(F.lit(1), "transaction_id")}


def _upsert(
    spark: SparkSession,
    wh: Warehouse,
    target: DataFrame,
    batch: DataFrame,
    run_ts,
    decided: DataFrame,
    stamped: Callable[[DataFrame], DataFrame],
) -> list:
    """Put a stored batch, ``stamped`` as rows of silver, in the place of all rows whose keys it decides on."""
    keys = decided.select("transaction_id")
    new_dates = [r[0] for r in batch.select("ingestion_date").distinct().collect()]
    former = keydates.dates_of(spark, wh, keys)
    keydates.record(spark, wh, stamped(batch))
    digest = _key_digest()
    decided_on = keys.filter(F.col("transaction_id").isNotNull()).withColumns(digest).select(*digest)
    held = target.filter(F.col("ingestion_date").isin(former)).withColumns(digest).select(*digest, "ingestion_date")
    with tables.briefly_stored(held.join(decided_on, [*digest], "left_semi")) as held:
        moved_from = [r[0] for r in held.select("ingestion_date").distinct().collect()]
        touched = sorted(set(new_dates) | set(moved_from))
        kept = target.filter(F.col("ingestion_date").isin(touched)).withColumns(digest)
        kept = kept.join(held.select(*digest), [*digest], "left_anti").drop(*digest)
        if not tables.lie_together(kept, "ingestion_date"):
            kept = kept.hint("rebalance", "ingestion_date")
        fresh = stamped(batch.hint("rebalance", "ingestion_date"))
        contents = kept.unionByName(fresh, allowMissingColumns=True)
        left = sorted(set(moved_from) - set(new_dates))
        if left:
            moves = spark.createDataFrame(
                [(d, run_ts) for d in left], "ingestion_date date, silver_processing_timestamp timestamp"
            )
            tables.append(moves, wh.path(tables.SILVER_MOVES))
        tables.replace_partitions(spark, contents, wh.path(tables.SILVER), "ingestion_date", touched, new_dates, gathered=True)
    return touched


def refine_silver(spark: SparkSession, wh: Warehouse, ctx: RunContext | None = None, inclusive: bool = False) -> dict:
    """Validate the bronze increment, quarantine, dedupe, score and upsert silver."""
    ctx = ctx or RunContext()
    try:
        bronze = tables.read_table(spark, wh.path(tables.BRONZE))
        mark = tables.read_mark(spark, wh.path(tables.SILVER_MARK))
        if bronze is None:
            write_audit(spark, wh, [("silver", ctx.run_id, "SUCCESS", 0, None, ctx.run_ts)])
            return {"run_id": ctx.run_id, "empty": True}
        batch = bronze_increment(bronze, mark, inclusive)
        validated = txn.with_violations(batch.select(*BRONZE_STORED_COLUMNS, *txn.new_columns(batch)))
        latest = F.unix_micros(F.max("ingestion_timestamp"))
        stats = validated.agg(F.count(F.lit(1)).alias("n"), latest.alias("mark")).first()
        if stats.n == 0:
            write_audit(spark, wh, [("silver", ctx.run_id, "SUCCESS", 0, None, ctx.run_ts)])
            return {"run_id": ctx.run_id, "empty": True}
        quarantine = txn.quarantine_rows(validated)
        sources = tables.stored(validated.select("source_file").distinct())
        tables.replace_rows_of_sources(spark, quarantine, wh.path(tables.QUARANTINE), sources)
        counts = quality.validation_counts(validated, quarantine).first()
        survivors = txn.surviving_lines(validated).drop("transaction_id", "line_no")
        touched = upsert_silver(spark, wh, survivors, ctx.run_ts, finish=txn.keyed_and_scored)
        write_metrics(
            spark,
            wh,
            quality.SILVER,
            f"{mark} {stats.mark} {stats.n}",
            ctx.run_id,
            quality.metrics_row(
                spark,
                ctx.run_id,
                ctx.run_ts,
                quality.SILVER,
                counts.total_records,
                counts.valid_records,
                counts.invalid_records,
                counts.failure_rate,
            ),
        )
        new_mark = tables.utc(stats.mark) if mark is None else max(tables.utc(stats.mark), mark)
        tables.write_mark(spark, wh.path(tables.SILVER_MARK), new_mark)
        write_audit(spark, wh, [("silver", ctx.run_id, "SUCCESS", counts.valid_records, None, ctx.run_ts)])
        return {"run_id": ctx.run_id, "empty": False, "metrics": counts.asDict(), "touched_dates": touched}
    except Exception as error:
        write_audit(spark, wh, [("silver", ctx.run_id, "FAILED", 0, str(error), ctx.run_ts)])
        raise


# --- gate -----------------------------------------------------------------------------------


def run_gate(spark: SparkSession, wh: Warehouse, threshold: float = quality.DEFAULT_THRESHOLD):
    """The gate verdict row over the warehouse's metrics log."""
    metrics = tables.read_table(spark, wh.path(tables.METRICS))
    return quality.quality_gate(metrics, threshold, spark).first()


# --- gold -------------------------------------------------------------------------------------


def silver_increment(silver: DataFrame, moves: DataFrame | None, mark) -> DataFrame:
    """Gold dates new silver rows require recomputing, including dates keys left."""
    fresh = silver if mark is None else silver.filter(F.col("silver_processing_timestamp") > F.lit(mark))
    dates = fresh.select("ingestion_date")
    if moves is not None:
        moved = moves if mark is None else moves.filter(F.col("silver_processing_timestamp") > F.lit(mark))
        dates = dates.unionByName(moved.select("ingestion_date"))
    return dates.distinct()


def upsert_gold(spark: SparkSession, wh: Warehouse, silver: DataFrame, touched_dates: list, run_ts) -> int:
    """Recompute touched days from all silver rows of those days; upsert by month.

    Silver is read with a partition filter on the touched dates only. Days
    left without silver rows disappear from gold. Returns the days written.
    """
    path = wh.path(tables.GOLD)
    fresh = daily_summary(silver.filter(F.col("ingestion_date").isin(touched_dates))).withColumn(
        "gold_processed_timestamp", F.lit(run_ts).cast("timestamp")
    )
    fresh = tables.stored(fresh.select(*GOLD_STORED_COLUMNS))
    written = fresh.count()
    months = sorted({d.strftime("%Y_%m") for d in touched_dates})
    target = tables.read_table(spark, path)
    if target is None:
        tables.append(fresh, path, "year_month")
        return written
    kept = target.filter(F.col("year_month").isin(months) & ~F.col("ingestion_date").isin(touched_dates))
    contents = kept.select(*GOLD_STORED_COLUMNS).unionByName(fresh)
    tables.replace_partitions(spark, contents, path, "year_month", months)
    return written


def refresh_gold(spark: SparkSession, wh: Warehouse, ctx: RunContext | None = None) -> dict:
    """Recompute and upsert the gold days touched since the gold mark."""
    ctx = ctx or RunContext()
    try:
        silver = tables.read_table(spark, wh.path(tables.SILVER))
        mark = tables.read_mark(spark, wh.path(tables.GOLD_MARK))
        moves = tables.read_table(spark, wh.path(tables.SILVER_MOVES))
        if silver is None:
            write_audit(spark, wh, [("gold", ctx.run_id, "SUCCESS", 0, None, ctx.run_ts)])
            return {"run_id": ctx.run_id, "days": 0}
        fresh = silver if mark is None else silver.filter(F.col("silver_processing_timestamp") > F.lit(mark))
        latest = F.unix_micros(F.max("silver_processing_timestamp"))
        stats = fresh.agg(F.count(F.lit(1)).alias("n"), latest.alias("mark")).first()
        touched = [r[0] for r in silver_increment(silver, moves, mark).collect()]
        if not touched:
            write_audit(spark, wh, [("gold", ctx.run_id, "SUCCESS", 0, None, ctx.run_ts)])
            return {"run_id": ctx.run_id, "days": 0}
        days = upsert_gold(spark, wh, silver, touched, ctx.run_ts)
        gold_run = "gold_" + ctx.run_ts.strftime("%Y%m%d_%H%M%S")
        row = quality.metrics_row(spark, gold_run, ctx.run_ts, quality.GOLD, stats.n, aggregated=days)
        write_metrics(spark, wh, quality.GOLD, f"{mark} {stats.mark} {stats.n}", gold_run, row)
        moved = moves.agg(latest).first()[0] if moves is not None else None
        marks = [m for m in (tables.utc(stats.mark), tables.utc(moved), mark) if m is not None]
        if marks:
            tables.write_mark(spark, wh.path(tables.GOLD_MARK), max(marks))
        write_audit(spark, wh, [("gold", ctx.run_id, "SUCCESS", days, None, ctx.run_ts)])
        return {"run_id": ctx.run_id, "days": days, "touched_dates": sorted(touched)}
    except Exception as error:
        write_audit(spark, wh, [("gold", ctx.run_id, "FAILED", 0, str(error), ctx.run_ts)])
        raise


def rebuild_gold(spark: SparkSession, wh: Warehouse, ctx: RunContext | None = None) -> DataFrame:
    """Recompute all of gold from silver and replace every partition."""
    ctx = ctx or RunContext()
    silver = tables.read_table(spark, wh.path(tables.SILVER))
    gold = daily_summary(silver).withColumn("gold_processed_timestamp", F.lit(ctx.run_ts).cast("timestamp"))
    tables.overwrite(gold.select(*GOLD_STORED_COLUMNS), wh.path(tables.GOLD), "year_month")
    return tables.read_table(spark, wh.path(tables.GOLD))


# --- the daily run ------------------------------------------------------------------------------


def run_daily(
    spark: SparkSession,
    landing,
    wh: Warehouse,
    threshold: float = quality.DEFAULT_THRESHOLD,
    ctx: RunContext | None = None,
) -> dict:
    """Bronze, silver, the quality gate and gold, in that order.

    A failed gate stops the run before gold and raises :class:`GateFailed`
    after the verdict is recorded in the result.
    """
    ctx = ctx or RunContext()
    quality.check_threshold(threshold)
    bronze = ingest_bronze(spark, landing, wh, ctx)
    silver = refine_silver(spark, wh, ctx.later(1))
    verdict = run_gate(spark, wh, threshold)
    summary = {"bronze": bronze, "silver": silver, "gate": verdict.asDict()}
    if not verdict.passed:
        raise GateFailed(f"failure rate {verdict.failure_rate} above threshold {threshold}")
    summary["gold"] = refresh_gold(spark, wh, ctx.later(2))
    return summary
