"""Jobs that correct layers which were right when they were written.

* :func:`restate_changed_files` - files that were loaded have since been
  rewritten in place;
* :func:`release_quarantine` - quarantined payments that only a misspelt type
  held back;
* :func:`restore_silver` - silver has to stand again as it did on an earlier day.

All can be repeated after a stop at any point, and a second run changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import files as file_ops
from payguard.operators import transactions as txn
from payguard.plans import jobs
from payguard.plans.jobs import RunContext
from payguard.schemas import BRONZE_STORED_COLUMNS, SILVER_COLUMNS
from payguard.sources import tables
from payguard.sources.tables import Warehouse

#: Keys on which a restatement decides, kept until its files count as loaded in their new version.
RESTATED_KEYS = "restated_keys"


def changed_files(tracker: DataFrame, listing: DataFrame) -> DataFrame:
    """Loaded files whose listed time has moved since: ``file_path, file_name, mod_time, ingestion_date``."""
    changed = file_ops.tracker_drift(tracker, listing).filter(F.col("drift") == "changed").select("file_path")
    files = file_ops.accepted_files(listing).join(changed, "file_path", "left_semi")
    return files.join(listing.select("file_path", F.col("modification_time").alias("mod_time")), "file_path")


def restate_changed_files(spark: SparkSession, landing, wh: Warehouse, ctx: RunContext | None = None) -> dict:
    """Load the current version of changed files and correct everything derived from the old one.

    An old line may have kept a line of another file out of silver, or a new
    one may. So every key that either version names is decided again from all
    lines of bronze, and keys that nobody delivers any more leave silver.
    """
    ctx = ctx or RunContext()
    tracker, bronze = (tables.read_table(spark, wh.path(n)) for n in (tables.TRACKER, tables.BRONZE))
    if tracker is None or bronze is None:
        return {"run_id": ctx.run_id, "restated_files": 0}
    changed = tables.stored(changed_files(tracker, landing.listing))
    dates = sorted({r.ingestion_date for r in changed.select("ingestion_date").distinct().collect()})
    if not dates:
        return {"run_id": ctx.run_id, "restated_files": 0}
    sources = changed.select(F.col("file_path").alias("source_file"), "mod_time")
    old = bronze.filter(F.col("ingestion_date").isin(dates)).join(sources, "source_file")

    new = tables.stored(_in_place_of(old, jobs.bronze_rows(landing.lines_for(changed), changed, ctx.run_ts)))
    keys = _noted_keys(spark, wh, sources, old, new)
    validated = txn.with_violations(new)
    _replace_sources(spark, wh.path(tables.BRONZE), new, sources, dates)
    _replace_sources(spark, wh.path(tables.QUARANTINE), txn.quarantine_rows(validated), sources, dates)

    lines = tables.read_table(spark, wh.path(tables.BRONZE)).join(keys, "transaction_id", "left_semi")
    lines = txn.with_violations(lines.select(*BRONZE_STORED_COLUMNS, *txn.new_columns(lines)))
    touched = jobs.upsert_silver(spark, wh, txn.scored_transactions(txn.surviving_lines(lines)), ctx.run_ts, keys)
    jobs.refresh_gold(spark, wh, ctx)

    counted = new.select(F.col("source_file").alias("file_path"))
    outcomes = tables.stored(file_ops.file_outcomes(changed.select("file_path", "file_name"), counted))
    jobs.update_tracker(spark, wh, outcomes, changed, ctx)
    tables.append(jobs.file_audit(outcomes, ctx), wh.path(tables.AUDIT))
    return {"run_id": ctx.run_id, "restated_files": outcomes.count(), "touched_dates": touched}


def _in_place_of(old: DataFrame, new: DataFrame) -> DataFrame:
    """New bronze rows with their file's old time of loading, so that no later run takes them for an increment."""
    loaded = old.groupBy("source_file").agg(F.max("ingestion_timestamp").alias("_loaded"))
    stamp = F.coalesce("_loaded", "ingestion_timestamp")
    return new.join(loaded, "source_file", "left").withColumn("ingestion_timestamp", stamp).select(*new.columns)


def _noted_keys(spark: SparkSession, wh: Warehouse, sources: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """All keys of the old and the new version, stored before the old one is replaced.

    A repeat after a stop finds the new version in bronze and takes the old
    one's keys from the note.
    """
    path, fields = wh.path(RESTATED_KEYS), ["source_file", "mod_time", "transaction_id"]
    named = old.select(*fields).unionByName(new.join(sources, "source_file").select(*fields))
    earlier = tables.read_table(spark, path)
    if earlier is not None:
        named = named.unionByName(earlier.join(sources, ["source_file", "mod_time"], "left_semi").select(*fields))
    named = tables.stored(named.distinct())
    tables.overwrite(named, path)
    return tables.stored(named.select("transaction_id").distinct())


def _replace_sources(spark: SparkSession, path: str, rows: DataFrame, sources: DataFrame, dates: list) -> None:
    """Make a table hold exactly ``rows`` for some source files, all of which have one of ``dates``."""
    table = tables.read_table(spark, path)
    if table is None:
        tables.append(rows, path, "ingestion_date")
        return
    others = table.filter(F.col("ingestion_date").isin(dates)).join(sources, "source_file", "left_anti")
    contents = others.unionByName(rows, allowMissingColumns=True)
    tables.replace_partitions(spark, contents, path, "ingestion_date", dates)


def release_quarantine(spark: SparkSession, wh: Warehouse, ctx: RunContext | None = None) -> dict:
    """Move quarantined payments into silver whose type is right once trimmed and upper-cased.

    Silver gets the rows first and the quarantine loses them last, so a repeat
    after a stop finds them again and puts the same rows in their place.
    """
    ctx = ctx or RunContext()
    path = wh.path(tables.QUARANTINE)
    quarantine = tables.read_table(spark, path)
    if quarantine is None:
        return {"run_id": ctx.run_id, "released": 0}
    mended = tables.stored(txn.with_mended_types(quarantine))
    released = mended.filter(~F.col(txn.BLOCKED))
    dates = [r[0] for r in released.select("ingestion_date").distinct().collect()]
    if not dates:
        return {"run_id": ctx.run_id, "released": 0}
    rows = txn.scored_transactions(txn.surviving_lines(txn.with_violations(released.drop(txn.BLOCKED, txn.HELD))))
    rows = tables.stored(rows)
    jobs.upsert_silver(spark, wh, rows, ctx.run_ts)
    left = mended.filter(F.col(txn.BLOCKED) & F.col("ingestion_date").isin(dates)).select(f"{txn.HELD}.*")
    tables.replace_partitions(spark, left, path, "ingestion_date", dates)
    return {"run_id": ctx.run_id, "released": rows.count()}


def restore_silver(spark: SparkSession, wh: Warehouse, earlier: DataFrame, ctx: RunContext | None = None) -> dict:
    """Make silver hold exactly the rows of ``earlier``, such as those of a day in its history, and gold follow.

    Only rows that differ are written. Gold is refreshed even if none does, as
    a stopped attempt may have left it behind.
    """
    ctx = ctx or RunContext()
    silver = tables.read_table(spark, wh.path(tables.SILVER)).select(*SILVER_COLUMNS)
    earlier = tables.stored(earlier.select(*SILVER_COLUMNS))
    changed = tables.stored(earlier.subtract(silver))
    gone = silver.select("transaction_id").join(earlier, "transaction_id", "left_anti")
    keys = tables.stored(changed.select("transaction_id").unionByName(gone))
    decided = keys.count()
    touched = jobs.upsert_silver(spark, wh, changed, ctx.run_ts, keys) if decided else []
    jobs.refresh_gold(spark, wh, ctx)
    return {"run_id": ctx.run_id, "restored_keys": decided, "touched_dates": touched}
