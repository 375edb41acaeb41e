"""File-level operators: which landing files to load and how loading went."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.functions.filenames import file_date, is_listed_data_file

SUCCESS = "SUCCESS"
FAILED = "FAILED"
STARTED = "STARTED"
EMPTY_FILE_MESSAGE = "Empty file"
BAD_NAME_MESSAGE = "Cannot derive a date from the file name"


def file_manifest(listing: DataFrame) -> DataFrame:
    """Files a loader considers: path contains 'paysim' and ends '.csv'."""
    return listing.filter(is_listed_data_file("file_path")).select(
        "file_path", "file_name", F.col("modification_time").alias("mod_time")
    )


def file_dates(manifest: DataFrame) -> DataFrame:
    """Business date of each listed file from its name; badly named ones rejected."""
    dated = manifest.select("file_path", file_date("file_name").alias("ingestion_date"))
    return dated.withColumn("accepted", F.col("ingestion_date").isNotNull())


def accepted_files(listing: DataFrame) -> DataFrame:
    """Listed files with a valid dated name: ``file_path, file_name, ingestion_date``."""
    return (
        listing.filter(is_listed_data_file("file_path"))
        .select("file_path", "file_name", file_date("file_name").alias("ingestion_date"))
        .filter(F.col("ingestion_date").isNotNull())
    )


def accepted_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Lines of accepted files, with the file's ``ingestion_date``.

    The accepted-file table holds one row per file; the join is planned by
    Catalyst (broadcast when the listing is measured small, else a shuffle).
    """
    files = accepted_files(listing).select("file_path", "ingestion_date")
    return lines.join(files, "file_path")


def pending_files(manifest: DataFrame, tracker: DataFrame | None) -> DataFrame:
    """Manifest files with no SUCCESS tracker row (STARTED and FAILED are retried).

    Identity is the path alone: a loaded file rewritten in place stays loaded.
    """
    if tracker is None:
        return manifest
    done = tracker.filter(F.col("status") == SUCCESS).select("file_path")
    return manifest.join(done, "file_path", "left_anti")


def file_outcomes(pending: DataFrame, lines: DataFrame) -> DataFrame:
    """Line count and SUCCESS/FAILED status of each pending file.

    Counting is one aggregation over the lines of pending files (partial
    counts per task, then a shuffle of one row per file and task), so a huge
    or hot file costs no more than its scan.
    """
    dated = file_dates(pending.select("file_path", "file_name"))
    counts = (
        lines.join(pending.select("file_path"), "file_path", "left_semi")
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    out = dated.join(counts, "file_path", "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)))
    status = F.when(F.col("accepted") & (F.col("row_count") > 0), SUCCESS).otherwise(FAILED)
    message = (
        F.when(~F.col("accepted"), F.lit(BAD_NAME_MESSAGE))
        .when(F.col("row_count") == 0, F.lit(EMPTY_FILE_MESSAGE))
    )
    return out.select(
        "file_path",
        "ingestion_date",
        F.col("row_count").cast("long").alias("row_count"),
        status.alias("status"),
        message.alias("error_message"),
    )


def tracker_updates(outcomes: DataFrame, manifest: DataFrame, run_id: str, run_ts) -> DataFrame:
    """New tracker rows for this run's outcomes, in tracker schema order."""
    return outcomes.join(manifest.select("file_path", "file_name", "mod_time"), "file_path").select(
        "file_path",
        "file_name",
        F.col("mod_time").alias("modification_time"),
        F.col("row_count").cast("long").alias("row_count"),
        "status",
        F.lit(run_ts).cast("timestamp").alias("ingestion_timestamp"),
        F.lit(run_id).alias("pipeline_run_id"),
    )


def merge_tracker(tracker: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Latest status per path: updated paths take their new row, others stay."""
    if tracker is None:
        return updates
    kept = tracker.join(updates.select("file_path"), "file_path", "left_anti")
    return kept.unionByName(updates.select(*tracker.columns))


def tracker_drift(tracker: DataFrame, listing: DataFrame) -> DataFrame:
    """Tracker rows that no longer match the landing folders.

    SUCCESS rows whose file vanished ('missing') or whose listed time moved
    ('changed'), and rows still STARTED ('stuck').
    """
    listed = listing.select("file_path", F.col("modification_time").alias("listed_time"))
    joined = tracker.join(listed, "file_path", "left")
    drift = (
        F.when(F.col("status") == STARTED, F.lit("stuck"))
        .when((F.col("status") == SUCCESS) & F.col("listed_time").isNull(), F.lit("missing"))
        .when((F.col("status") == SUCCESS) & (F.col("listed_time") != F.col("modification_time")), F.lit("changed"))
    )
    return (
        joined.select(
            "file_path",
            "status",
            drift.alias("drift"),
            F.col("modification_time").alias("tracked_time"),
            "listed_time",
        )
        .filter(F.col("drift").isNotNull())
    )
