"""Stored table layers on Parquet, addressed by path.

Writes use Spark's own save modes: appends, dynamic partition overwrite to
replace only the partitions an upsert touches, and a static partition
overwrite with no rows for a touched partition that ends up empty. A table
that is replaced as a whole is one partition. A dynamic overwrite writes all
new files before it removes old ones, so a failed write leaves the table as it
was. The engine assumes one writer per table at a time.
"""

import datetime
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.schemas import MARK_SCHEMA

BRONZE = "bronze"
QUARANTINE = "quarantine"
SILVER = "silver"
GOLD = "gold"
TRACKER = "file_tracker"
SILVER_MARK = "silver_mark"
GOLD_MARK = "gold_mark"
SILVER_MOVES = "silver_moves"
METRICS = "dq_metrics"
AUDIT = "audit_log"

#: The partition column of tables that are replaced as a whole.
WHOLE = "payguard_whole"
#: Keys are random hexadecimal digits, which the default codec leaves at their full length.
CODEC = "zstd"
#: Rows of one partition value that a task should hold, on average, to write them as a file of some megabytes.
ROWS_TOGETHER = 50_000
#: Files that a task may write at once. Beyond that it sorts its other rows by partition first.
OPEN_FILES = 64
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)


@dataclass(frozen=True)
class Warehouse:
    """Locations of the layer tables under one root (any Hadoop URI)."""

    root: str

    def path(self, name: str) -> str:
        return self.root.rstrip("/") + "/" + name


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system it lies in."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one data file."""
    fs, jpath = hadoop_path(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def read_table(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame | None:
    """The table at ``path``, or None when it does not exist yet.

    Only a missing table means "no state"; any other error propagates.
    Schemas of all files are merged, so columns added by later appends read
    as NULL in older rows.
    """
    if not table_exists(spark, path):
        return None
    return spark.read.option("mergeSchema", merge_schema).parquet(path).drop(WHOLE)


def append(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    gathered: bool = False,
) -> None:
    """Add rows; those of a partition are gathered first, so that it gets few files.

    ``finish`` adds columns once the rows are gathered, so that they need not be shuffled.
    ``gathered`` rows lie together by partition already and are not shuffled.
    """
    if partition_by and not gathered:
        df = df.hint("rebalance", partition_by)
    writer = (finish(df) if finish else df).write.mode("append").option("compression", CODEC)
    with _unsorted_writes(df.sparkSession):
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write the files of several partitions side by side, for the length of a block.

    Otherwise each task sorts all its rows by partition first, on disk where memory is short.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def lie_together(df: DataFrame, partition_by: str) -> bool:
    """True when tasks hold so many rows of each partition value that gathering them would save few files."""
    held = df.select(partition_by, F.spark_partition_id().alias("_task")).groupBy("_task", partition_by).count()
    return (held.agg(F.avg("count")).first()[0] or 0) >= ROWS_TOGETHER


def overwrite(df: DataFrame, path: str, partition_by: str = WHOLE) -> None:
    """Replace all rows of a table; the old ones stay until the new ones are written."""
    spark = df.sparkSession
    if partition_by == WHOLE:
        df = df.withColumn(WHOLE, F.lit(0))
    if not table_exists(spark, path):
        append(df, path, partition_by)
        return
    before = [r[0] for r in spark.read.parquet(path).select(partition_by).distinct().collect()]
    replace_partitions(spark, df, path, partition_by, before)


def replace_partitions(
    spark: SparkSession,
    contents: DataFrame,
    path: str,
    partition_by: str,
    touched: list,
    filled: list | None = None,
    gathered: bool = False,
) -> None:
    """Make the ``touched`` partitions hold exactly ``contents``' rows.

    Partitions present in ``contents`` are replaced by a dynamic partition
    overwrite (other partitions stay untouched); touched partitions with no
    rows left are emptied by a static partition overwrite of no rows.
    ``contents`` may read from the table itself: Spark reads the old files
    before it commits the new ones. ``filled`` names partitions that are known
    to have rows, so that only the others are looked for. ``gathered`` is that of
    :func:`append`.
    """
    # Asked before the write, which leaves partitions without new rows as they were.
    present = set(filled or [])
    asked = [value for value in touched if value not in present]
    if asked:
        some = contents.filter(F.col(partition_by).isin(asked)).select(partition_by)
        present |= {r[0] for r in some.distinct().collect()}
    writer = (
        (contents if gathered else contents.hint("rebalance", partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", CODEC)
        .partitionBy(partition_by)
    )
    with _unsorted_writes(spark):
        writer.parquet(path)
    emptied = [value for value in touched if value not in present]
    if emptied:
        empty_partitions(spark, path, partition_by, emptied)


def empty_partitions(spark: SparkSession, path: str, partition_by: str, values: list) -> None:
    """Remove all rows of the given partitions through Spark's INSERT OVERWRITE."""
    name = f"payguard_target_{uuid.uuid4().hex}"
    view = f"payguard_no_rows_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    try:
        spark.createDataFrame([], spark.table(name).drop(partition_by).schema).createOrReplaceTempView(view)
        for value in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_by}` = '{value}') SELECT * FROM {view}")
    finally:
        # The table is external: dropping it forgets the name, not the data.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(view)


def replace_rows_of_sources(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    sources: DataFrame,
    partition_by: str = "ingestion_date",
    source_column: str = "source_file",
    finish: Callable[[DataFrame], DataFrame] | None = None,
    gathered: bool = False,
) -> None:
    """Append ``rows``, first dropping rows an earlier attempt wrote for the files of ``sources``.

    Makes per-file loads repeatable: a retry after a stop replaces what the
    stopped attempt left. Only the partitions the new rows fall in are
    searched, and only they are rewritten when an earlier attempt's rows are
    found; otherwise this is a plain append. ``finish`` and ``gathered``
    are those of :func:`append`.
    """
    existing = read_table(spark, path)
    dates = [r[0] for r in rows.select(partition_by).distinct().collect()]
    stale = []
    if existing is not None and dates:
        earlier = existing.filter(F.col(partition_by).isin(dates)).join(sources, source_column, "left_semi")
        stale = [r[0] for r in earlier.select(partition_by).distinct().collect()]
    if not stale:
        append(rows, path, partition_by, finish, gathered)
        return
    kept = existing.filter(F.col(partition_by).isin(stale)).join(sources, source_column, "left_anti")
    fresh = rows.filter(F.col(partition_by).isin(stale))
    fresh = fresh if gathered else fresh.hint("rebalance", partition_by)
    fresh = finish(fresh) if finish else fresh
    contents = kept.hint("rebalance", partition_by).unionByName(fresh, allowMissingColumns=True)
    replace_partitions(spark, contents, path, partition_by, stale, gathered=True)
    append(rows.filter(~F.col(partition_by).isin(stale)), path, partition_by, finish, gathered)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder, cutting its lineage."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(directory)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` as compressed columns in the session's checkpoint folder, cutting its lineage.

    It takes a fraction of a checkpoint's space, and the planner knows its size,
    so that joins with small results broadcast them.
    """
    return _stored_at(df, scratch_root(df.sparkSession, "payguard-stored"))


@contextmanager
def briefly_stored(df: DataFrame) -> Iterator[DataFrame]:
    """:func:`stored` for the length of a block; its files are removed after that."""
    path = scratch_root(df.sparkSession, "payguard-brief")
    try:
        yield _stored_at(df, path)
    finally:
        fs, jpath = hadoop_path(df.sparkSession, path)
        fs.delete(jpath, True)


def _stored_at(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_mark(spark: SparkSession, path: str):
    """The stored incremental mark, or None when no mark was written yet."""
    table = read_table(spark, path)
    if table is None:
        return None
    return utc(table.agg(F.unix_micros(F.max("last_processed_timestamp"))).first()[0])


def utc(micros: int | None) -> datetime.datetime | None:
    """A moment with its zone from microseconds since 1970, whatever zone the process runs in."""
    return None if micros is None else EPOCH + datetime.timedelta(microseconds=micros)


def write_mark(spark: SparkSession, path: str, value) -> None:
    """Overwrite the one-row mark table."""
    overwrite(spark.createDataFrame([(value,)], MARK_SCHEMA), path)


def scratch_root(spark: SparkSession, prefix: str = "payguard") -> str:
    """A new folder name under the session's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return os.path.join(base, f"{prefix}-{uuid.uuid4().hex}")
