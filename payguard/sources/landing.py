"""Landing folders: the file listing and the parsed lines of delivered files.

Two interchangeable forms are supported:

* stored form - a listing table (``file_path, file_name, size_bytes,
  modification_time``) and a lines table (``file_path, line_no`` plus the
  eleven raw fields), as a landing service records them;
* raw form - the folders themselves, listed through the Hadoop file system
  and read with Spark's CSV source.

Both give the same two DataFrames, so everything downstream is shared.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from payguard.schemas import LINE_SCHEMA, LISTING_SCHEMA, RAW_COLUMNS, RAW_SCHEMA


#: The column that keeps the text of a line which does not fit the schema.
CORRUPT_RECORD = "_corrupt_record"


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """A stored landing listing (Parquet)."""
    return spark.read.parquet(path).select(*LISTING_SCHEMA.fieldNames())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored parsed landing lines (Parquet)."""
    return spark.read.parquet(path).select(*LINE_SCHEMA.fieldNames())


def list_folders(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """List each folder non-recursively through the Hadoop file system.

    Only file metadata crosses to the driver (one entry per file); a missing
    folder raises. Zero-byte files are listed too.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    rows = []
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            raise FileNotFoundError(f"landing folder does not exist: {folder}")
        for status in fs.listStatus(path):
            if status.isFile():
                qualified = status.getPath().toString()
                rows.append((qualified, status.getPath().getName(), status.getLen(), status.getModificationTime()))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def read_csv_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read headed CSV files permissively into the lines form.

    Columns bind by position with the fixed raw schema; an unparseable or
    missing field becomes NULL and the line is kept, extra fields are dropped.
    ``line_no`` is the 1-based data line number inside each file. It is
    derived without a per-file shuffle: rows keep file order inside each read
    split, and splits of one file are numbered in file order, so each line's
    number is its offset inside its split plus the lines of the file's
    earlier splits (a small per-split count table joined back; the
    planner broadcasts it only when its measured size allows).
    """
    if not paths:
        return spark.createDataFrame([], LINE_SCHEMA)
    raw = (
        spark.read.schema(RAW_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(paths)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.spark_partition_id().alias("_split"),
            F.monotonically_increasing_id().alias("_pos"),
            *RAW_COLUMNS,
        )
    )
    splits = raw.groupBy("file_path", "_split").agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(splits.select("file_path", "_split", "_first", "_base"), ["file_path", "_split"])
    return numbered.select(
        "file_path",
        (F.col("_base") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        *RAW_COLUMNS,
    )


def read_delivered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``source_file, _corrupt_record`` and the raw fields of every line of headed CSV files.

    A line that has more or fewer fields than the schema, or a field that does
    not fit its type, is kept word for word in ``_corrupt_record``; the fields
    that do fit keep their values beside it. Other lines have NULL there. Text
    may be quoted, with quotes inside it doubled, so an empty text differs from
    a missing one.
    """
    schema = StructType([*RAW_SCHEMA.fields, StructField(CORRUPT_RECORD, StringType())])
    lines = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
        .option("columnPruning", False)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .csv(paths)
    )
    # Spark checks only fields that a query needs. A hash of all, always true here, makes every query need them.
    all_read = F.hash(*RAW_COLUMNS) >= -(1 << 31)
    text = F.when(all_read, F.col(CORRUPT_RECORD)).alias(CORRUPT_RECORD)
    return lines.select(F.col("_metadata.file_path").alias("source_file"), text, *RAW_COLUMNS)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Of :func:`read_delivered_lines` those that do not fit the schema."""
    return lines.filter(F.col(CORRUPT_RECORD).isNotNull())
