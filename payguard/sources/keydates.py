"""Which partitions hold the rows of a key: an index of silver's keys and dates.

An upsert has to find the rows its keys replace, which may stand under any
date. The index is bucketed by key, so only the keys looked for are shuffled,
never the index or silver itself. It gains the keys of each batch before silver
does. So it may name a date that a key has left or never reached, but it never
misses one, whenever a run stops. Keys are kept as 64-bit hashes: two that share
a hash only make it name a date too many.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.sources.tables import Warehouse, hadoop_path

KEY, HASH, DATE = "transaction_id", "key_hash", "ingestion_date"
NAME = "silver_key_hashes"


def _folder(spark: SparkSession, wh: Warehouse) -> tuple[str, int] | None:
    """The folder of the index and its number of buckets, which the folder's name ends with."""
    fs, pattern = hadoop_path(spark, wh.path(f"{NAME}_*"))
    for found in fs.globStatus(pattern) or []:
        path = found.getPath().toString()
        return path, int(path.rsplit("_", 1)[1])
    return None


@contextmanager
def _bucketed(spark: SparkSession, path: str, buckets: int) -> Iterator[str]:
    """The index as a table of the session's catalog. It is external: dropping it forgets the name, not the data."""
    name = f"{NAME}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} ({HASH} BIGINT, {DATE} DATE) USING parquet "
        f"CLUSTERED BY ({HASH}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def exists(spark: SparkSession, wh: Warehouse) -> bool:
    """True once a first writing of the index has ended; a part of it could miss keys."""
    folder = _folder(spark, wh)
    if folder is None:
        return False
    fs, done = hadoop_path(spark, f"{folder[0]}/_SUCCESS")
    return fs.exists(done)


def record(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> None:
    """Note the keys and dates of rows that are about to enter silver.

    The first call fixes the number of buckets, as many as the session's
    shuffle partitions, so set that to suit the size of silver.
    """
    folder = _folder(spark, wh)
    if folder is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        folder = wh.path(f"{NAME}_{buckets}"), buckets
    with _bucketed(spark, *folder) as name:
        rows.select(F.xxhash64(KEY).alias(HASH), DATE).repartition(folder[1], HASH).write.insertInto(name)


def rows_of(spark: SparkSession, table: str, keys: DataFrame) -> DataFrame:
    """The index rows of some keys."""
    return spark.table(table).join(keys.select(F.xxhash64(KEY).alias(HASH)), HASH, "left_semi")


def dates_of(spark: SparkSession, wh: Warehouse, keys: DataFrame) -> list:
    """All dates under which silver may hold one of the keys."""
    with _bucketed(spark, *_folder(spark, wh)) as name:
        return [r[0] for r in rows_of(spark, name, keys).select(DATE).distinct().collect()]
