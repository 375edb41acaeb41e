"""The layers as pure DataFrame compositions over a landing source."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from payguard.operators import files as file_ops
from payguard.operators import transactions as txn
from payguard.operators.summary import daily_summary
from payguard.sources import landing


@dataclass(frozen=True)
class Landing:
    """A landing area in stored form: the listing and the parsed lines."""

    listing: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, listing_path: str, lines_path: str) -> "Landing":
        return cls(landing.read_listing(spark, listing_path), landing.read_lines(spark, lines_path))

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """``landing_files`` and ``payment_lines`` Parquet tables in one folder."""
        return cls.from_tables(
            spark,
            os.path.join(data_dir, "landing_files.parquet"),
            os.path.join(data_dir, "payment_lines.parquet"),
        )

    def lines_for(self, files: DataFrame) -> DataFrame:
        """Lines of the files whose ``file_path`` is given."""
        return self.lines.join(files.select("file_path"), "file_path", "left_semi")

    def accepted_batch(self) -> DataFrame:
        """All lines of accepted files in bronze shape (keyed, dated)."""
        return txn.keyed_batch(file_ops.accepted_lines(self.lines, self.listing))

    def validated_batch(self) -> DataFrame:
        return txn.with_violations(self.accepted_batch())

    def silver(self) -> DataFrame:
        """Scored transactions over every accepted line, as one batch."""
        return txn.refine(self.accepted_batch())

    def gold(self) -> DataFrame:
        return daily_summary(self.silver())


@dataclass(frozen=True)
class CsvLanding:
    """A landing area in raw form: folders of headed CSV files."""

    spark: SparkSession
    folders: tuple

    @property
    def listing(self) -> DataFrame:
        return landing.list_folders(self.spark, self.folders)

    def lines_for(self, files: DataFrame) -> DataFrame:
        """Lines of the given files; Spark's CSV reader takes their paths as a list."""
        return landing.read_csv_lines(self.spark, [r.file_path for r in files.select("file_path").collect()])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
