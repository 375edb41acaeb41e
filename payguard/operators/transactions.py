"""From landing lines to silver: keys, validation, quarantine, dedupe, scoring.

A *batch* is a DataFrame of lines in bronze shape: the eleven raw fields plus
``transaction_id``, ``source_file``, ``ingestion_date`` and ``line_no``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.functions.features import full_depletion, high_value, risk_score, type_risk
from payguard.functions.keys import key_text, transaction_id
from payguard.functions.rules import Rule, violations
from payguard.schemas import BRONZE_STORED_COLUMNS, RAW_COLUMNS, SILVER_COLUMNS

#: Names that no delivered column has.
VIOLATIONS = "payguard_violations"
ARRIVED = "payguard_arrived"
HELD = "payguard_held"
BLOCKED = "payguard_blocked"
KEY_TEXT = "payguard_key_text"
FAMILIAR = frozenset([*BRONZE_STORED_COLUMNS, *SILVER_COLUMNS, VIOLATIONS, "line_no", ARRIVED])


def new_columns(frame: DataFrame) -> list[str]:
    """Columns that deliveries have gained since the layers were declared; they pass through every layer."""
    return [c for c in frame.columns if c not in FAMILIAR]


def keyed_batch(lines: DataFrame, *others: str) -> DataFrame:
    """Lines (``file_path, line_no, raw..., ingestion_date``) in bronze shape, with ``others`` of their columns."""
    return lines.select(
        *RAW_COLUMNS,
        transaction_id().alias("transaction_id"),
        F.col("file_path").alias("source_file"),
        "ingestion_date",
        "line_no",
        *others,
    )


def with_violations(batch: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add the sorted array of broken rule codes; one projection, no shuffle."""
    return batch.withColumn(VIOLATIONS, violations(rules))


def all_violations(validated: DataFrame) -> DataFrame:
    """One row per (line, broken rule); lines breaking nothing are absent."""
    return validated.select(
        F.col("source_file").alias("file_path"),
        "line_no",
        F.explode(VIOLATIONS).alias("validation_reason"),
    )


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Each distinct invalid line per source file with all its reason codes.

    Identical invalid lines of one file collapse into one row (the key is
    the file plus the eleven raw values); only invalid lines are shuffled,
    and duplicates are pre-combined on the map side.
    """
    invalid = validated.filter(F.size(VIOLATIONS) > 0)
    distinct = invalid.dropDuplicates(["source_file", *RAW_COLUMNS])
    return distinct.select(
        *RAW_COLUMNS,
        "transaction_id",
        "source_file",
        "ingestion_date",
        F.concat_ws(",", VIOLATIONS).alias("validation_reason"),
        *new_columns(validated),
    )


def with_mended_types(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows as a new batch, with their type trimmed and upper-cased and their key made anew.

    ``BLOCKED`` tells rows that still break a rule or share their key with one
    that does; ``HELD`` has the row as it was.
    """
    kept = [c for c in quarantine.columns if c not in ("type", "transaction_id", "validation_reason")]
    mended = quarantine.select(F.struct("*").alias(HELD), F.upper(F.trim("type")).alias("type"), *kept)
    mended = mended.withColumns({"transaction_id": transaction_id(), "line_no": F.lit(0)})
    rejected = rejected_keys(with_violations(mended)).withColumn(BLOCKED, F.lit(True))
    return mended.join(rejected, "transaction_id", "left").withColumn(BLOCKED, F.coalesce(BLOCKED, F.lit(False)))


def rejected_keys(validated: DataFrame) -> DataFrame:
    """Distinct transaction keys carried by at least one invalid line."""
    return validated.filter(F.size(VIOLATIONS) > 0).select("transaction_id").distinct()


def valid_lines(validated: DataFrame) -> DataFrame:
    """Lines whose key no invalid line of the batch shares (repeats kept).

    A valid line that shares its key with an invalid one is dropped and is
    not quarantined either: rejection is per key.
    """
    return validated.join(rejected_keys(validated), "transaction_id", "left_anti")


def _by_key_text(validated: DataFrame, *columns: str) -> DataFrame:
    """The columns of all lines and whether each is ``_broken``; lines with equal keys lie in one partition.

    Few lines share a key. So lines are shuffled as they are: combining them
    before that would sort the whole input of every task, on disk where memory
    is short, to save hardly any of them. Partitions are as small as the
    planner makes them, and nothing but sorting them needs memory.
    """
    broken = (F.size(VIOLATIONS) > 0).alias("_broken")
    return validated.select(*columns, broken).repartition(key_text())


def surviving_lines(validated: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """One line per key among valid lines: the latest delivery wins.

    Latest means the greatest ingestion_date, then the greatest source_file,
    then the greatest line_no, which is exactly the order of a struct that
    starts with those three fields. One aggregation per key takes that
    maximum and notes whether any line of the key is invalid (such keys are
    dropped whole). Lines are scanned and shuffled once. They meet by the text
    of their key, which is hashed only afterwards.

    Lines that differ in a column of ``apart`` belong to different batches,
    each of which is decided by itself.
    """
    survivors = surviving_lines_by_text(validated, apart)
    return survivors.select(F.sha2(KEY_TEXT, 256).alias("transaction_id"), *survivors.drop(KEY_TEXT).columns)


def surviving_lines_by_text(validated: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """:func:`surviving_lines` with the text of their key in ``KEY_TEXT``, by which they lie together, for its hash."""
    others = [c for c in new_columns(validated) if c not in apart]
    line = ["ingestion_date", "source_file", "line_no", *RAW_COLUMNS, *others]
    per_key = _by_key_text(validated, *line, *apart).groupBy(key_text().alias(KEY_TEXT), *apart)
    per_key = per_key.agg(F.max(F.struct(*line)).alias("_winner"), F.max("_broken").alias("_broken"))
    return per_key.filter(~F.col("_broken")).select(KEY_TEXT, *apart, "_winner.*")


def surviving_lines_of_files(validated: DataFrame) -> DataFrame:
    """One line per file and key, as if each file had been refined by itself, with the file's time of arrival.

    As in :func:`surviving_lines`, lines meet by the text of their key. They
    travel on without the key, which :func:`keyed_and_scored` makes anew.
    """
    line = ["line_no", "ingestion_date", *RAW_COLUMNS, *new_columns(validated)]
    of_file = _by_key_text(validated, "source_file", ARRIVED, *line).groupBy("source_file", key_text().alias("_key"))
    of_file = of_file.agg(
        F.max(F.struct(*line)).alias("_line"), F.max(ARRIVED).alias(ARRIVED), F.max("_broken").alias("_broken")
    )
    return of_file.filter(~F.col("_broken")).select("source_file", ARRIVED, "_line.*")


def last_to_arrive(of_files: DataFrame) -> DataFrame:
    """One line per key from :func:`surviving_lines_of_files`: that of the file that arrived last, then by path.

    So the result does not depend on how many files come at once.
    """
    line = F.struct(ARRIVED, "source_file", *[c for c in of_files.columns if c not in (ARRIVED, "source_file")])
    latest = of_files.groupBy(key_text().alias("_key")).agg(F.max(line).alias("_latest"))
    return latest.select("_latest.*").drop(ARRIVED)


def scored_transactions(survivors: DataFrame) -> DataFrame:
    """Standardize, enrich and risk-score surviving lines into silver rows."""
    standardized = survivors.select(
        "transaction_id",
        "step",
        F.upper("type").alias("transaction_type"),
        "amount",
        F.col("nameOrig").alias("sender_id"),
        "oldbalanceOrg",
        "newbalanceOrig",
        F.col("nameDest").alias("receiver_id"),
        "oldbalanceDest",
        "newbalanceDest",
        F.col("isFraud").cast("int").alias("isFraud"),
        F.col("isFlaggedFraud").cast("int").alias("isFlaggedFraud"),
        "source_file",
        "ingestion_date",
        *new_columns(survivors),
    )
    enriched = standardized.withColumns(
        {
            "sender_balance_diff": F.col("oldbalanceOrg") - F.col("newbalanceOrig"),
            "receiver_balance_diff": F.col("newbalanceDest") - F.col("oldbalanceDest"),
            "is_full_depletion": full_depletion(),
            "is_high_value": high_value(),
            "type_risk": type_risk(),
        }
    )
    return enriched.withColumn("risk_score", risk_score()).select(*SILVER_COLUMNS, *new_columns(survivors))


def keyed_and_scored(survivors: DataFrame) -> DataFrame:
    """:func:`scored_transactions` of lines that travelled without their key."""
    return scored_transactions(survivors.withColumn("transaction_id", transaction_id()))


def refine(batch: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Batch in bronze shape -> scored silver rows (validation, rejection, dedupe)."""
    return scored_transactions(surviving_lines(with_violations(batch, rules)))
