"""Declared schemas of every table the engine reads or writes.

Column names and reason codes are the data contract shared with existing
tables, so they keep their historical spelling (``oldbalanceOrg`` but
``newbalanceOrig``).
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven fields of a raw payment line, in file order.
RAW_COLUMNS = [
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
]

BALANCE_COLUMNS = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]

RAW_SCHEMA = StructType(
    [
        StructField("step", IntegerType()),
        StructField("type", StringType()),
        StructField("amount", DoubleType()),
        StructField("nameOrig", StringType()),
        StructField("oldbalanceOrg", DoubleType()),
        StructField("newbalanceOrig", DoubleType()),
        StructField("nameDest", StringType()),
        StructField("oldbalanceDest", DoubleType()),
        StructField("newbalanceDest", DoubleType()),
        StructField("isFraud", IntegerType()),
        StructField("isFlaggedFraud", IntegerType()),
    ]
)

# A parsed landing line: where it came from plus the raw fields.
LINE_SCHEMA = StructType(
    [StructField("file_path", StringType()), StructField("line_no", IntegerType())]
    + RAW_SCHEMA.fields
)

LISTING_SCHEMA = StructType(
    [
        StructField("file_path", StringType(), False),
        StructField("file_name", StringType(), False),
        StructField("size_bytes", LongType(), False),
        StructField("modification_time", LongType(), False),
    ]
)

LINEAGE_COLUMNS = [
    "transaction_id",
    "ingestion_timestamp",
    "processing_timestamp",
    "source_file",
    "ingestion_date",
]

BRONZE_COLUMNS = RAW_COLUMNS + LINEAGE_COLUMNS
# Bronze additionally stores the line number inside the source file; it
# breaks ties between deliveries of one key in one file.
BRONZE_STORED_COLUMNS = BRONZE_COLUMNS + ["line_no"]

QUARANTINE_COLUMNS = RAW_COLUMNS + [
    "transaction_id",
    "source_file",
    "ingestion_date",
    "validation_reason",
]

SILVER_COLUMNS = [
    "transaction_id",
    "step",
    "transaction_type",
    "amount",
    "sender_id",
    "oldbalanceOrg",
    "newbalanceOrig",
    "receiver_id",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
    "source_file",
    "ingestion_date",
    "sender_balance_diff",
    "receiver_balance_diff",
    "is_full_depletion",
    "is_high_value",
    "type_risk",
    "risk_score",
]
SILVER_STORED_COLUMNS = SILVER_COLUMNS + ["silver_processing_timestamp"]

GOLD_MEASURES = [
    "total_transactions",
    "unique_senders",
    "unique_receivers",
    "total_frauds",
    "total_flagged_frauds",
    "fraud_rate",
    "total_transaction_value",
    "fraud_amount",
    "avg_fraud_amount",
    "high_value_txns",
    "full_depletion_events",
    "cash_out_count",
    "transfer_count",
    "avg_risk_score",
    "max_risk_score",
]
GOLD_COLUMNS = ["ingestion_date"] + GOLD_MEASURES + ["fraud_ratio_percent", "year_month"]
GOLD_STORED_COLUMNS = GOLD_COLUMNS + ["gold_processed_timestamp"]

TRACKER_SCHEMA = StructType(
    [
        StructField("file_path", StringType(), False),
        StructField("file_name", StringType(), False),
        StructField("modification_time", LongType(), False),
        StructField("row_count", LongType()),
        StructField("status", StringType(), False),
        StructField("ingestion_timestamp", TimestampType(), False),
        StructField("pipeline_run_id", StringType(), False),
    ]
)

MARK_SCHEMA = StructType([StructField("last_processed_timestamp", TimestampType())])

METRICS_SCHEMA = StructType(
    [
        StructField("pipeline_run_id", StringType(), False),
        StructField("total_records", LongType(), False),
        StructField("valid_records", LongType()),
        StructField("invalid_records", LongType()),
        StructField("failure_rate", DoubleType()),
        StructField("aggregated_records", LongType()),
        StructField("metric_type", StringType(), False),
        StructField("created_timestamp", TimestampType(), False),
    ]
)

AUDIT_SCHEMA = StructType(
    [
        StructField("pipeline_name", StringType()),
        StructField("layer", StringType()),
        StructField("run_id", StringType()),
        StructField("status", StringType()),
        StructField("records_processed", LongType()),
        StructField("error_message", StringType()),
        StructField("audit_timestamp", TimestampType()),
    ]
)

__all__ = [name for name in dir() if name.isupper()] + [
    "DateType",
    "DoubleType",
    "IntegerType",
    "LongType",
    "StringType",
]
