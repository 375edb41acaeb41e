"""Feature and risk-score expressions over standardized transactions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_VALUE_THRESHOLD = 200000.0
RISKY_TYPES = ["TRANSFER", "CASH_OUT"]

# Weights of the triage score: fraud label, sender flag, high value,
# full depletion, and the points a risky type adds.
FRAUD_WEIGHT = 5
FLAG_WEIGHT = 4
HIGH_VALUE_WEIGHT = 2
DEPLETION_WEIGHT = 2
RISKY_TYPE_POINTS = 2


def full_depletion() -> Column:
    """1 when the payer ends at balance 0 (even if it began at 0), else 0."""
    return F.when(F.col("newbalanceOrig") == 0, 1).otherwise(0)


def high_value(threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """1 when amount is strictly above the threshold (NaN counts as above)."""
    return F.when(F.col("amount") > threshold, 1).otherwise(0)


def type_risk() -> Column:
    return F.when(F.col("transaction_type").isin(*RISKY_TYPES), RISKY_TYPE_POINTS).otherwise(0)


def risk_score() -> Column:
    """Triage score 0..15; NULL when either label is NULL.

    It includes the labels themselves, so it ranks known and flagged cases
    for review rather than predicting fraud.
    """
    return (
        FRAUD_WEIGHT * F.col("isFraud")
        + FLAG_WEIGHT * F.col("isFlaggedFraud")
        + HIGH_VALUE_WEIGHT * F.col("is_high_value")
        + DEPLETION_WEIGHT * F.col("is_full_depletion")
        + F.col("type_risk")
    ).cast("int")
