"""Validation rules for raw payment lines.

A rule is a reason code plus the Column that is true when a line breaks it.
NULL operands make the predicate NULL, which breaks no rule; NaN compares
greater than every number in Spark, so a NaN amount or balance breaks none
either.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from payguard.schemas import BALANCE_COLUMNS

# Transaction types a line may carry, compared exactly (case and blanks count).
VALID_TYPES = ["PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT", "CASH_IN"]

# Reason codes written to quarantine.
INVALID_AMOUNT = "INVALID_AMOUNT"
MISSING_REQUIRED_FIELDS = "MISSING_REQUIRED_FIELDS"
NEGATIVE_OR_INVALID_BALANCE = "NEGATIVE_OR_INVALID_BALANCE"
INVALID_TRANSACTION_TYPE = "INVALID_TRANSACTION_TYPE"


class Rule(NamedTuple):
    code: str
    broken: Column


def invalid_amount() -> Rule:
    return Rule(INVALID_AMOUNT, F.col("amount") <= 0)


def missing_required_fields() -> Rule:
    broken = F.col("step").isNull() | F.col("nameOrig").isNull() | F.col("nameDest").isNull()
    return Rule(MISSING_REQUIRED_FIELDS, broken)


def negative_balance() -> Rule:
    broken = F.lit(False)
    for name in BALANCE_COLUMNS:
        broken = broken | (F.col(name) < 0)
    return Rule(NEGATIVE_OR_INVALID_BALANCE, broken)


def invalid_transaction_type(valid_types: Sequence[str] = VALID_TYPES) -> Rule:
    return Rule(INVALID_TRANSACTION_TYPE, F.col("type").isNotNull() & ~F.col("type").isin(*valid_types))


def default_rules() -> list[Rule]:
    """The four standard rules, in alphabetical order of their codes."""
    return sorted(
        [invalid_amount(), missing_required_fields(), negative_balance(), invalid_transaction_type()],
        key=lambda rule: rule.code,
    )



def violations(rules: Sequence[Rule] | None = None) -> Column:
    """Array of the codes of every rule a row breaks, sorted, empty if none.

    All rules are evaluated in one projection, so validating a batch is a
    single scan with no shuffle. The array is a concatenation of one-element
    or empty arrays in code order, which stays inside generated code (no
    per-row lambda).
    """
    rules = sorted(default_rules() if rules is None else list(rules), key=lambda rule: rule.code)
    none = F.array().cast("array<string>")
    parts = [F.when(F.coalesce(rule.broken, F.lit(False)), F.array(F.lit(rule.code))).otherwise(none) for rule in rules]
    return F.concat(*parts)
