"""Column expressions shared by the operators (all JVM-side built-ins)."""

from payguard.functions.features import (
    full_depletion,
    high_value,
    risk_score,
    type_risk,
)
from payguard.functions.filenames import file_date, is_listed_data_file
from payguard.functions.keys import transaction_id
from payguard.functions.rules import VALID_TYPES, Rule, default_rules, violations

__all__ = [
    "Rule",
    "VALID_TYPES",
    "default_rules",
    "file_date",
    "full_depletion",
    "high_value",
    "is_listed_data_file",
    "risk_score",
    "transaction_id",
    "type_risk",
    "violations",
]
