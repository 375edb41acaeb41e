"""The deterministic transaction key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"


def transaction_id(
    step: str = "step",
    type_: str = "type",
    amount: str = "amount",
    sender: str = "nameOrig",
    receiver: str = "nameDest",
) -> Column:
    """Lower-case hex SHA-256 of ``step||type||amount||nameOrig||nameDest``.

    NULL parts are skipped rather than left empty (``concat_ws`` semantics).
    ``amount`` prints as Java's ``Double.toString`` (``100.0``, ``1.0E7``,
    ``NaN``), which is exactly Spark's double-to-string cast, so keys stay
    compatible with tables keyed by earlier loads. Balances, labels, file and
    date are not part of the key: distinct lines can share one.
    """
    return F.sha2(key_text(step, type_, amount, sender, receiver), 256)


def key_text(
    step: str = "step",
    type_: str = "type",
    amount: str = "amount",
    sender: str = "nameOrig",
    receiver: str = "nameDest",
) -> Column:
    """The text that :func:`transaction_id` hashes. Beside the fields it repeats it compresses well, as the hash does not."""
    return F.concat_ws(
        KEY_SEPARATOR,
        F.col(step).cast("string"),
        F.col(type_),
        F.col(amount).cast("string"),
        F.col(sender),
        F.col(receiver),
    )
