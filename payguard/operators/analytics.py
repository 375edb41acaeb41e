"""Analytics over the landing lines, silver and gold.

All are single-pass aggregations or small windows over already-aggregated
rows; group keys that can be hot (a merchant, a date) are combined on the
map side before any shuffle.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.functions.features import HIGH_VALUE_THRESHOLD, RISKY_TYPES
from payguard.operators import files as file_ops
from payguard.operators import transactions as txn
from payguard.operators.transactions import VIOLATIONS
from payguard.schemas import RAW_COLUMNS

# Simulated time: step 1 is the first hour of this date.
SIMULATION_START = datetime.date(2024, 3, 1)
TRANSFER_CASH_OUT_WINDOW = 24


def _fraud_amount() -> F.Column:
    return F.when(F.col("isFraud") == 1, F.col("amount")).otherwise(F.lit(0.0))


def quarantine_by_reason_day(quarantine: DataFrame) -> DataFrame:
    """Quarantine rows per file date and reason code (a row counts per code)."""
    codes = quarantine.select("ingestion_date", F.explode(F.split("validation_reason", ",")).alias("validation_reason"))
    return codes.groupBy("ingestion_date", "validation_reason").agg(F.count(F.lit(1)).alias("rows"))


def file_quality(validated: DataFrame) -> DataFrame:
    """Per accepted file: lines, invalid lines (repeats count), rate, distinct keys."""
    per_file = validated.groupBy(F.col("source_file").alias("file_path"), "ingestion_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.size(VIOLATIONS) > 0, 1)).alias("invalid_lines"),
        F.countDistinct("transaction_id").alias("distinct_keys"),
    )
    return per_file.select(
        "file_path",
        "ingestion_date",
        "lines",
        "invalid_lines",
        (F.col("invalid_lines") / F.col("lines")).alias("failure_rate"),
        "distinct_keys",
    )


def duplicate_deliveries(batch: DataFrame) -> DataFrame:
    """Keys delivered on two or more accepted lines, and whether all copies agree.

    Lines agree when their 64-bit content hashes do. Numbers of fixed width
    let Spark aggregate by hash, where comparing text would sort every line.
    """
    content = _content_hash(batch)
    same = F.min(content) == F.max(content)
    per_key = batch.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("source_file").alias("files"),
        F.min("ingestion_date").alias("first_date"),
        F.max("ingestion_date").alias("last_date"),
        same.alias("same_content"),
    )
    return per_key.filter(F.col("lines") >= 2)


def _content_hash(batch: DataFrame) -> F.Column:
    """A hash of the raw fields in which a missing value counts too, and 0.0 equals -0.0."""
    doubles = {f.name for f in batch.schema if f.dataType.simpleString() == "double"}
    values = [F.col(c) + F.lit(0.0) if c in doubles else F.col(c) for c in RAW_COLUMNS]
    return F.xxhash64(*[part for v in values for part in (v.isNull(), v)])


def late_lines(batch: DataFrame, start: datetime.date = SIMULATION_START) -> DataFrame:
    """Lines per file date and lag in days between simulated day and file date."""
    event_date = F.date_add(F.lit(start), F.floor((F.col("step") - 1) / 24).cast("int"))
    lagged = batch.filter(F.col("step").isNotNull()).select(
        "ingestion_date", F.datediff("ingestion_date", event_date).alias("lag_days")
    )
    return lagged.groupBy("ingestion_date", "lag_days").agg(F.count(F.lit(1)).alias("lines"))


def flag_confusion(silver: DataFrame) -> DataFrame:
    """Daily confusion counts of the sender's flag against the fraud label."""
    labelled = silver.filter(F.col("isFraud").isNotNull() & F.col("isFlaggedFraud").isNotNull())
    flagged = F.col("isFlaggedFraud") == 1
    fraud = F.col("isFraud") == 1
    counts = labelled.groupBy("ingestion_date").agg(
        F.count(F.when(flagged & fraud, 1)).alias("tp"),
        F.count(F.when(flagged & ~fraud, 1)).alias("fp"),
        F.count(F.when(~flagged & fraud, 1)).alias("fn"),
        F.count(F.when(~flagged & ~fraud, 1)).alias("tn"),
    )
    return counts.withColumns(
        {
            "precision": F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")),
            "recall": F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")),
        }
    )


def fraud_by_type_day(silver: DataFrame) -> DataFrame:
    """Fraud counts and amounts per date and type, plus one total row per date.

    Totals are summed from the detail rows (one row per date and type), not
    from a second pass over silver.
    """
    detail = silver.groupBy("ingestion_date", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("isFraud").cast("long").alias("frauds"),
        F.sum("amount").alias("amount"),
        F.sum(_fraud_amount()).alias("fraud_amount"),
    )
    totals = detail.groupBy("ingestion_date").agg(
        F.sum("transactions").cast("long").alias("transactions"),
        F.sum("frauds").cast("long").alias("frauds"),
        F.sum("amount").alias("amount"),
        F.sum("fraud_amount").alias("fraud_amount"),
    )
    columns = ["ingestion_date", "transaction_type", "is_total", "transactions", "frauds", "amount", "fraud_amount"]
    return detail.withColumn("is_total", F.lit(False)).select(*columns).unionByName(
        totals.withColumns({"transaction_type": F.lit(None).cast("string"), "is_total": F.lit(True)}).select(*columns)
    )


def rolling_fraud_rate(gold: DataFrame, days: int = 7) -> DataFrame:
    """Trailing fraud rate over gold rows dated in [d - days + 1, d].

    Gold holds one row per day, so the ordered window is tiny.
    """
    window = Window.orderBy(F.unix_date("ingestion_date")).rangeBetween(-(days - 1), 0)
    return gold.select(
        "ingestion_date",
        F.count(F.lit(1)).over(window).alias("days_in_window"),
        F.sum("total_transactions").over(window).cast("long").alias("window_transactions"),
        F.sum("total_frauds").over(window).cast("long").alias("window_frauds"),
    ).withColumn(
        "window_fraud_rate", F.try_divide(F.col("window_frauds").cast("double"), F.col("window_transactions"))
    )


def day_over_day(gold: DataFrame) -> DataFrame:
    """Change in volume and fraud amount against the previous gold day."""
    previous = Window.orderBy("ingestion_date")
    return gold.select(
        "ingestion_date",
        F.lag("ingestion_date").over(previous).alias("prev_date"),
        (F.col("total_transactions") - F.lag("total_transactions").over(previous)).alias("txn_change"),
        (F.col("fraud_amount") - F.lag("fraud_amount").over(previous)).alias("fraud_amount_change"),
    )


def sender_day_velocity(silver: DataFrame) -> DataFrame:
    return silver.groupBy("sender_id", "ingestion_date").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").alias("amount"),
        F.countDistinct("receiver_id").alias("receivers"),
        F.max("amount").alias("max_amount"),
    )


def receiver_fan_in(silver: DataFrame, limit: int = 100) -> DataFrame:
    """Receivers with the most distinct senders (top ``limit``)."""
    per_receiver = silver.groupBy("receiver_id").agg(
        F.countDistinct("sender_id").alias("senders"),
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").alias("amount"),
        F.sum("isFraud").cast("long").alias("frauds"),
    )
    return per_receiver.orderBy(F.col("senders").desc(), F.col("txns").desc(), F.col("receiver_id")).limit(limit)


def transfer_then_cash_out(silver: DataFrame, max_gap: int = TRANSFER_CASH_OUT_WINDOW) -> DataFrame:
    """Transfers whose receiver cashes out the same amount within ``max_gap`` steps.

    The join key is the account, the amount and a band of ``max_gap`` steps.
    A transfer looks into the one or two bands its window touches, so even an
    account with a standing amount meets only cash-outs of about that time.
    """

    def band(step: F.Column) -> F.Column:
        return F.floor(step / max_gap)

    transfers = silver.filter((F.col("transaction_type") == "TRANSFER") & F.col("amount").isNotNull()).select(
        F.col("transaction_id").alias("transfer_id"),
        F.col("receiver_id").alias("account_id"),
        "amount",
        F.col("step").alias("t_step"),
        F.col("isFraud").alias("transfer_fraud"),
        F.explode(F.array_distinct(F.array(band(F.col("step") + 1), band(F.col("step") + max_gap)))).alias("band"),
    )
    cash_outs = silver.filter((F.col("transaction_type") == "CASH_OUT") & F.col("amount").isNotNull()).select(
        F.col("transaction_id").alias("cash_out_id"),
        F.col("sender_id").alias("account_id"),
        "amount",
        F.col("step").alias("c_step"),
        F.col("isFraud").alias("cash_out_fraud"),
        band(F.col("step")).alias("band"),
    )
    pairs = transfers.join(cash_outs, ["account_id", "amount", "band"]).withColumn(
        "step_gap", F.col("c_step") - F.col("t_step")
    )
    return pairs.filter((F.col("step_gap") > 0) & (F.col("step_gap") <= max_gap)).select(
        "transfer_id", "cash_out_id", "account_id", "step_gap", "amount", "transfer_fraud", "cash_out_fraud"
    )


def balance_reconciliation(silver: DataFrame) -> DataFrame:
    """How far reported balances miss the amount moved, per transaction."""
    return silver.filter(F.col("amount").isNotNull()).select(
        "transaction_id",
        "transaction_type",
        (F.col("oldbalanceOrg") - F.col("amount") - F.col("newbalanceOrig")).alias("orig_error"),
        (F.col("oldbalanceDest") + F.col("amount") - F.col("newbalanceDest")).alias("dest_error"),
    )


def risk_score_histogram(silver: DataFrame) -> DataFrame:
    """Silver rows per date and score, with the score's share of the date."""
    buckets = silver.groupBy("ingestion_date", "risk_score").agg(F.count(F.lit(1)).alias("rows"))
    per_date = Window.partitionBy("ingestion_date")
    return buckets.withColumn("share", F.col("rows") / F.sum("rows").over(per_date))


def month_summary(silver: DataFrame) -> DataFrame:
    """Monthly totals with distinct accounts counted over the whole month."""
    return silver.groupBy(F.date_format("ingestion_date", "yyyy_MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("isFraud").cast("long").alias("frauds"),
        F.sum("amount").alias("amount"),
        F.sum(_fraud_amount()).alias("fraud_amount"),
        F.countDistinct("sender_id").alias("unique_senders"),
        F.countDistinct("receiver_id").alias("unique_receivers"),
    )


def fraud_senders(silver: DataFrame, min_frauds: int = 2) -> DataFrame:
    """Senders of at least ``min_frauds`` fraudulent transactions."""
    per_sender = (
        silver.filter(F.col("isFraud") == 1)
        .groupBy("sender_id")
        .agg(
            F.count(F.lit(1)).alias("frauds"),
            F.sum("amount").alias("fraud_amount"),
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
        )
    )
    return per_sender.filter(F.col("frauds") >= min_frauds)


def new_senders_per_day(silver: DataFrame) -> DataFrame:
    """Senders seen for the first time per date, against active senders.

    Silver is read once. The window holds one row for each date of a sender;
    rows without a sender only keep their date in the result.
    """
    pairs = silver.select("sender_id", "ingestion_date").distinct()
    first = F.min("ingestion_date").over(Window.partitionBy("sender_id"))
    known = F.col("sender_id").isNotNull()
    return pairs.withColumn("first", first).groupBy("ingestion_date").agg(
        F.count_if(known & (F.col("first") == F.col("ingestion_date"))).alias("new_senders"),
        F.count("sender_id").alias("active_senders"),
    )


def line_accounting(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """One row a file: its delivered lines, each counted in exactly one further column.

    A line is ``not_loaded`` with its file, ``invalid`` by itself,
    ``rejected`` for an invalid line of the same key, ``superseded`` by
    another delivery of the key, or ``in_silver``.
    """
    validated = txn.with_violations(txn.keyed_batch(file_ops.accepted_lines(lines, listing)))
    place = F.struct("ingestion_date", "source_file", "line_no")
    marked = validated.select("transaction_id", place.alias("place"), (F.size(txn.VIOLATIONS) > 0).alias("broken"))
    of_key = marked.groupBy("transaction_id").agg(F.max("place").alias("survivor"), F.max("broken").alias("key_broken"))
    fate = (
        F.when(F.col("broken"), "invalid")
        .when(F.col("key_broken"), "rejected")
        .when(F.col("place") == F.col("survivor"), "in_silver")
        .otherwise("superseded")
    )
    fates = marked.join(of_key, "transaction_id").groupBy(F.col("place.source_file").alias("file_path"))
    names = ["invalid", "rejected", "superseded", "in_silver"]
    fates = fates.agg(*[F.count_if(fate == n).alias(n) for n in names])
    delivered = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("delivered"))
    dates = file_ops.accepted_files(listing).select("file_path", "ingestion_date")
    files = listing.select("file_path").join(delivered, "file_path", "full").join(dates, "file_path", "left")
    counts = [F.coalesce(F.col(n), F.lit(0)).alias(n) for n in ("delivered", *names)]
    counted = files.join(fates, "file_path", "left").select("file_path", "ingestion_date", *counts)
    held = F.col("delivered") - sum((F.col(n) for n in names), F.lit(0))
    return counted.select("file_path", "ingestion_date", "delivered", held.alias("not_loaded"), *names)


def payment_in_context(silver: DataFrame, day_steps: int = 24) -> DataFrame:
    """Each payment against what its sender did in earlier steps.

    Payments of one step do not count as earlier than each other. The windows
    run over one row a sender and step, of which a simulated month has at most
    744, so a sender with a large share of all payments fills no task.
    """
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    steps = silver.groupBy("sender_id", "step").agg(
        F.count(F.lit(1)).alias("txns"), F.max("amount").alias("max_amount"), F.sum(amount).alias("amount")
    )
    by_step = Window.partitionBy("sender_id").orderBy("step")
    past, day = by_step.rangeBetween(Window.unboundedPreceding, -1), by_step.rangeBetween(-day_steps, -1)
    earlier = steps.select(
        "sender_id",
        "step",
        F.coalesce(F.sum("txns").over(past), F.lit(0)).alias("past_txns"),
        F.max("max_amount").over(past).alias("past_max_amount"),
        F.coalesce(F.sum("txns").over(day), F.lit(0)).alias("day_txns"),
        F.coalesce(F.sum("amount").over(day), F.lit(0.0)).alias("day_amount"),
        (F.col("step") - F.max("step").over(past)).cast("int").alias("steps_since_last"),
    )
    met = silver.groupBy("sender_id", "receiver_id").agg(F.min("step").alias("_met"))
    return (
        silver.select("transaction_id", "sender_id", "receiver_id", "step")
        .join(earlier, ["sender_id", "step"])
        .join(met, ["sender_id", "receiver_id"])
        .select("transaction_id", *earlier.columns[2:], (F.col("step") == F.col("_met")).alias("new_receiver"))
    )


def split_payments(silver: DataFrame, limit: float = HIGH_VALUE_THRESHOLD, day_steps: int = 24) -> DataFrame:
    """Senders whose transfers and cash-outs within a day pass the limit together, though none does alone.

    One row a sender: the window of ``day_steps`` steps with the greatest
    total, the earliest among equals. Windows run over one row a sender and
    step; only the chosen ones are joined with their payments again, to count
    receivers. Amounts are added in whole cents, so no order of rows matters.
    """
    amount = F.col("amount")
    split = F.col("transaction_type").isin(*RISKY_TYPES) & (amount <= limit) & ~F.isnan(amount)
    small = silver.filter(split).select("sender_id", "receiver_id", "step", F.round(amount * 100).cast("long").alias("cents"))
    steps = small.groupBy("sender_id", "step").agg(F.count(F.lit(1)).alias("payments"), F.sum("cents").alias("cents"))
    day = Window.partitionBy("sender_id").orderBy("step").rangeBetween(1 - day_steps, 0)
    total, payments = F.sum("cents").over(day).alias("total"), F.sum("payments").over(day).alias("payments")
    windows = steps.select("sender_id", total, (-F.col("step")).alias("before"), payments).filter(F.col("total") > limit * 100)
    most = windows.groupBy("sender_id").agg(F.max(F.struct("total", "before", "payments")).alias("most"))
    chosen = most.select("sender_id", (-F.col("most.before")).alias("end_step"), "most.payments", "most.total")
    inside = F.col("step").between(F.col("end_step") - day_steps + 1, F.col("end_step"))
    met = small.join(chosen, "sender_id").filter(inside).groupBy(*chosen.columns)
    return met.agg(F.countDistinct("receiver_id").alias("receivers")).select(
        "sender_id", "end_step", "payments", "receivers", (F.col("total") / 100).alias("total")
    )
