"""Approximate and sampled views: distinct counts, quantiles, heavy hitters, samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.sources.tables import checkpointed

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_unique_accounts_daily(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimates of distinct senders and receivers per date.

    Sketches merge on the map side, so memory per group is fixed however many
    accounts a date holds.
    """
    return silver.groupBy("ingestion_date").agg(
        F.approx_count_distinct("sender_id", rsd).cast("double").alias("est_senders"),
        F.approx_count_distinct("receiver_id", rsd).cast("double").alias("est_receivers"),
    )


def approx_amount_quantiles(
    silver: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Sketch-based quantiles of amount per type; each result is a present value."""
    clean = silver.filter(
        F.col("transaction_type").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount")
    )
    estimates = clean.groupBy("transaction_type").agg(
        F.percentile_approx("amount", list(quantiles), accuracy).alias("_q")
    )
    names = [f"p{q * 100:g}" for q in quantiles]
    return estimates.select("transaction_type", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitter_receivers(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Receivers taking at least ``share`` of all silver transactions.

    Counts are exact: per-receiver partial counts are combined before the
    shuffle, so even a receiver of a third of all rows costs one row per
    task. They are stored before they are summed, so silver is derived once.
    """
    counts = checkpointed(silver.groupBy("receiver_id").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.coalesce(F.sum("est_count"), F.lit(0))).first()[0]
    return counts.filter(F.col("est_count") >= F.lit(share * total)).select(
        "receiver_id", F.col("est_count").cast("double").alias("est_count")
    )


def sample_by_type(silver: DataFrame, fraction: float = 0.01, seed: int = 7, fractions=None) -> DataFrame:
    """Stratified Bernoulli sample by transaction type (NULL its own stratum).

    Membership is decided by a seeded 64-bit hash of the transaction key, so
    the same seed gives the same rows whatever the partitioning, and each
    stratum's size is binomial around ``fraction * n``.
    """
    unit = (F.xxhash64(F.lit(seed), F.col("transaction_id")).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(
        float(1 << 53)
    )
    rate = F.lit(fraction)
    if fractions:
        rate = F.coalesce(
            F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])[
                F.col("transaction_type")
            ],
            F.lit(fraction),
        )
    return silver.filter(unit < rate).select("transaction_id", "transaction_type", "amount", "ingestion_date")
