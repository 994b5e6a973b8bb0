"""Per-account behavioural features over transfer legs.

Each feature block is a list of aggregate expressions plus the projections
that finish it. ``build_account_features`` runs every block in a single
``groupBy(acct_id).agg``: one scan, one generator and map-side partial
aggregates, with no joins between blocks. Partial aggregation also absorbs hub
accounts that appear in a large share of all transfers: each map task sends one
small buffer per account and channel, and these meet by that pair first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctwatch.functions import columns as C
from acctwatch.operators.transactions import account_legs, clean_transactions

FEATURE_COLUMNS = [
    "acct_id",
    "txn_count",
    "total_amt",
    "avg_amt",
    "max_amt",
    "min_amt",
    "std_amt",
    "first_txn",
    "last_txn",
    "active_days",
    "txn_per_day",
    "night_txn_ratio",
    "self_txn_ratio",
    "max_to_avg",
    "amount_cv",
    "channel_nunique",
    "is_channel_unk",
    "is_toacct_unk",
]

# The fifteen columns a model sees: every feature but the key and the two
# timestamps, in feature-table order.
MODEL_FEATURES = [c for c in FEATURE_COLUMNS if c not in ("acct_id", "first_txn", "last_txn")]


def _self_leg() -> Column:
    """1 for a leg of a transfer whose sender is its receiver."""
    return F.when(F.col("acct_id") == F.col("counterparty"), 1).otherwise(0)


def amount_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("total_amt"),
        F.avg("amount").alias("avg_amt"),
        F.max("amount").alias("max_amt"),
        F.min("amount").alias("min_amt"),
        F.stddev_samp("amount").alias("_std_amt"),
    ]


def amount_finish() -> list[Column]:
    return [
        F.col("acct_id"), F.col("txn_count"), F.col("total_amt"), F.col("avg_amt"),
        F.col("max_amt"), F.col("min_amt"),
        F.coalesce(F.col("_std_amt"), F.lit(0.0)).alias("std_amt"),
    ]


def span_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("_legs"),
        F.min("txn_ts").alias("first_txn"),
        F.max("txn_ts").alias("last_txn"),
    ]


def span_finish(count_col: str = "_legs") -> list[Column]:
    days = C.active_days(F.col("first_txn"), F.col("last_txn"))
    return [
        F.col("acct_id"), F.col("first_txn"), F.col("last_txn"),
        days.alias("active_days"),
        C.per_day(F.col(count_col), days).alias("txn_per_day"),
    ]


def night_aggs() -> list[Column]:
    return [F.avg("is_night").cast("double").alias("night_txn_ratio")]


def self_aggs(legacy: bool = False) -> list[Column]:
    """Share of legs that belong to self-transfers.

    ``legacy`` reproduces the legacy table layout, whose self-transfer test never
    held, so the ratio is 0.0 for every account.
    """
    if legacy:
        return [F.lit(0.0).alias("self_txn_ratio")]
    return [F.avg(_self_leg()).cast("double").alias("self_txn_ratio")]


def channel_aggs() -> list[Column]:
    # Channel texts of a hub may be very many, so they are never gathered in one row.
    return [F.count_distinct("channel").alias("channel_nunique")]


def unknown_aggs() -> list[Column]:
    return [
        F.avg("is_channel_unk").cast("double").alias("is_channel_unk"),
        F.avg("is_toacct_unk").cast("double").alias("is_toacct_unk"),
    ]


def legs_for_features(clean: DataFrame) -> DataFrame:
    """Legs with the two unknown flags carried along."""
    return account_legs(clean, extra=["is_channel_unk", "is_toacct_unk"])


def _per_account(legs: DataFrame, aggs: list[Column], finish: list[Column] | None = None):
    out = legs.groupBy("acct_id").agg(*aggs)
    return out.select(*finish) if finish else out


def amount_stats(legs: DataFrame) -> DataFrame:
    """Count, total, mean, extremes and sample deviation of leg amounts."""
    return _per_account(legs, amount_aggs(), amount_finish())


def activity_span(legs: DataFrame) -> DataFrame:
    """First and last leg time, elapsed active days and legs per active day."""
    return _per_account(legs, span_aggs(), span_finish())


def night_ratio(legs: DataFrame) -> DataFrame:
    """Share of legs made between 22:00 and 06:00."""
    return _per_account(legs, night_aggs())


def self_txn_ratio(legs: DataFrame, legacy: bool = False) -> DataFrame:
    """Share of legs that belong to transfers the account sent to itself."""
    return _per_account(legs, self_aggs(legacy))


def channel_diversity(legs: DataFrame) -> DataFrame:
    """Distinct cleaned channels per account; unknown counts as one value."""
    return _per_account(legs, channel_aggs())


def unknown_ratios(legs: DataFrame) -> DataFrame:
    """Shares of legs with unknown channel and unknown receiver type."""
    return _per_account(legs, unknown_aggs())


def counterparty_diversity(legs: DataFrame) -> DataFrame:
    """Exact distinct counterparties other than the account itself.

    Done as two groupings: first on (account, counterparty), which spreads a
    hub account's legs over many tasks by counterparty, then a count per
    account over the already distinct pairs. A hub never lands whole in one
    task with all its counterparties.
    """
    other = F.when(F.col("counterparty") != F.col("acct_id"), F.col("counterparty"))
    pairs = legs.select("acct_id", other.alias("cp")).distinct()
    return pairs.groupBy("acct_id").agg(F.count("cp").alias("counterparty_count"))


def approx_counterparty_diversity(legs: DataFrame, log_buckets: int = 12) -> DataFrame:
    """HyperLogLog estimate of counterparty_diversity in one aggregate.

    Skips the (account, counterparty) shuffle of the exact count: each map
    task ships one fixed-size sketch per account. 2**12 buckets keep
    the relative error near 2%; small counts are close to exact.
    """
    other = F.when(F.col("counterparty") != F.col("acct_id"), F.col("counterparty"))
    return legs.groupBy("acct_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(other, log_buckets)), F.lit(0))
        .cast("long").alias("counterparty_count_approx")
    )


def features_from_legs(legs: DataFrame, legacy: bool = False, by: str | None = None) -> DataFrame:
    """The eighteen-column feature table from legs, in one aggregate.

    With ``by``, a column of ``legs``, there is one such table per value of it.
    """
    extra = [by] if by else []
    aggs = (amount_aggs() + span_aggs()[1:] + night_aggs() + self_aggs(legacy)
            + channel_aggs() + unknown_aggs())
    agg = legs.groupBy(*extra, "acct_id").agg(*aggs)
    days = C.active_days(F.col("first_txn"), F.col("last_txn"))
    std = F.coalesce(F.col("_std_amt"), F.lit(0.0))
    return agg.select(
        *extra,
        F.col("acct_id"),
        F.col("txn_count"),
        F.col("total_amt"),
        F.col("avg_amt"),
        F.col("max_amt"),
        F.col("min_amt"),
        std.alias("std_amt"),
        F.col("first_txn"),
        F.col("last_txn"),
        days.alias("active_days"),
        C.per_day(F.col("txn_count"), days).alias("txn_per_day"),
        F.col("night_txn_ratio"),
        F.col("self_txn_ratio"),
        C.relative_to_mean(F.col("max_amt"), F.col("avg_amt")).alias("max_to_avg"),
        C.relative_to_mean(std, F.col("avg_amt")).alias("amount_cv"),
        F.col("channel_nunique"),
        F.col("is_channel_unk"),
        F.col("is_toacct_unk"),
    )


def build_account_features(txns: DataFrame, legacy: bool = False) -> DataFrame:
    """Raw transfers (columns by name) to one feature row per account."""
    return features_from_legs(legs_for_features(clean_transactions(txns)), legacy)


def account_features_as_of(txns: DataFrame, days: list[int]) -> DataFrame:
    """Feature tables over the transfers up to each of ``days``, told apart by the column as_of.

    The log is read and cleaned once. A transfer counts towards every later day
    given, and partial aggregates shrink these copies before they are shuffled.
    """
    counted = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: d >= F.col("txn_date"))
    clean = clean_transactions(txns).withColumn("as_of", F.explode(counted))
    legs = account_legs(clean, extra=["is_channel_unk", "is_toacct_unk", "as_of"])
    return features_from_legs(legs, by="as_of")
