"""Cleaning the raw transfer log and splitting transfers into account legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctwatch.functions import columns as C

CATEGORY_COLUMNS = ["from_acct_type", "to_acct_type", "currency_type", "channel_type"]

CLEAN_COLUMNS = [
    "from_acct",
    "to_acct",
    "from_acct_type",
    "to_acct_type",
    "currency_type",
    "channel_type",
    "txn_amt",
    "txn_date",
    "txn_ts",
    "txn_hour",
    "is_night",
    "is_channel_unk",
    "is_toacct_unk",
]


def clean_transactions(txns: DataFrame) -> DataFrame:
    """One typed row per raw transfer, repeats kept.

    Keys lose edge white space (case kept), unknown category codes become
    '-1', amounts become finite doubles (bad ones 0.0), day and time become a
    zone-free timestamp, and the hour and night/unknown flags are derived.
    Input columns are found by name (see ``sources.tables.select_transactions``).
    """
    ts = C.txn_timestamp(F.col("txn_date"), F.col("txn_time"))
    hour = C.txn_hour(ts, F.col("txn_time"))
    base = txns.select(
        C.strip_key(F.col("from_acct")).alias("from_acct"),
        C.strip_key(F.col("to_acct")).alias("to_acct"),
        *[C.normalize_unknown(F.col(c)).alias(c) for c in CATEGORY_COLUMNS],
        C.parse_amount(F.col("txn_amt")).alias("txn_amt"),
        F.col("txn_date").cast("int").alias("txn_date"),
        ts.alias("txn_ts"),
        hour.alias("txn_hour"),
    )
    return base.select(
        *[c for c in CLEAN_COLUMNS if c in base.columns],
        C.is_night(F.col("txn_hour")).alias("is_night"),
        C.is_unknown_code(F.col("channel_type")).alias("is_channel_unk"),
        C.is_unknown_code(F.col("to_acct_type")).alias("is_toacct_unk"),
    ).select(*CLEAN_COLUMNS)


def account_ids(txns: DataFrame) -> DataFrame:
    """(acct_id) of every account with a transfer, once each. Reads the two key columns alone."""
    keys = F.array(C.strip_key(F.col("from_acct")), C.strip_key(F.col("to_acct")))
    return txns.select(F.explode(keys).alias("acct_id")).where(F.col("acct_id").isNotNull()).distinct()


LEG_COLUMNS = [
    "acct_id",
    "counterparty",
    "role",
    "amount",
    "txn_ts",
    "hour",
    "is_night",
    "channel",
    "to_type",
]


def account_legs(clean: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each cleaned transfer once per non-null endpoint.

    The sender's leg has role 'from' and the receiver as counterparty, the
    receiver's leg role 'to' and the sender as counterparty; all other values
    are the transfer's own. One ``inline`` generator emits both legs from a
    single scan, so the log is read once rather than unioned with itself.
    ``extra`` names further cleaned columns to carry onto both legs.
    """
    extra = extra or []
    shared = [
        F.col("txn_amt").alias("amount"),
        F.col("txn_ts"),
        F.col("txn_hour").alias("hour"),
        F.col("is_night"),
        F.col("channel_type").alias("channel"),
        F.col("to_acct_type").alias("to_type"),
        *[F.col(c) for c in extra],
    ]

    def leg(acct: str, other: str, role: str):
        return F.struct(
            F.col(acct).alias("acct_id"),
            F.col(other).alias("counterparty"),
            F.lit(role).alias("role"),
            *shared,
        )

    legs = clean.select(F.inline(F.array(leg("from_acct", "to_acct", "from"),
                                         leg("to_acct", "from_acct", "to"))))
    return legs.where(F.col("acct_id").isNotNull())


QUALITY_CHECKS = [
    "rows",
    "from_acct_missing",
    "to_acct_missing",
    "key_padded",
    "amount_invalid",
    "time_invalid",
    "hour_over_23",
    "channel_unknown",
    "to_type_unknown",
    "self_transfer",
    "repeated_row",
]


def transaction_quality_report(txns: DataFrame) -> DataFrame:
    """Counts of the dirty values that cleaning repairs, one row per check.

    All counting checks come from one aggregate over the log; repeated rows
    are found by 128 bits of hash per row, so no raw column is shuffled. Nulls
    compare equal when finding repeats.
    """
    ts = C.txn_timestamp(F.col("txn_date"), F.col("txn_time"))
    hour = C.txn_hour(ts, F.col("txn_time"))
    from_c = C.strip_key(F.col("from_acct"))
    to_c = C.strip_key(F.col("to_acct"))
    amount_ok = C.finite_amount(F.col("txn_amt")).isNotNull()

    def padded(c: str):
        raw = F.col(c).cast("string")
        return raw.isNotNull() & (raw != F.coalesce(C.strip_key(raw), F.lit("")))

    counts = txns.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(from_c.isNull()).alias("from_acct_missing"),
        F.count_if(to_c.isNull()).alias("to_acct_missing"),
        F.count_if(padded("from_acct") | padded("to_acct")).alias("key_padded"),
        F.count_if(~amount_ok).alias("amount_invalid"),
        F.count_if(ts.isNull()).alias("time_invalid"),
        F.count_if(ts.isNotNull() & hour.isNull()).alias("hour_over_23"),
        F.count_if(C.normalize_unknown(F.col("channel_type")) == C.UNKNOWN_CODE).alias(
            "channel_unknown"),
        F.count_if(C.normalize_unknown(F.col("to_acct_type")) == C.UNKNOWN_CODE).alias(
            "to_type_unknown"),
        F.count_if(from_c.isNotNull() & (from_c == to_c)).alias("self_transfer"),
    )
    # Rows beyond the first copy of each distinct raw row.
    repeats = (
        txns.select(*[h.alias(f"h{i}") for i, h in enumerate(C.row_hashes(txns.columns))]).groupBy("h0", "h1").count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("repeated_row"))
    )
    checks = [c for c in QUALITY_CHECKS if c != "repeated_row"]
    stack = ", ".join(f"'{c}', cast({c} as bigint)" for c in checks)
    stacked = counts.selectExpr(f"stack({len(checks)}, {stack}) as (check, n)")
    return stacked.unionByName(
        repeats.select(F.lit("repeated_row").alias("check"), F.col("repeated_row").alias("n"))
    )
