"""A feature table that new transfers are merged into, and in which a whole day can be corrected.

The features alone cannot absorb new transfers (a standard deviation or a
distinct count does not add up), so the table holds what they follow from: per
account the leg count, amount sum, mean and sum of squared deviations, extremes,
times and the counts behind each ratio, and in rows of their own each (account,
channel) pair once. A hub with very many channel texts is so many small rows.

The table is split by a hash of the account into parts with two slots each. A
batch rewrites only the parts that hold its accounts, into the slots not in use,
and then writes a new index of the slots in use and the batches merged. Until
that index is there, readers and reruns see the old state, so a stop at any
step loses nothing and counts nothing twice; the next rewrite of a part takes
the place of its old version.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from acctwatch.functions import columns as C
from acctwatch.operators import features as FE
from acctwatch.operators.transactions import account_ids, clean_transactions
from acctwatch.session import checkpoint_root
from acctwatch.sources import tables as IO

# Fewest parts of a new table, and the accounts for which it gets one more; an existing table keeps its number.
PARTS = 16
ACCOUNTS_PER_PART = 200_000
_COUNTS = ["n", "night_n", "self_n", "chan_unk_n", "to_unk_n"]


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, for steps that read it more than once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


# Mergeable state ---------------------------------------------------------------

def account_state(legs: DataFrame) -> DataFrame:
    """Mergeable state of each account over its legs."""
    self_leg = F.when(F.col("acct_id") == F.col("counterparty"), 1).otherwise(0)
    return legs.groupBy("acct_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("s"),
        F.avg("amount").alias("mean"),
        (F.var_pop("amount") * F.count(F.lit(1))).alias("m2"),
        F.max("amount").alias("mx"),
        F.min("amount").alias("mn"),
        F.min("txn_ts").alias("first_txn"),
        F.max("txn_ts").alias("last_txn"),
        F.sum("is_night").cast("long").alias("night_n"),
        F.sum(self_leg).cast("long").alias("self_n"),
        F.sum("is_channel_unk").cast("long").alias("chan_unk_n"),
        F.sum("is_toacct_unk").cast("long").alias("to_unk_n"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """One state per account from a few of them, variances by the pairwise formula of Chan et al."""
    def both(a: Column, b: Column) -> Column:
        n, delta = a.n + b.n, b.mean - a.mean
        return F.struct(n.alias("n"), (a.mean + delta * b.n / n).alias("mean"),
                        (a.m2 + b.m2 + delta * delta * a.n * b.n / n).alias("m2"))

    moments = F.collect_list(F.struct(F.col("n").cast("double").alias("n"), "mean", "m2"))
    merged = states.groupBy("acct_id").agg(
        *[F.sum(c).alias(c) for c in ["s", *_COUNTS]], F.max("mx").alias("mx"), F.min("mn").alias("mn"),
        F.min("first_txn").alias("first_txn"), F.max("last_txn").alias("last_txn"), moments.alias("m"))
    one = F.reduce(F.slice("m", 2, F.size("m")), F.col("m")[0], both)
    return merged.withColumn("one", one).select(
        "acct_id", "n", "s", "one.mean", "one.m2", "mx", "mn", "first_txn", "last_txn", *_COUNTS[1:])


def features_from_state(state: DataFrame) -> DataFrame:
    """The feature table from account states with their channel_nunique, by the formulas of the full build."""
    n = F.col("n")
    std = F.when(n > 1, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (n - 1))).otherwise(0.0)
    days = C.active_days(F.col("first_txn"), F.col("last_txn"))
    return state.select(
        "acct_id", n.alias("txn_count"), F.col("s").alias("total_amt"),
        F.col("mean").alias("avg_amt"), F.col("mx").alias("max_amt"),
        F.col("mn").alias("min_amt"), std.alias("std_amt"), "first_txn", "last_txn",
        days.alias("active_days"), C.per_day(n, days).alias("txn_per_day"),
        C.safe_share(F.col("night_n"), n).alias("night_txn_ratio"),
        C.safe_share(F.col("self_n"), n).alias("self_txn_ratio"),
        C.relative_to_mean(F.col("mx"), F.col("mean")).alias("max_to_avg"),
        C.relative_to_mean(std, F.col("mean")).alias("amount_cv"),
        "channel_nunique",
        C.safe_share(F.col("chan_unk_n"), n).alias("is_channel_unk"),
        C.safe_share(F.col("to_unk_n"), n).alias("is_toacct_unk"),
    )


# The table on disk ---------------------------------------------------------------

@dataclass
class Index:
    """Which slot of each part is in use, and which batches the table holds."""

    version: int = 0
    parts: int | None = None
    slots: dict[int, int] = field(default_factory=dict)
    batches: set[str] = field(default_factory=set)

    def part(self) -> Column:
        return F.pmod(F.xxhash64("acct_id"), F.lit(self.parts)).cast("int")


def read_index(spark: SparkSession, root: str) -> Index:
    """The newest of the two index files; the other one may be missing or unfinished."""
    found = Index()
    for slot in (0, 1):
        try:
            rows = spark.read.schema(_INDEX_SCHEMA).parquet(os.path.join(root, "index", str(slot))).collect()
        except AnalysisException:
            continue
        if rows and rows[0].version > found.version:
            r = rows[0]
            found = Index(r.version, r.parts, dict(r.slots), set(r.batches))
    return found


_INDEX_SCHEMA = "version int, parts int, slots map<int,int>, batches array<string>"


def _write_index(spark: SparkSession, root: str, index: Index) -> None:
    row = (index.version, index.parts, index.slots, sorted(index.batches))
    spark.createDataFrame([row], _INDEX_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, "index", str(index.version % 2)))


def _read_parts(spark: SparkSession, root: str, index: Index, parts: set[int] | None = None) -> tuple[DataFrame, DataFrame] | None:
    """The states and the (account, channel) pairs in use, of all parts or of those given; None if there are none."""
    in_use = [[p for p, s in index.slots.items() if s == slot and (parts is None or p in parts)] for slot in (0, 1)]
    if not any(in_use):
        return None
    rows = spark.read.parquet(os.path.join(root, "accounts")).where(" or ".join(
        f"(slot = {slot} and part in ({', '.join(map(str, listed))}))" for slot, listed in enumerate(in_use) if listed))
    return rows.where("n is not null").drop("channel", "part", "slot"), rows.where("n is null").select("acct_id", "channel")


def _write_parts(states: DataFrame, pairs: DataFrame, root: str, index: Index, parts: set[int]) -> None:
    """Write ``parts`` of the table into the slots not in use, replacing what these held.

    States and pairs move to their part together, and channels are counted there.
    """
    free = F.create_map(*[F.lit(x) for p in sorted(parts) for x in (p, 1 - index.slots.get(p, 1))])
    rows = states.unionByName(pairs, allowMissingColumns=True).withColumn("part", index.part()).repartition("part")
    channels = F.count("channel").over(Window.partitionBy("part", "acct_id"))
    (rows.withColumn("channel_nunique", channels).withColumn("slot", free[F.col("part")])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("part", "slot").parquet(os.path.join(root, "accounts")))


def _change(spark: SparkSession, root: str, index: Index, legs: DataFrame, replaced: DataFrame | None,
            batches: set[str]) -> None:
    """Merge the states of ``legs`` into the table, after the accounts ``replaced`` (acct_id) have left it.

    With ``replaced``, ``legs`` holds all legs of these accounts; others in it are ignored.
    """
    new, pairs = account_state(legs), legs.select("acct_id", "channel").distinct()
    if replaced is not None:
        # Legs shrink to states before they are shuffled, those of hubs most of all.
        new, pairs = (t.join(replaced, "acct_id", "left_semi") for t in (new, pairs))
    new = saved(new)
    index.parts = index.parts or max(PARTS, new.count() // ACCOUNTS_PER_PART)
    accounts = new.select("acct_id") if replaced is None else new.select("acct_id").union(replaced)
    parts = filled = {r.part for r in accounts.select(index.part().alias("part")).distinct().collect()}
    old = _read_parts(spark, root, index, parts)
    if old and replaced is None:
        new = merge_states(old[0].drop("channel_nunique").unionByName(new))
        pairs = old[1].unionByName(pairs).distinct()
    elif old:
        new = _without(old[0].drop("channel_nunique"), replaced).unionByName(new)
        pairs = _without(old[1], replaced).unionByName(pairs)
    _write_parts(new, pairs, root, index, parts)
    if replaced is not None:
        # An empty part leaves no file to take the place of its old version, so it is no longer in use.
        filled = {r.part for r in new.select(index.part().alias("part")).distinct().collect()}
    slots = {p: s for p, s in index.slots.items() if p not in parts}
    slots |= {p: 1 - index.slots.get(p, 1) for p in filled}
    _write_index(spark, root, Index(index.version + 1, index.parts, slots, batches))


# Bits of the filter that tells most rows of other accounts apart before any are shuffled; at most 1/64 as many rows.
FILTER_BITS = 2 ** 26


def _marked(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``rows`` with may_match: true for all of ``accounts`` (acct_id), and for few others.

    One bit per hashed key, 64 to a row: however many accounts there are, the
    filter stays small enough to be sent to every task.
    """
    def place(df: DataFrame) -> DataFrame:
        bit = F.pmod(F.xxhash64("acct_id"), F.lit(FILTER_BITS))
        return df.withColumns({"word": F.floor(bit / 64).cast("int"), "bit": (bit % 64).cast("int")})

    words = place(accounts).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    hit = F.coalesce(F.expr("getbit(bits, bit) = 1"), F.lit(False))
    return place(rows).join(F.broadcast(words), "word", "left").withColumn("may_match", hit).drop("word", "bit", "bits")


def _without(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """The rows of all other accounts."""
    marked = _marked(rows, accounts)
    unsure = marked.where("may_match").join(accounts, "acct_id", "left_anti")
    return marked.where("not may_match").unionByName(unsure).drop("may_match")


class BatchAlreadyMerged(ValueError):
    """Raised when a batch id has been merged into the table before."""


def upsert_features(spark: SparkSession, root: str, txns: DataFrame, batch_id: str, parts: int | None = None,
                    forget: str | None = None) -> int:
    """Merge one batch of raw transfers into the feature table at ``root``; returns the new version.

    Creates the table when there is none, with ``parts`` parts or as many as its accounts need. ``forget`` names
    an earlier batch that can never come again, so that its id need not be kept.
    """
    index = read_index(spark, root)
    if batch_id in index.batches:
        raise BatchAlreadyMerged(f"batch {batch_id!r} is already in the table")
    if not index.version:
        index.parts = parts
    legs = FE.legs_for_features(clean_transactions(txns))
    _change(spark, root, index, legs, None, (index.batches | {batch_id}) - {forget})
    return index.version + 1


def read_features(spark: SparkSession, root: str) -> DataFrame | None:
    """The feature table as of the last finished change; None before the first."""
    rows = _read_parts(spark, root, read_index(spark, root))
    return None if rows is None else features_from_state(rows[0]).select(*FE.FEATURE_COLUMNS)


# Corrections ---------------------------------------------------------------------

# Most files that transfers are written to from where they lie.
MOST_FILES = 10_000


def store_transfers(txns: DataFrame, path: str) -> None:
    """Write raw transfers as a table split by day, whose days ``replace_day`` can exchange.

    Each task writes a file per day it holds. Only if these were too many do the
    rows of a day come together first, which moves the whole log.
    """
    if txns.select(F.spark_partition_id(), "txn_date").distinct().count() > MOST_FILES:
        txns = txns.repartition("txn_date")
    txns.write.mode("overwrite").option("compression", "zstd").partitionBy("txn_date").parquet(path)


def _contents(rows: DataFrame) -> tuple:
    """Equal for equal rows in any order, repeats included."""
    sums = [F.sum(h.cast("decimal(38,0)")) for h in C.row_hashes(sorted(rows.columns))]
    return tuple(rows.agg(F.count(F.lit(1)), *sums).first())


def replace_day(spark: SparkSession, transfers: str, root: str, day: int, rows: DataFrame) -> bool:
    """Put ``rows`` in the place of all stored transfers of ``day`` and correct the feature table.

    Only accounts with a transfer in either version of the day are computed
    anew, from their stored transfers. Returns False, and changes nothing, if the day
    holds these rows already. The features change first: after a stop in between
    the stored day still differs, and the same call does both again.
    """
    stored = IO.select_transactions(spark.read.parquet(transfers))
    rows = saved(IO.select_transactions(rows))
    if rows.where(~F.col("txn_date").eqNullSafe(F.lit(day))).limit(1).count():
        raise ValueError(f"the correction holds transfers of other days than {day}")
    before = stored.where(F.col("txn_date") == day)
    if _contents(before) == _contents(rows):
        return False
    touched = saved(account_ids(before.unionByName(rows)))
    right = stored.where(F.col("txn_date") != day).unionByName(rows)
    legs = _marked(FE.legs_for_features(clean_transactions(right)), touched).where("may_match")
    index = read_index(spark, root)
    _change(spark, root, index, legs, touched, index.batches)
    rows.drop("txn_date").coalesce(8).write.mode("overwrite").option("compression", "zstd").parquet(
        os.path.join(transfers, f"txn_date={day}"))
    return True
