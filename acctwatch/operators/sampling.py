"""Alert labelling, exact seeded samples, seeded orderings and stratified splits.

Randomness is a hash of (seed, salt, key), never a row position or a random
generator, so every result depends only on the seed and the data: the same
on every run and under any partitioning. Positions in hash order are found
without a global sort into one task: rows are counted per hash-prefix bucket
(at most 65,536 buckets, a bounded table), bucket offsets are a running sum
over that small table, and rows are ranked only inside their own bucket.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctwatch.functions.columns import strip_key
from acctwatch.sources.tables import find_alert_key

DEFAULT_SEED = 42
# Hash-prefix length in hex digits: 16^4 = 65,536 buckets.
_BUCKET_HEX = 4


def seeded_hash(key: Column, seed: int, salt: str) -> Column:
    """Hex md5 of 'seed:salt:key'; a different salt gives an independent order."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string")))


def hash_positions(df: DataFrame, key: str, seed: int, salt: str,
                   group: str | None = None, out: str = "pos") -> DataFrame:
    """Add ``out`` = 1-based position of each row in (hash, key) order.

    With ``group`` the positions restart in every group. Keys must be unique
    within a group. Work is spread over hash buckets; the only single-task
    step is a running sum over the bounded bucket-count table, which is then
    broadcast (its size is at most 65,536 rows per group value).
    """
    h = seeded_hash(F.col(key), seed, salt)
    keyed = df.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, _BUCKET_HEX))
    parts = [group] if group else []
    counts = keyed.groupBy(*parts, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*parts).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_b", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    ranked = keyed.join(F.broadcast(offsets), on=[*parts, "_b"], how="inner")
    inner = Window.partitionBy(*parts, "_b").orderBy("_h", key)
    return ranked.withColumn(out, (F.col("_off") + F.row_number().over(inner)).cast("long")).drop(
        "_h", "_b", "_off")


def first_in_hash_order(df: DataFrame, key: str, seed: int, salt: str, n: int) -> Column:
    """A condition that holds for exactly the first ``n`` rows of ``df`` in (hash, key) order.

    These are the rows with ``hash_positions`` up to ``n``, but only the one
    bucket that holds the n-th row is sorted: counts of the others tell that
    they lie before or after it. Keys must be unique.
    """
    if n <= 0:
        return F.lit(False)
    h = seeded_hash(F.col(key), seed, salt)
    bucket = F.substring(h, 1, _BUCKET_HEX)
    counts = df.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.orderBy("b"))
    edge = counts.withColumn("total", total).where(F.col("total") >= n).orderBy("b").first()
    if edge is None:
        return F.lit(True)
    last = (df.where(bucket == edge["b"]).select(h.alias("h"), F.col(key).alias("k")).orderBy("h", "k")
            .limit(n - edge["total"] + edge["n"]).agg(F.max(F.struct("h", "k")).alias("m")).first()["m"])
    return (h < last["h"]) | ((h == last["h"]) & (F.col(key) <= last["k"]))


def resolve_alert_keys(alerts: DataFrame) -> DataFrame:
    """Distinct cleaned alert keys with the number of alert rows carrying each.

    The key column is 'acct', else 'alert_key'; keys lose edge white space,
    keep their case, and null or empty keys are dropped.
    """
    col = find_alert_key(alerts.columns)
    keys = alerts.select(strip_key(F.col(col)).alias("acct")).where(F.col("acct").isNotNull())
    return keys.groupBy("acct").agg(F.count(F.lit(1)).alias("n_rows"))


def label_accounts(features: DataFrame, alert_keys: DataFrame) -> DataFrame:
    """Feature rows with alert_flag 1 when acct_id equals an alert key exactly.

    Alert keys are distinct, so the left join adds no rows; keys without a
    feature row drop out. Adaptive execution broadcasts the key side when
    its measured size is small and falls back to a sort-merge join otherwise.
    """
    marks = alert_keys.select(F.col("acct").alias("_alert_acct"), F.lit(1).alias("_alert"))
    joined = features.join(marks, features["acct_id"] == marks["_alert_acct"], "left")
    return joined.withColumn("alert_flag", F.coalesce(F.col("_alert"), F.lit(0))).drop(
        "_alert_acct", "_alert")


def unmatched_alerts(alert_keys: DataFrame, features: DataFrame) -> DataFrame:
    """Alert keys that equal no account with transfers (case matters)."""
    ids = features.select(F.col("acct_id"))
    return alert_keys.join(ids, alert_keys["acct"] == ids["acct_id"], "left_anti")


def class_counts(df: DataFrame, label: str = "alert_flag", out: str = "n_accounts") -> DataFrame:
    """Rows per class value; a class without rows has no row."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(out))


def _counts_by_class(df: DataFrame, label: str) -> dict[int, int]:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def undersample(labeled: DataFrame, label: str = "alert_flag", key: str = "acct_id",
                seed: int = DEFAULT_SEED) -> DataFrame:
    """All positive rows plus exactly min(P, N) negatives, without replacement.

    Negatives are the first ones in seeded hash order. Fails when there are
    no positives.
    """
    counts = _counts_by_class(labeled, label)
    n_pos = counts.get(1, 0)
    if n_pos == 0:
        raise ValueError("no account is alerted: nothing matches the alert list")
    pos = labeled.where(F.col(label) == 1)
    neg = labeled.where(F.col(label) == 0)
    return pos.unionByName(neg.where(first_in_hash_order(neg, key, seed, "undersample", n_pos)))


def shuffle_positions(df: DataFrame, key: str = "acct_id", seed: int = DEFAULT_SEED,
                      out: str = "shuffle_pos") -> DataFrame:
    """Seeded permutation as a column of positions 1..n."""
    return hash_positions(df, key, seed, "shuffle", out=out)


def holdout_quotas(counts: dict[int, int], test_size: float = 0.2) -> dict[int, int] | None:
    """Hold-out rows per class, or None when the split cannot be stratified.

    v = ceil(test_size * n) rows are held out. With every class of at least
    two rows, class c gets floor(v * n_c / n) and the rows still missing go one
    each to the largest remainders, the lower class first on a tie.
    """
    n = sum(counts.values())
    v = holdout_size(n, test_size)
    if n == 0 or min(counts.values()) < 2:
        return None
    base = {c: (v * k) // n for c, k in counts.items()}
    rema = {c: (v * k) % n for c, k in counts.items()}
    missing = v - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rema[c], c))[:missing]:
        base[c] += 1
    return base


def holdout_size(n: int, test_size: float = 0.2) -> int:
    """ceil(test_size * n), computed exactly (0.2 * 2010 is 402, not 403)."""
    return math.ceil(Fraction(str(test_size)) * n)


def stratified_split(labeled: DataFrame, label: str = "alert_flag", key: str = "acct_id",
                     test_size: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add is_validation: a stratified hold-out of ceil(test_size * n) rows.

    Rows are held out in seeded hash order within each class up to the class
    quota; when some class has fewer than two rows the hold-out is the first
    v rows over all classes.
    """
    counts = _counts_by_class(labeled, label)
    quotas = holdout_quotas(counts, test_size)
    if quotas is None:
        flag = first_in_hash_order(labeled, key, seed, "holdout", holdout_size(sum(counts.values()), test_size))
    else:
        flag = F.lit(False)
        for c, quota in quotas.items():
            of_class = F.col(label) == c
            flag = F.when(of_class, first_in_hash_order(labeled.where(of_class), key, seed, "holdout", quota)).otherwise(flag)
    return labeled.withColumn("is_validation", flag)
