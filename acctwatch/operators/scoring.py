"""Preparing the list of accounts to score and settling its final labels.

List keys are matched to feature rows exactly (case-sensitive) after edge
white space is removed; output keys are lower-cased only after matching.
Accounts without history are scored on the mean feature row of all accounts.
The mean row is one aggregate whose fifteen numbers are the only values that
reach the driver; they enter the plan as literals, so no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctwatch.functions.columns import safe_share, strip_key
from acctwatch.operators.features import MODEL_FEATURES
from acctwatch.session import checkpoint_root
from acctwatch.sources.tables import find_predict_key


def list_rows(listing: DataFrame) -> DataFrame:
    """The list with its key column renamed to acct and cleaned.

    The key column is the first whose trimmed, lower-cased name is 'acct' or
    'acct_id'; other columns pass through. The key loses edge white space and
    keeps its case; null or empty becomes null.
    """
    key = find_predict_key(listing.columns)
    others = [F.col(f"`{c}`") for c in listing.columns if c != key and c.strip().lower() != "acct"]
    return listing.select(strip_key(F.col(f"`{key}`")).alias("acct"), *others)


def resolve_predict_keys(listing: DataFrame, features: DataFrame) -> DataFrame:
    """Each list row with its cleaned key and whether that key has features."""
    rows = list_rows(listing)
    ids = features.select(F.col("acct_id").alias("_fid"), F.lit(True).alias("_hit"))
    joined = rows.join(ids, rows["acct"] == ids["_fid"], "left")
    return joined.select(
        "req_id", "acct", F.col("label").cast("int").alias("label"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias("has_features"))


def distinct_list_keys(listing: DataFrame) -> DataFrame:
    """Non-null cleaned keys with the number of list rows carrying each."""
    rows = list_rows(listing).where(F.col("acct").isNotNull())
    return rows.groupBy("acct").agg(F.count(F.lit(1)).alias("n_rows"))


def cold_start_accounts(listing: DataFrame, features: DataFrame) -> DataFrame:
    """Distinct list keys that equal no acct_id, with their list row counts."""
    keys = distinct_list_keys(listing)
    ids = features.select(F.col("acct_id"))
    return keys.join(ids, keys["acct"] == ids["acct_id"], "left_anti")


def unmatched_preview(cold_start: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest cold-start keys in code-point order, ranked from 1.

    A top-n over a bounded n: each task keeps its n smallest and one task
    merges n rows per partition.
    """
    top = cold_start.select("acct").orderBy("acct").limit(n)
    return top.select(F.row_number().over(Window.orderBy("acct")).cast("int").alias("rank"), "acct")


def coverage_report(listing: DataFrame, features: DataFrame) -> DataFrame:
    """One row: list rows, rows without key, distinct keys, matched and cold-start keys."""
    rows = list_rows(listing)
    totals = rows.agg(F.count(F.lit(1)).alias("list_rows"),
                      F.count_if(F.col("acct").isNull()).alias("null_keys"))
    keys = distinct_list_keys(listing)
    ids = features.select(F.col("acct_id").alias("_fid"), F.lit(1).alias("_hit"))
    matched = keys.join(ids, keys["acct"] == ids["_fid"], "left").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.col("_hit")).alias("matched_keys"))
    t = totals.first()
    return matched.select(
        F.lit(t["list_rows"]).cast("long").alias("list_rows"),
        F.lit(t["null_keys"]).cast("long").alias("null_keys"),
        F.col("distinct_keys").cast("long"),
        F.col("matched_keys").cast("long"),
        (F.col("distinct_keys") - F.col("matched_keys")).cast("long").alias("cold_start_keys"),
    )


def feature_means(features: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row: n_accounts and the mean of each feature (absent ones are 0.0)."""
    names = names or MODEL_FEATURES
    present = set(features.columns)
    return features.agg(
        F.count(F.lit(1)).alias("n_accounts"),
        *[(F.avg(F.col(c).cast("double")) if c in present else F.lit(0.0)).alias(c)
          for c in names],
    )


def align_features(df: DataFrame, names: list[str], key: str = "acct_id") -> DataFrame:
    """The key, then ``names`` in order as doubles; absent ones are 0.0, extras dropped."""
    present = set(df.columns)
    return df.select(
        F.col(key),
        *[(F.col(c).cast("double") if c in present else F.lit(0.0)).alias(c) for c in names],
    )


def _running_shares(counts: DataFrame) -> DataFrame:
    """Per feature, the shares of all and of listed accounts with at most each value.

    ``counts`` has (feature, value, n_all, n_listed). Values are dealt out in
    order and added up block by block, so no task sorts all values of a feature.
    """
    checkpoint_root(counts.sparkSession)
    blocks = (counts.repartitionByRange("feature", "value").withColumn("block", F.spark_partition_id()).checkpoint())
    sums = blocks.groupBy("feature", "block").agg(*[F.sum(c).alias(f"{c}_sum") for c in ("n_all", "n_listed")])
    earlier = Window.partitionBy("feature").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    starts = sums.select("feature", "block", *[c for n in ("n_all", "n_listed") for c in (
        F.coalesce(F.sum(f"{n}_sum").over(earlier), F.lit(0)).alias(f"{n}_before"),
        F.sum(f"{n}_sum").over(whole).alias(f"{n}_total"))])
    within = Window.partitionBy("feature", "block").orderBy("value")
    return blocks.join(F.broadcast(starts), ["feature", "block"]).select("feature", *[
        F.try_divide(F.sum(n).over(within) + F.col(f"{n}_before"), F.col(f"{n}_total")).alias(n.replace("n_", "share_"))
        for n in ("n_all", "n_listed")])


def scoring_input_check(features: DataFrame, names: list[str], listing: DataFrame) -> DataFrame:
    """(feature, position, status, shift): what scoring on the model features ``names`` will work with.

    A column of the feature table is 'used' or 'dropped'; a model feature that
    the table lacks is 'zero_filled'. ``shift`` says how far listed accounts
    differ from all accounts in a used feature: the largest gap between the
    shares of both with at most some value. It is null if no listed account has
    history.
    """
    used = [c for c in names if c in features.columns]
    keys = distinct_list_keys(listing).select(F.col("acct").alias("acct_id"), F.lit(1).alias("listed"))
    values = features.join(keys, "acct_id", "left").select("listed", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in used])))
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_all"), F.count("listed").alias("n_listed"))
    shifts = _running_shares(counts).groupBy("feature").agg(
        F.max(F.abs(F.col("share_all") - F.col("share_listed"))).alias("shift"))
    columns = [(c, i, "used" if c in used else "zero_filled") for i, c in enumerate(names, 1)]
    columns += [(c, None, "dropped") for c in features.columns if c not in names]
    report = features.sparkSession.createDataFrame(columns, "feature string, position int, status string")
    return report.join(shifts, "feature", "left").select(
        "feature", "position", "status", F.when(F.col("status") == "zero_filled", 0.0).otherwise(F.col("shift")).alias("shift"))


def scoring_feature_rows(listing: DataFrame, features: DataFrame,
                         names: list[str] | None = None) -> DataFrame:
    """One row per distinct list key: own features, or the all-account means.

    ``imputed`` is true for keys without history. Feature columns are doubles
    in ``names`` order.
    """
    names = names or MODEL_FEATURES
    means = feature_means(features, names).first()
    keys = distinct_list_keys(listing).select(F.col("acct").alias("acct_id"))
    aligned = align_features(features, names)
    known = aligned.join(keys, "acct_id", "left_semi").withColumn("imputed", F.lit(False))
    unknown = keys.join(features.select("acct_id"), "acct_id", "left_anti").select(
        "acct_id",
        *[F.lit(float(means[c]) if means[c] is not None else 0.0).alias(c) for c in names],
        F.lit(True).alias("imputed"),
    )
    return known.unionByName(unknown)


def reconcile_labels(listing: DataFrame, scored: DataFrame) -> DataFrame:
    """Every list row with its final label and probability.

    ``scored`` has acct_id, label (the predicted one) and probability for the
    keys that were scored. A matched row takes the predicted label and the
    probability; any other row keeps the list's label (0 if null) and
    probability 0.0. The key is lower-cased after matching; other list
    columns pass through, and an incoming probability column is replaced.
    """
    rows = list_rows(listing)
    keep = [c for c in rows.columns if c not in ("acct", "label", "probability")]
    s = scored.select(F.col("acct_id").alias("_sid"), F.col("label").alias("_pred"),
                      F.col("probability").alias("_prob"))
    joined = rows.join(s, rows["acct"] == s["_sid"], "left")
    given = F.col("label").cast("int") if "label" in rows.columns else F.lit(None).cast("int")
    return joined.select(
        F.lower(F.col("acct")).alias("acct"),
        F.coalesce(F.col("_pred"), given, F.lit(0)).cast("int").alias("label"),
        F.coalesce(F.col("_prob"), F.lit(0.0)).cast("double").alias("probability"),
        *[F.col(f"`{c}`") for c in keep],
    )


def validate_submission(submission: DataFrame, listing: DataFrame) -> DataFrame:
    """One row: row counts, their difference, null keys and labels outside {0, 1}."""
    n_list = listing.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return submission.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("acct").isNull()).alias("null_keys"),
        F.count_if(F.col("label").isNull() | ~F.col("label").isin(0, 1)).alias("bad_labels"),
    ).select(
        F.col("n_rows").cast("long"),
        F.lit(n_list).cast("long").alias("n_list_rows"),
        (F.col("n_rows") - F.lit(n_list)).cast("long").alias("row_count_mismatch"),
        F.col("null_keys").cast("long"),
        F.col("bad_labels").cast("long"),
    )


def label_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label, their share of all rows, ranked largest first (lower label on a tie)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc(label)))
    return counts.select(label, "n", safe_share(F.col("n"), total).alias("share"),
                         rank.cast("int").alias("rank"))
