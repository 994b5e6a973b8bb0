import os

import pytest
from pyspark.sql import functions as F

from acctwatch.operators import features as FE
from acctwatch.operators.transactions import account_legs, clean_transactions
from acctwatch.streaming import upsert as UP
from tests.fixtures import golden_transactions


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def assert_same_features(got, want):
    assert got.columns == want.columns
    got = {r["acct_id"]: r.asDict() for r in got.collect()}
    want = {r["acct_id"]: r.asDict() for r in want.collect()}
    assert set(got) == set(want)
    for k, row in want.items():
        for c, v in row.items():
            assert got[k][c] == (pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v), (k, c)


def test_upsert_matches_full_rebuild_and_refuses_repeats(spark, scratch):
    txns = golden_transactions(spark)
    root = os.path.join(scratch, "table")
    UP.upsert_features(spark, root, txns.where("txn_date <= 2"), "early")
    UP.upsert_features(spark, root, txns.where("txn_date > 2"), "late")
    try:
        UP.upsert_features(spark, root, txns.where("txn_date > 2"), "late")
        raise AssertionError("a repeated batch was merged")
    except UP.BatchAlreadyMerged:
        pass
    assert_same_features(UP.read_features(spark, root), FE.build_account_features(txns))


def test_merges_match_a_full_build_with_very_many_channels(spark, scratch):
    txns = golden_transactions(spark)
    many = spark.range(100_000).select(
        F.lit("A").alias("from_acct"), F.lit("D").alias("to_acct"), F.lit("01").alias("from_acct_type"),
        F.lit("01").alias("to_acct_type"), (F.col("id") % 91).cast("string").alias("txn_amt"),
        (F.col("id") % 5 + 1).cast("int").alias("txn_date"), F.lit("10:00:00").alias("txn_time"),
        F.lit("TWD").alias("currency_type"), F.concat(F.lit("junk"), F.col("id") % 70_000).alias("channel_type"))
    whole = txns.unionByName(many)
    for day in range(1, 6):
        UP.upsert_features(spark, scratch, whole.where(F.col("txn_date") == day), f"day {day}", parts=4)
    assert_same_features(UP.read_features(spark, scratch), FE.build_account_features(whole))


def test_small_batch_rewrites_only_its_parts_and_old_versions_go(spark, scratch):
    txns = golden_transactions(spark)
    UP.upsert_features(spark, scratch, txns, "all", parts=16)
    before = UP.read_index(spark, scratch).slots
    for i in range(4):
        UP.upsert_features(spark, scratch, txns.where("to_acct = 'D'").select("*").withColumn("from_acct", F.lit(None)), f"d{i}")
    after = UP.read_index(spark, scratch).slots
    assert len(before) > 1 and before == after
    folders = [d for d, _, files in os.walk(os.path.join(scratch, "accounts")) if any(f.endswith("parquet") for f in files)]
    assert len(folders) == len(before) + 1


def corrected(spark, scratch, txns, day, rows):
    transfers, table = os.path.join(scratch, "transfers"), os.path.join(scratch, "features")
    UP.store_transfers(txns, transfers)
    UP.upsert_features(spark, table, txns, "first", parts=4)
    return transfers, table, UP.replace_day(spark, transfers, table, day, rows)


def test_corrected_day_equals_a_full_build(spark, scratch):
    txns = golden_transactions(spark)
    wrong = txns.withColumn("to_acct", F.when(F.col("txn_date") == 2, F.concat(F.lit("X"), "to_acct")).otherwise(
        F.col("to_acct"))).withColumn("txn_amt", F.when(F.col("txn_date") == 2, "999999").otherwise(F.col("txn_amt")))
    day = txns.where("txn_date = 2").unionByName(txns.where("txn_date = 2 and to_acct = 'A'"))
    transfers, table, changed = corrected(spark, scratch, wrong, 2, day)
    right = txns.where("txn_date != 2").unionByName(day)
    assert changed
    assert_same_features(UP.read_features(spark, table), FE.build_account_features(right))
    version = UP.read_index(spark, table).version
    assert not UP.replace_day(spark, transfers, table, 2, day.repartition(3))
    assert UP.read_index(spark, table).version == version
    assert UP.replace_day(spark, transfers, table, 2, day.limit(0))
    assert_same_features(UP.read_features(spark, table), FE.build_account_features(txns.where("txn_date != 2")))


@pytest.mark.parametrize("bits", [2, UP.FILTER_BITS])
def test_correction_drops_other_accounts_before_legs_are_shuffled(spark, scratch, monkeypatch, bits):
    txns, plans, state = golden_transactions(spark), [], UP.account_state

    def noted(legs):
        plans.append(legs._jdf.queryExecution().executedPlan().toString())
        return state(legs)

    monkeypatch.setattr(UP, "account_state", noted)
    monkeypatch.setattr(UP, "FILTER_BITS", bits)  # With two bits nearly all accounts look alike.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        day = txns.where("txn_date = 5").withColumn("txn_amt", F.lit("7"))
        _, table, changed = corrected(spark, scratch, txns, 5, day)
        assert changed
        assert_same_features(UP.read_features(spark, table),
                             FE.build_account_features(txns.where("txn_date != 5").unionByName(day)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) == 2 and "BroadcastHashJoin" in plans[1] and "SortMergeJoin" not in plans[1]


def test_correction_stopped_before_the_stored_day_changes(spark, scratch, monkeypatch):
    txns = golden_transactions(spark)
    real = UP._change

    def stop_after(*args):
        real(*args)
        raise KeyboardInterrupt

    day = txns.where("txn_date = 2").withColumn("txn_amt", F.lit("7"))
    transfers, table, _ = corrected(spark, scratch, txns, 9, txns.limit(0))
    monkeypatch.setattr(UP, "_change", stop_after)
    with pytest.raises(KeyboardInterrupt):
        UP.replace_day(spark, transfers, table, 2, day)
    monkeypatch.setattr(UP, "_change", real)
    assert UP.replace_day(spark, transfers, table, 2, day)
    assert_same_features(UP.read_features(spark, table),
                         FE.build_account_features(txns.where("txn_date != 2").unionByName(day)))
