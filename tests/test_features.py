import datetime as dt

import pytest
from pyspark.sql import functions as F

from acctwatch.operators import features as FE
from acctwatch.operators.transactions import account_legs, clean_transactions
from acctwatch.operators.transactions import transaction_quality_report
from acctwatch.plans import queries as Q
from acctwatch.sources.tables import select_transactions
from tests.fixtures import golden_transactions


def _by_acct(df):
    return {r["acct_id"]: r.asDict() for r in df.collect()}


def test_golden_feature_table(spark):
    feats = _by_acct(FE.build_account_features(golden_transactions(spark)))
    assert set(feats) == {"A", "B", "C", "D"}
    a, b, c, d = feats["A"], feats["B"], feats["C"], feats["D"]
    assert [a["txn_count"], b["txn_count"], c["txn_count"], d["txn_count"]] == [5, 4, 1, 1]
    assert a["total_amt"] == 700 and b["total_amt"] == 360 and d["total_amt"] == 0
    assert a["avg_amt"] == pytest.approx(140) and b["min_amt"] == 0
    assert a["std_amt"] == pytest.approx(108.397417, abs=1e-6)
    assert b["std_amt"] == pytest.approx(84.063468, abs=1e-6)
    assert c["std_amt"] == 0 and d["std_amt"] == 0
    assert a["first_txn"] == dt.datetime(2020, 1, 2, 23, 0)
    assert a["last_txn"] == dt.datetime(2020, 1, 3, 22, 0)
    assert b["last_txn"] == dt.datetime(2020, 1, 4, 5, 59, 59)
    assert d["first_txn"] is None and d["last_txn"] is None
    # 23:00 to 22:00 the next day is under 24 hours: one active day.
    assert [a["active_days"], b["active_days"], c["active_days"], d["active_days"]] == [1, 2, 1, 0]
    assert [a["txn_per_day"], b["txn_per_day"], d["txn_per_day"]] == [5, 2, 0]
    assert [a["night_txn_ratio"], b["night_txn_ratio"], c["night_txn_ratio"]] == [0.8, 0.5, 1]
    assert a["self_txn_ratio"] == pytest.approx(0.4) and b["self_txn_ratio"] == 0
    assert a["max_to_avg"] == pytest.approx(2.142857, abs=1e-6)
    assert a["amount_cv"] == pytest.approx(0.774267, abs=1e-6)
    assert [a["channel_nunique"], b["channel_nunique"], c["channel_nunique"]] == [3, 3, 1]
    assert a["is_channel_unk"] == pytest.approx(0.2) and b["is_channel_unk"] == 0.5
    assert a["is_toacct_unk"] == pytest.approx(0.2) and b["is_toacct_unk"] == 0.25
    assert d["is_channel_unk"] == 1 and d["is_toacct_unk"] == 1


def test_legacy_table_zeroes_self_ratio_only(spark):
    txns = golden_transactions(spark)
    new = _by_acct(FE.build_account_features(txns))
    old = _by_acct(FE.build_account_features(txns, legacy=True))
    for k in new:
        assert old[k]["self_txn_ratio"] == 0.0
        assert {c: v for c, v in old[k].items() if c != "self_txn_ratio"} == {
            c: v for c, v in new[k].items() if c != "self_txn_ratio"}


def test_counterparties_and_estimate(spark):
    legs = FE.legs_for_features(clean_transactions(golden_transactions(spark)))
    exact = {r[0]: r[1] for r in FE.counterparty_diversity(legs).collect()}
    approx = {r[0]: r[1] for r in FE.approx_counterparty_diversity(legs).collect()}
    assert exact == {"A": 2, "B": 2, "C": 1, "D": 1}
    assert approx == exact


def test_leg_count_law(spark):
    txns = golden_transactions(spark)
    clean = clean_transactions(txns)
    endpoints = clean.select(F.count("from_acct") + F.count("to_acct")).first()[0]
    assert account_legs(clean).count() == endpoints == 11


def test_cleaning_rules(spark):
    rows = [
        (" \tK1　", "k2 ", "UNK", "unk", "1e3", 1, "25:00:00", None, "-1"),
        ("K1", "K1", None, "-1", "1,250.00", 1, "24:15:00", "UNK", "UNK"),
        ("", "K3", "01", None, "NaN", 1, "12-30-00", "TWD", None),
        ("K4", "K5", "01", "01", "", 2, "00:00:00", "TWD", "2"),
    ]
    df = spark.createDataFrame(rows, "from_acct string, to_acct string, from_acct_type string, "
                               "to_acct_type string, txn_amt string, txn_date int, "
                               "txn_time string, currency_type string, channel_type string")
    out = clean_transactions(select_transactions(df)).collect()
    first, second, third, fourth = out
    assert first["from_acct"] == "K1" and first["to_acct"] == "k2"
    assert first["from_acct_type"] == "-1" and first["to_acct_type"] == "unk"
    assert first["txn_amt"] == 1000.0
    assert first["txn_ts"] == dt.datetime(2020, 1, 3, 1, 0) and first["txn_hour"] is None
    assert first["is_night"] == 0 and first["is_channel_unk"] == 1 and first["is_toacct_unk"] == 0
    assert second["txn_amt"] == 0.0 and second["to_acct_type"] == "-1"
    assert second["is_toacct_unk"] == 1 and second["currency_type"] == "-1"
    assert third["from_acct"] is None and third["txn_ts"] is None and third["txn_amt"] == 0.0
    assert fourth["txn_hour"] == 0 and fourth["is_night"] == 1


def test_quality_report(spark):
    txns = golden_transactions(spark)
    report = {r["check"]: r["n"] for r in transaction_quality_report(
        txns.union(txns.where((F.col("from_acct") == "A") & (F.col("to_acct") == "B")))).collect()}
    assert report["rows"] == 7 and report["repeated_row"] == 1
    assert report["from_acct_missing"] == 1 and report["self_transfer"] == 1
    assert report["amount_invalid"] == 1 and report["time_invalid"] == 1
    assert report["channel_unknown"] == 3 and report["to_type_unknown"] == 2


def test_feature_plan_has_two_shuffles_no_join(spark, data_root):
    from acctwatch.sources.tables import read_transactions

    txns = read_transactions(spark, f"{data_root}/sf0.001/acct_transaction.parquet")
    plan = FE.build_account_features(txns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    assert "collect_set" not in plan
    assert "Join" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_labels_read_two_transfer_columns(spark, data_root):
    plan = Q.label_accounts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<from_acct:string,to_acct:string>" in plan and "txn_amt" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    txns = golden_transactions(spark)
    one = sorted(map(tuple, FE.build_account_features(txns.coalesce(1)).collect()))
    many = sorted(map(tuple, FE.build_account_features(txns.repartition(5)).collect()))
    # Floating sums may differ in the last bit with the order rows meet in.
    for a, b in zip(one, many, strict=True):
        for x, y in zip(a, b, strict=True):
            assert x == pytest.approx(y, rel=1e-12) if isinstance(x, float) else x == y
