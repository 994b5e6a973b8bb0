import pytest
from pyspark.sql import functions as F

from acctwatch.operators import sampling as S


def _labeled(spark, n_pos, n_neg):
    rows = [(f"p{i:05d}", 1) for i in range(n_pos)] + [(f"n{i:05d}", 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "acct_id string, alert_flag int")


def test_alert_keys_strip_and_keep_case(spark):
    alerts = spark.createDataFrame([(" A ",), ("A",), ("a",), (None,), ("\t",)], "acct string")
    keys = {r["acct"]: r["n_rows"] for r in S.resolve_alert_keys(alerts).collect()}
    assert keys == {"A": 2, "a": 1}


def test_alert_key_column_choice(spark):
    both = spark.createDataFrame([("A", "B")], "alert_key string, acct string")
    assert [r["acct"] for r in S.resolve_alert_keys(both).collect()] == ["B"]
    only_id = spark.createDataFrame([("A",)], "id string")
    with pytest.raises(ValueError):
        S.resolve_alert_keys(only_id)


def test_undersample_exact_and_repeatable(spark):
    df = _labeled(spark, 30, 500)
    a = S.undersample(df)
    b = S.undersample(df.repartition(7))
    assert a.where("alert_flag = 0").count() == 30
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    other = S.undersample(df, seed=7)
    assert sorted(r[0] for r in a.collect()) != sorted(r[0] for r in other.collect())


def test_undersample_keeps_all_when_few_normals(spark):
    out = S.undersample(_labeled(spark, 5, 3))
    assert out.where("alert_flag = 0").count() == 3 and out.count() == 8


def test_undersample_fails_without_alerts(spark):
    with pytest.raises(ValueError):
        S.undersample(_labeled(spark, 0, 10))


def test_shuffle_positions_are_a_permutation(spark):
    df = _labeled(spark, 40, 60)
    pos = sorted(r["shuffle_pos"] for r in S.shuffle_positions(df).collect())
    assert pos == list(range(1, 101))
    a = {r[0]: r[2] for r in S.shuffle_positions(df.repartition(3)).collect()}
    b = {r[0]: r[2] for r in S.shuffle_positions(df.coalesce(1)).collect()}
    assert a == b


def test_holdout_quotas():
    assert S.holdout_quotas({0: 1005, 1: 1005}) == {0: 201, 1: 201}
    assert S.holdout_quotas({0: 9, 1: 1}) is None
    assert S.holdout_size(10) == 2 and S.holdout_size(2010) == 402
    # v = ceil(1.4) = 2; floors 8//7 = 1 and 6//7 = 0; the larger remainder (class 1) gets the rest.
    assert S.holdout_quotas({0: 4, 1: 3}) == {0: 1, 1: 1}
    # Equal remainders: the lower class gets the extra row.
    assert S.holdout_quotas({0: 5, 1: 5}) == {0: 1, 1: 1}
    assert S.holdout_quotas({0: 3, 1: 3}) == {0: 1, 1: 1}
    assert S.holdout_quotas({0: 2, 1: 2}) == {0: 1, 1: 0}


def test_stratified_split_sizes(spark):
    split = S.stratified_split(_labeled(spark, 23, 77))
    counts = {(r[0], r[1]): r[2] for r in
              split.groupBy("alert_flag", "is_validation").count().collect()}
    quotas = S.holdout_quotas({1: 23, 0: 77})
    assert counts[(1, True)] == quotas[1] and counts[(0, True)] == quotas[0]
    assert counts[(1, False)] + counts[(1, True)] == 23


def test_unstratified_split_when_class_too_small(spark):
    split = S.stratified_split(_labeled(spark, 1, 9))
    assert split.where(F.col("is_validation")).count() == 2 and split.count() == 10


def test_label_accounts_case_sensitive(spark):
    feats = spark.createDataFrame([("A",), ("B",)], "acct_id string")
    keys = spark.createDataFrame([("a", 1), ("B", 2), ("Z", 1)], "acct string, n_rows long")
    out = {r["acct_id"]: r["alert_flag"] for r in S.label_accounts(feats, keys).collect()}
    assert out == {"A": 0, "B": 1}
    assert {r["acct"] for r in S.unmatched_alerts(keys, feats).collect()} == {"a", "Z"}


def test_first_rows_in_hash_order_equal_ranked_ones(spark, monkeypatch):
    monkeypatch.setattr(S, "_BUCKET_HEX", 1)
    df = spark.range(200).select(F.concat(F.lit("k"), F.col("id")).alias("acct_id"))
    ranked = S.hash_positions(df, "acct_id", 7, "x")
    for n in (0, 1, 99, 200, 300):
        got = df.where(S.first_in_hash_order(df, "acct_id", 7, "x", n))
        assert sorted(got.collect()) == sorted(ranked.where(F.col("pos") <= n).select("acct_id").collect())
