"""Explanations, backtest, folds and feature sets on small tables with quick models."""

import os
import random

import pytest
from pyspark.sql import functions as F

from acctwatch.operators import explain as EX
from acctwatch.operators import features as FE
from acctwatch.operators import model as ML
from acctwatch.plans import pipeline as P
from tests.fixtures import SCHEMA, golden_transactions

QUICK = {"params": {"minInstancesPerNode": 2, "maxDepth": 2}, "max_rounds": 3, "patience": 2}


def made_up_transfers(spark, n=600):
    """Accounts b* move large sums at night, mostly late; a* do not."""
    draw = random.Random(4)
    rows = []
    for _ in range(n):
        bad = draw.random() < 0.3
        sender = f"b{draw.randrange(30)}" if bad else f"a{draw.randrange(90)}"
        rows.append((sender, f"a{draw.randrange(90)}", "01", "01", str(draw.randint(5000, 9000) if bad else 20),
                     draw.randint(1, 120), "23:30:00" if bad else "12:00:00", "TWD", str(draw.randint(1, 4))))
    return spark.createDataFrame(rows, SCHEMA)


def test_features_as_of_days_equal_builds_over_the_filtered_log(spark):
    txns = golden_transactions(spark)
    both = FE.account_features_as_of(txns, [2, 9])
    for day in (2, 9):
        got = both.where(F.col("as_of") == day).drop("as_of")
        want = FE.build_account_features(txns.where(F.col("txn_date") <= day))
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_cut_model_equals_a_shorter_fit(spark, scratch):
    df = spark.range(300).select((F.col("id") % 10).cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b"))
    df = df.withColumn("alert_flag", ((F.col("a") > 4) != (F.col("b") > 4)).cast("int"))
    long, short = (ML.fit(df, ["a", "b"], rounds=r, params=QUICK["params"]) for r in (6, 2))
    ML.save_model(ML.first_rounds(long, 2), os.path.join(scratch, "cut"))
    cut = ML.load_model(os.path.join(scratch, "cut"))
    assert ML.score(cut, df).collect() == ML.score(short, df).collect()
    assert ML.tree_model(cut).featureImportances == ML.tree_model(short).featureImportances
    assert ML.first_rounds(long, 6) is long


def test_contributions_equal_scoring_changed_rows(spark):
    draw = random.Random(2)
    rows = [(f"k{i}", draw.randint(0, 9), draw.random(), 1.5) for i in range(80)] + [("mean", 4, 0.5, 1.5)]
    df = spark.createDataFrame(rows, "acct_id string, a long, b double, c double")
    model = ML.fit(df.withColumn("alert_flag", (F.col("a") + F.col("b") * 3 > 6).cast("int")), ["a", "b", "c"],
                   rounds=4, params=QUICK["params"])
    means = {"a": 4.0, "b": 0.5, "c": 1.5}
    got = {}
    for r in EX.feature_contributions(model, df, means).collect():
        got.setdefault(r.acct_id, {})[r.feature] = r
    base = {r.acct_id: r.probability for r in ML.score(model, df).collect()}
    changed = {c: {r.acct_id: r.probability for r in ML.score(model, df.withColumn(c, F.lit(m))).collect()}
               for c, m in means.items()}
    for key, a, b, c in rows:
        assert [got[key][f].value for f in "abc"] == [a, b, c]
        assert all(got[key][f].probability == base[key] for f in "abc")
        assert all(got[key][f].contribution == pytest.approx(base[key] - changed[f][key]) for f in "abc")
        order = sorted("abc", key=lambda f: (-got[key][f].contribution, f))
        assert [got[key][f]["rank"] for f in order] == [1, 2, 3]
    assert all(got["mean"][f].contribution == 0 for f in "abc")


def labelled(spark):
    features = FE.build_account_features(made_up_transfers(spark))
    return P.balanced_set(features.withColumn("alert_flag", F.col("acct_id").startswith("b").cast("int")))
