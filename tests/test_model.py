import os

import pytest
from pyspark.sql import functions as F

from acctwatch.operators import boosting
from acctwatch.operators import metrics as M
from acctwatch.operators import model as ML

# Small trees so a short test can split: at most 4 rounds, patience 2.
QUICK = {"minInstancesPerNode": 2, "maxDepth": 3}


def _data(spark, n=120):
    df = spark.range(n).select(
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("acct_id"),
        (F.col("id") % 10).cast("double").alias("a"),
        ((F.col("id") * 7) % 13).cast("double").alias("b"),
    )
    return df.withColumn("alert_flag", (F.col("a") >= 5).cast("int"))


def test_early_stopping_model_scores_and_reloads(spark, scratch):
    df = _data(spark)
    train, valid = df.where(F.col("b") < 10), df.where(F.col("b") >= 10)
    res = ML.fit_with_early_stopping(train, valid, ["a", "b"], params=QUICK, max_rounds=6,
                                     patience=2, first_block=4)
    assert 1 <= res.best_round <= res.rounds_run <= 6
    assert len(res.train_loss) == res.rounds_run
    assert res.train_loss[-1] < res.train_loss[0]
    assert res.valid_loss.index(min(res.valid_loss)) + 1 == res.best_round
    scored = ML.score(res.model, df).select("acct_id", "alert_flag", "probability")
    probs = scored.collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in probs)
    alerted = [r["probability"] for r in probs if r["alert_flag"] == 1]
    normal = [r["probability"] for r in probs if r["alert_flag"] == 0]
    assert sum(alerted) / len(alerted) > sum(normal) / len(normal)
    path = os.path.join(scratch, "model")
    ML.save_model(res.model, path)
    again = ML.score(ML.load_model(path), df).select("acct_id", "probability").collect()
    assert {r[0]: r[1] for r in again} == {r["acct_id"]: r["probability"] for r in probs}
    assert ML.model_features(ML.load_model(path)) == ["a", "b"]


def test_split_importance_counts_every_split(spark, scratch):
    df = _data(spark)
    model = ML.fit(df, ["a", "b"], rounds=3, params=QUICK)
    path = os.path.join(scratch, "m")
    ML.save_model(model, path)
    imp = ML.split_importance(spark, path).collect()
    assert [r["feature"] for r in imp][0] in ("a", "b") and len(imp) == 2
    trees = ML.tree_model(model)
    assert sum(r["importance"] for r in imp) == (trees.totalNumNodes - trees.getNumTrees) // 2
    gain = ML.gain_importance(spark, model).collect()
    assert sum(r["importance"] for r in gain) == pytest.approx(1.0)


def test_best_round_is_earliest_minimum():
    assert ML.best_round([0.5, 0.4, 0.4, 0.45]) == 2


def test_well_separated_classes_end_by_patience(spark):
    df = _data(spark, 300)
    train, valid = df.where(F.col("b") < 10), df.where(F.col("b") >= 10)
    res = ML.fit_with_early_stopping(train, valid, ["a", "b"], params={**QUICK, "stepSize": 0.5}, max_rounds=150,
                                     patience=5)
    assert res.rounds_run == res.best_round + 5 < 150
    assert res.valid_loss[res.best_round - 1] < 0.01
    loss = M.log_loss(ML.score(res.model, valid)).first()["log_loss"]
    assert loss == pytest.approx(res.valid_loss[res.best_round - 1])


def test_trees_do_not_depend_on_how_rows_are_spread(spark, monkeypatch):
    df = _data(spark).withColumn("alert_flag", ((F.col("a") > 4) != (F.col("b") > 6)).cast("int"))
    params = {**QUICK, "subsamplingRate": 1.0}
    whole = ML.score(ML.fit(df, ["a", "b"], rounds=4, params=params), df)
    monkeypatch.setattr(ML, "ROWS_PER_PARTITION", 25)
    spread = ML.score(ML.fit(df, ["a", "b"], rounds=4, params=params), df)
    want = {r.acct_id: r.probability for r in whole.collect()}
    assert {r.acct_id: r.probability for r in spread.collect()} == pytest.approx(want)
    assert all((want[r.acct_id] > 0.5) == (r.alert_flag == 1) for r in df.collect())


def test_trees_prepared_ahead_save_jobs_and_stay_the_same(spark, monkeypatch):
    df = _data(spark, 400).withColumn("alert_flag", ((F.col("a") > 4) != (F.col("b") > 6)).cast("int"))
    monkeypatch.setattr(ML, "ROWS_PER_PARTITION", 150)
    params = {**QUICK, "maxDepth": 4}

    def fitted(rounds):
        spark.sparkContext.setJobGroup(group := f"fit-{rounds}-{boosting.AHEAD}", "")
        model = ML.fit(df, ["a", "b"], rounds=rounds, params=params)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)), ML.score(model, df).collect()

    (few, _), (many, ahead) = fitted(4), fitted(16)
    assert many - few < 2 * 12
    monkeypatch.setattr(boosting, "AHEAD", 0)
    assert fitted(16)[1] == ahead
