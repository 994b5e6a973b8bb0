import math

import pytest

from acctwatch.operators import metrics as M
from tests.fixtures import SCORED


def _scored(spark, rows=SCORED):
    return spark.createDataFrame(rows, "alert_flag int, probability double")


def test_threshold_sweep_worked_example(spark):
    sweep = {round(r["threshold"], 2): r.asDict() for r in M.threshold_sweep(_scored(spark)).collect()}
    assert len(sweep) == 17
    assert (sweep[0.1]["tp"], sweep[0.1]["fp"], sweep[0.1]["fn"]) == (3, 3, 0)
    assert sweep[0.35]["f1"] == pytest.approx(6 / 7)
    assert sweep[0.6]["f1"] == pytest.approx(0.8)
    assert sweep[0.9]["f1"] == pytest.approx(0.5)
    for r in sweep.values():
        assert r["tp"] + r["fn"] == 3 and r["fp"] + r["tn"] == 3


def test_best_threshold_takes_lowest_of_tie(spark):
    best = M.best_threshold(M.threshold_sweep(_scored(spark))).first()
    assert best["best_threshold"] == 0.35 and best["best_f1"] == pytest.approx(6 / 7)


def test_best_threshold_falls_back_when_nothing_scores(spark):
    low = _scored(spark, [(1, 0.01), (0, 0.02)])
    best = M.best_threshold(M.threshold_sweep(low)).first()
    assert best["best_threshold"] == 0.5 and best["best_f1"] == 0.0


def test_metrics_and_matrix_at_best(spark):
    m = M.classification_metrics(_scored(spark), 0.35).first()
    assert (m["precision"], m["recall"], m["n"]) == (0.75, 1.0, 6)
    assert m["accuracy"] == pytest.approx(5 / 6)
    cells = {(r["actual"], r["predicted"]): r["n"] for r in
             M.confusion_matrix(_scored(spark), 0.35).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 0, (1, 1): 3}


def test_metric_arithmetic_on_large_counts(spark):
    counts = spark.createDataFrame([(192, 9, 13, 188)], "tn long, fp long, fn long, tp long")
    m = M.metrics_from_counts(counts).first()
    assert round(m["precision"], 4) == 0.9543 and round(m["recall"], 4) == 0.9353
    assert round(m["f1"], 4) == 0.9447 and round(m["accuracy"], 4) == 0.9453


def test_threshold_is_inclusive(spark):
    out = M.apply_threshold(_scored(spark, [(1, 0.5), (0, 0.4999)]), 0.5).collect()
    assert [r["predicted"] for r in out] == [1, 0]


def test_log_loss_clips(spark):
    rows = [(1, 1.0), (0, 0.0), (1, 0.0)]
    value = M.log_loss(_scored(spark, rows)).first()["log_loss"]
    assert value == pytest.approx(-math.log(1e-15) / 3, rel=1e-6)


def test_full_evaluation_row(spark):
    row = M.full_evaluation(_scored(spark)).first()
    assert row["best_threshold"] == 0.35 and row["f1"] == pytest.approx(row["best_f1"])
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (2, 1, 0, 3)


def test_zero_denominators_give_zero(spark):
    empty = _scored(spark, [(0, 0.1)])
    m = M.classification_metrics(empty, 0.5).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)
