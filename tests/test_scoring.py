import pytest

from acctwatch.operators import features as FE
from acctwatch.operators import scoring as SC
from tests.fixtures import golden_transactions


def _features(spark):
    return FE.build_account_features(golden_transactions(spark))


def _listing(spark):
    rows = [("A", 0, 1), (" B ", 0, 2), ("Z", 0, 3), ("Z", 0, 4), ("c", 0, 5), (None, 1, 6)]
    return spark.createDataFrame(rows, "` ACCT ` string, label int, req_id long")


def test_predict_key_column_is_found_loosely(spark):
    rows = SC.list_rows(_listing(spark))
    assert rows.columns[0] == "acct"
    with pytest.raises(ValueError):
        SC.list_rows(spark.createDataFrame([("A",)], "id string"))


def test_imputed_rows_use_all_account_means(spark):
    out = {r["acct_id"]: r.asDict() for r in
           SC.scoring_feature_rows(_listing(spark), _features(spark)).collect()}
    assert set(out) == {"A", "B", "Z", "c"}
    assert out["Z"]["imputed"] and out["c"]["imputed"] and not out["A"]["imputed"]
    assert out["Z"]["txn_count"] == pytest.approx(2.75)
    assert out["c"]["total_amt"] == pytest.approx(340)
    assert out["A"]["txn_count"] == 5.0


def test_coverage_and_cold_start(spark):
    cov = SC.coverage_report(_listing(spark), _features(spark)).first()
    assert (cov["list_rows"], cov["null_keys"], cov["distinct_keys"]) == (6, 1, 4)
    assert (cov["matched_keys"], cov["cold_start_keys"]) == (2, 2)
    cold = {r["acct"]: r["n_rows"] for r in
            SC.cold_start_accounts(_listing(spark), _features(spark)).collect()}
    assert cold == {"Z": 2, "c": 1}
    preview = [(r["rank"], r["acct"]) for r in
               SC.unmatched_preview(SC.cold_start_accounts(_listing(spark), _features(spark))).collect()]
    assert preview == [(1, "Z"), (2, "c")]


def test_reconcile_one_row_per_list_row(spark):
    scored = spark.createDataFrame([("A", 1, 0.9)], "acct_id string, label int, probability double")
    out = {r["req_id"]: r.asDict() for r in SC.reconcile_labels(_listing(spark), scored).collect()}
    assert len(out) == 6
    assert out[1]["acct"] == "a" and out[1]["label"] == 1 and out[1]["probability"] == 0.9
    assert out[2]["acct"] == "b" and out[2]["label"] == 0 and out[2]["probability"] == 0.0
    assert out[6]["acct"] is None and out[6]["label"] == 1


def test_validate_and_distribution(spark):
    scored = spark.createDataFrame([("A", 1, 0.9)], "acct_id string, label int, probability double")
    full = SC.reconcile_labels(_listing(spark), scored)
    check = SC.validate_submission(full.select("acct", "label"), _listing(spark)).first()
    assert (check["n_rows"], check["row_count_mismatch"], check["null_keys"], check["bad_labels"]) == (6, 0, 1, 0)
    dist = {r["label"]: (r["n"], r["rank"]) for r in SC.label_distribution(full).collect()}
    assert dist == {0: (4, 1), 1: (2, 2)}


def test_align_fills_missing_and_drops_extras(spark):
    aligned = SC.align_features(_features(spark), ["txn_count", "nope"])
    assert aligned.columns == ["acct_id", "txn_count", "nope"]
    assert {r["nope"] for r in aligned.collect()} == {0.0}
