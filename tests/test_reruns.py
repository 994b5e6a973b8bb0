"""Jobs that run again after a stop or after new rows arrived."""

import os
import shutil

import pytest

from acctwatch.operators.model import best_round
from acctwatch.sources import tables as IO
from acctwatch.streaming import upsert as UP
from fixtures import golden_transactions


def test_patience_ends_the_search_for_the_best_round():
    curve = [0.5] + [0.6] * 149 + [0.4]
    assert best_round(curve, 100) == 1 and best_round(curve) == 151


def test_stopped_merge_is_not_counted_twice(spark, scratch, monkeypatch):
    txns = golden_transactions(spark)
    UP.upsert_features(spark, scratch, txns, "first")
    real = UP._write_index

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(UP, "_write_index", stop)
    with pytest.raises(KeyboardInterrupt):
        UP.upsert_features(spark, scratch, txns, "second")
    monkeypatch.setattr(UP, "_write_index", real)
    assert {r.acct_id: r.txn_count for r in UP.read_features(spark, scratch).collect()}["B"] == 4
    UP.upsert_features(spark, scratch, txns, "second")
    counts = {r.acct_id: r.txn_count for r in UP.read_features(spark, scratch).collect()}
    assert counts["B"] == 8


def test_threshold_over_several_lines(spark, scratch):
    with open(os.path.join(scratch, "t.json"), "w") as f:
        f.write('{\n  "best_threshold": 0.35\n}\n')
    assert IO.load_threshold(spark, os.path.join(scratch, "t.json")) == 0.35


def test_missing_words_in_csv_files(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as f:
        f.write("acct,code\nNA,01\nx,N/A\n")
    assert [tuple(r) for r in IO.read_raw(spark, path).collect()] == [(None, "01"), ("x", None)]
