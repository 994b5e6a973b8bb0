"""Reading deliveries and checking inputs before scoring."""

import os
import random

import pytest

from acctwatch.operators import scoring as SC
from acctwatch.sources import tables as IO

HEADER = "channel_type,txn_date,to_acct,from_acct,txn_amt,txn_time,to_acct_type"


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_csv_fields_keep_all_but_missing_words(spark, scratch):
    log = write(scratch, "t.csv", HEADER + '\n01,3,"a, ""b""\r\nc", x ,"1,250.00",NA,UNK\n\xa0NA ,4,　é,nan,"",#N/A,01\n')
    lists = [write(scratch, f"{k}.csv", f"{k},event_date\nx,7\nNULL,8\n") for k in ("alert_key", "acct_id")]
    IO.import_delivery(spark, log, *lists, os.path.join(scratch, "out"))
    rows = spark.read.parquet(IO.table_path(os.path.join(scratch, "out"), "acct_transaction"))
    got = [tuple(r) for r in rows.select(*HEADER.split(",")).orderBy("txn_date").collect()]
    assert got == [("01", 3, 'a, "b"\r\nc', " x ", "1,250.00", None, "UNK"), ("\xa0NA ", 4, "　é", None, None, None, "01")]
    alerts = spark.read.parquet(IO.table_path(os.path.join(scratch, "out"), "acct_alert"))
    assert sorted(map(tuple, alerts.collect()), key=str) == [("x", 7), (None, 8)]
    with pytest.raises(ValueError, match="no key column"):
        IO.import_delivery(spark, log, log, lists[1], os.path.join(scratch, "none"))
    assert not os.path.exists(os.path.join(scratch, "none"))


def test_shift_of_listed_accounts_equals_the_largest_gap(spark):
    draw = random.Random(1)
    rows = [(f"k{i}", draw.randint(0, 6), draw.random(), "x") for i in range(300)]
    features = spark.createDataFrame(rows, "acct_id string, a long, b double, note string").repartition(7)
    listed = [f"k{i}" for i in range(0, 300, 3) if draw.random() < 0.8]
    listing = spark.createDataFrame([(f" {k} ", 0) for k in [*listed, *listed[:9], "new"]], "acct string, label int")
    got = {r.feature: r for r in SC.scoring_input_check(features, ["b", "a", "zz"], listing).collect()}
    for name, at in (("a", 1), ("b", 2)):
        own = [r[at] for r in rows if r[0] in listed]
        gap = max(abs(sum(v <= x for v in own) / len(own) - sum(r[at] <= x for r in rows) / 300) for x in
                  [r[at] for r in rows])
        assert got[name].shift == pytest.approx(gap) and got[name].status == "used"
    assert tuple(got["zz"]) == ("zz", 3, "zero_filled", 0.0) and tuple(got["note"]) == ("note", None, "dropped", None)
    nobody = SC.scoring_input_check(features, ["a"], listing.where("acct = 'new'"))
    assert [r.shift for r in nobody.where("feature = 'a'").collect()] == [None]
