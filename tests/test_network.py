"""Network analyses against exact solutions on small graphs."""

import os
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctwatch.operators import network as N
from acctwatch.operators.transactions import account_legs

TXN = "from_acct string, to_acct string"


def exact_scores(pairs, alerted):
    names = sorted({x for p in pairs for x in p if p[0] != p[1] and None not in p})
    at = {x: i for i, x in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for a, b in pairs:
        if a and b and a != b:
            weights[at[a], at[b]] += 1
            weights[at[b], at[a]] += 1
    seeds = np.array([x in alerted for x in names], float)
    flow = 0.85 * weights / weights.sum(axis=0)
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - flow, 0.15 * seeds / seeds.sum())))


def made_up_network():
    draw = random.Random(3)
    hub = [("hub", f"c{i}") for i in range(60)]
    chain = [(f"c{i}" if i == 0 else f"s{i}", f"s{i + 1}") for i in range(14)]
    busy = [(f"c{draw.randrange(60)}", f"c{draw.randrange(60)}") for _ in range(90)]
    return hub + chain + busy + busy[:9] + [("far", "away"), ("lone", "lone"), (None, "c1"), ("c2", None)]


def test_scores_equal_the_exact_solution(spark):
    pairs, alerted = made_up_network(), {"c3", "s9", "C4"}
    keys = spark.createDataFrame([("c3",), ("s9",), ("C4",), ("c3",), ("unknown",)], "acct string")
    links = N.account_links(spark.createDataFrame([(a and f" {a}\t", b) for a, b in pairs], TXN))
    got = {r.acct_id: r for r in N.risk_by_association(links, keys, links_per_part=7).collect()}
    want = exact_scores(pairs, alerted)
    assert set(got) == set(want) and "lone" not in got
    assert sum(r.risk_score for r in got.values()) == pytest.approx(1)
    assert got["far"].risk_score == got["away"].risk_score == 0
    assert all(got[x].risk_score == pytest.approx(want[x], rel=1e-3) for x in want)
    assert {x for x, r in got.items() if r.alert_flag} == {"c3", "s9"}


def test_alerts_without_links_fail(spark):
    links = N.account_links(spark.createDataFrame([("a", "b"), ("x", "x")], TXN))
    with pytest.raises(ValueError, match="no alerted account"):
        N.risk_by_association(links, spark.createDataFrame([("x",)], "acct string"))


def timed_transfers(spark, n=260):
    """(sender, receiver, second, amount) in steps of six hours, so that whole days and ties are common."""
    draw = random.Random(8)
    rows = [(f"k{draw.randrange(25)}", f"k{draw.randrange(25)}", draw.randrange(60) * 21_600 + draw.choice([0, 0, 1]),
             draw.randint(1, 999) / 4) for _ in range(n)]
    rows += rows[:5] + [("solo", "solo", 5, 1.0), ("k1", None, 9, 7.0), (None, "k2", 21_600, 3.5)]
    df = spark.createDataFrame(rows, "from_acct string, to_acct string, at long, txn_amt double")
    start = F.lit("2020-01-02 00:00:00").cast("timestamp_ntz")
    return rows, df.withColumn("txn_ts", F.timestamp_add("SECOND", F.col("at"), start))


def seconds(ts):
    return int((ts - datetime(2020, 1, 2)).total_seconds())


def test_trail_equals_brute_force(spark):
    rows, df = timed_transfers(spark)
    alerted = {"k3", "K4", "k17"}
    links = [r for r in rows if None not in r and r[0] != r[1]]
    step = {i: 1 for i, r in enumerate(links) if r[0] in alerted}
    for at in sorted({r[2] for r in links}):
        for i, r in enumerate(links):
            if r[2] == at and i not in step:
                got = [step[j] for j, x in enumerate(links) if j in step and x[1] == r[0] and at - 86_400 <= x[2] < at]
                if got:
                    step[i] = 1 + min(got)
    want = {}
    for i, s in step.items():
        want.setdefault(links[i][1], []).append((s, links[i][2], links[i][3]))
    found = N.trace_money(df, spark.createDataFrame([(x,) for x in alerted], "acct string")).collect()
    assert max(step.values()) > 3 and len(step) < len(links)
    assert {r.acct_id: (r.alert_flag, r.steps, seconds(r.first_received), r.n_transfers, r.received_amt) for r in found} == {
        k: (int(k in alerted), min(x[0] for x in v), min(x[1] for x in v), len(v), sum(x[2] for x in v)) for k, v in want.items()}


def test_bursts_equal_brute_force(spark):
    rows, df = timed_transfers(spark)
    legs = account_legs(df.withColumns({c: F.lit(0) for c in ("txn_hour", "is_night", "channel_type", "to_acct_type")}))
    want = {}
    for k in {x for r in rows for x in r[:2] if x}:
        came = [(t, x) for a, b, t, x in rows if b == k != a]
        went = [(t, x) for a, b, t, x in rows if a == k != b]
        best = min(((-min(i, o), t, i, o) for t, i, o in (
            (t, sum(x for s, x in came if t - 86_400 < s <= t), sum(x for s, x in went if t < s <= t + 86_400))
            for t, _ in came)), default=(0,))
        if best[0] < 0:
            want[k] = (best[1], best[2], best[3], -best[0])
    got = {r.acct_id: (seconds(r.burst_ts), r.received_amt, r.sent_amt, r.passed_amt) for r in N.pass_through_bursts(legs).collect()}
    assert got == want and len(want) > 20


def kept_bytes(spark):
    """Size of all files under the shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir")
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(root) for f in files)


def test_steps_of_the_trail_leave_other_transfers_alone(spark):
    hops = [(f"h{i}", f"h{i + 1}", i * 60, 1.0) for i in range(6)]
    others = [(f"sender {i:040}", f"receiver {i:040}", i, 1.0) for i in range(5000)]
    df = spark.createDataFrame(hops + others, "from_acct string, to_acct string, at long, txn_amt double")
    start = F.lit("2020-01-02 00:00:00").cast("timestamp_ntz")
    before = kept_bytes(spark)
    found = N.trace_money(df.withColumn("txn_ts", F.timestamp_add("SECOND", F.col("at"), start)),
                          spark.createDataFrame([("h0",)], "acct string"))
    assert {r.acct_id: r.steps for r in found.collect()} == {f"h{i}": i for i in range(1, 7)}
    assert kept_bytes(spark) - before < 500_000


def test_steps_of_the_scores_leave_one_state(spark):
    tree = spark.createDataFrame([(f"account {i:040}", f"account {i // 15:040}") for i in range(1, 3000)], TXN)
    before = kept_bytes(spark)
    scores = N.risk_by_association(N.account_links(tree), spark.createDataFrame([(f"account {7:040}",)], "acct string"))
    assert scores.count() == 3000
    assert kept_bytes(spark) - before < 300_000


def test_bursts_move_transfers_once(spark):
    _, df = timed_transfers(spark)
    legs = account_legs(df.withColumns({c: F.lit(0) for c in ("txn_hour", "is_night", "channel_type", "to_acct_type")}))
    plan = N.pass_through_bursts(legs)._jdf.queryExecution().executedPlan().toString()
    # One exchange deals out the transfers, the other brings together the best of each task.
    assert plan.count("Exchange hashpartitioning") == 2
