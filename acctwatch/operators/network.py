"""Analyses that follow the links between accounts through the whole transfer network."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctwatch.functions.columns import epoch_seconds, strip_key
from acctwatch.session import discard, work_path

# Share of the score that alerted accounts get afresh; the rest flows along links.
RESTART = 0.15
# Scores are final once no account's changes by more than this share of it.
TOLERANCE = 1e-4
# An account with more links than this has them dealt to several tasks.
LINKS_PER_PART = 100_000
# Money counts as passed on within so many seconds.
DAY = 86_400


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, which ends its lineage."""
    path = work_path(df.sparkSession, f"acctwatch-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def bucket_space(spark: SparkSession) -> Iterator[str]:
    """The name of a new database for tables that ``deal_out`` writes; dropped with them at the end."""
    name = f"acctwatch_{uuid.uuid4().hex}"
    spark.sql(f"create database {name} location '{work_path(spark, name)}'")
    try:
        yield name
    finally:
        spark.sql(f"drop database {name} cascade")


def deal_out(df: DataFrame, table: str, *keys: str) -> DataFrame:
    """Add ``df`` to a table dealt out by ``keys``, which joins and sums by them read without moving it."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, *keys).write.bucketBy(n, *keys).sortBy(*keys).mode("append").saveAsTable(table)
    return df.sparkSession.table(table)


def account_links(txns: DataFrame) -> DataFrame:
    """(acct_id, other, n): transfers between two different accounts in either direction, from both ends."""
    ends = txns.select(strip_key(F.col("from_acct")).alias("a"), strip_key(F.col("to_acct")).alias("b")).where("a != b")
    both = [F.struct(F.col(x).alias("acct_id"), F.col(y).alias("other")) for x, y in ("ab", "ba")]
    return (ends.select(F.inline(F.array(*both)))
            .groupBy("acct_id", "other").agg(F.count(F.lit(1)).alias("n")))


def risk_by_association(links: DataFrame, alert_keys: DataFrame, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """(acct_id, alert_flag, risk_score) for every linked account: suspicion that spreads from alerted ones.

    An account passes 85% of its score to the accounts it is linked with, by
    their shares of its transfers; alerted accounts (``alert_keys``: acct) get
    the rest in equal parts. Scores add up to 1; accounts that no chain of links
    joins to an alerted one have exactly 0. Fails if no alerted account is linked.

    Each step joins the scores to the links and adds up per receiver. Steps are
    combined with the two states before them by the weights of the Chebyshev
    iteration, which needs about a quarter of the steps. Links stay where they
    are; those of a hub lie in several parts, each of which gets the hub's score.
    Every step moves sums for all links, so accounts have numbers there, which
    are much shorter than their keys.
    """
    links = saved(links)
    totals = links.groupBy("acct_id").agg(F.sum("n").alias("total"), F.ceil(
        F.count(F.lit(1)) / links_per_part).cast("int").alias("parts"))
    flags = alert_keys.select(F.col("acct").alias("acct_id"), F.lit(1).alias("alert_flag")).distinct()
    accounts = saved(totals.join(flags, "acct_id", "left").fillna(0, ["alert_flag"])
                     .withColumn("id", F.monotonically_increasing_id()))
    seeds = accounts.where("alert_flag = 1").count()
    if seeds == 0:
        raise ValueError("no alerted account has a transfer with another account")

    part = F.pmod(F.xxhash64("to"), F.col("parts")).cast("int").alias("part")
    receivers = accounts.select(F.col("acct_id").alias("other"), F.col("id").alias("to"))
    dealt = (links.join(accounts.select("acct_id", "id", "parts"), "acct_id").join(receivers, "other")
             .select("id", part, "to", "n"))
    with bucket_space(links.sparkSession) as space:
        scores = _settled_scores(deal_out(dealt, f"{space}.links", "id", "part"), accounts.drop("acct_id"), seeds)
    return accounts.join(scores, "id").select("acct_id", F.col("alert_flag").cast("int").alias("alert_flag"), "risk_score")


def _settled_scores(links: DataFrame, accounts: DataFrame, seeds: int) -> DataFrame:
    """(id, risk_score) after steps until no score moves. Each state is written, as the next step reads it twice."""
    spark = links.sparkSession
    fresh = F.col("alert_flag") * (RESTART / seeds)
    state, folder = accounts.select("*", F.lit(0.0).alias("old"), fresh.alias("score")), None
    spread = 1 - RESTART
    weight = 1 / (1 - spread ** 2 / 2)
    while True:
        sent = state.where("score != 0").select(
            "id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            (spread * F.col("score") / F.col("total")).alias("each"))
        received = (links.join(sent, ["id", "part"]).groupBy(F.col("to").alias("id"))
                    .agg(F.sum(F.col("each") * F.col("n")).alias("got")))
        score = F.col("old") + weight * (fresh + F.coalesce("got", F.lit(0.0)) - F.col("old"))
        moved = F.greatest(F.abs(F.col("new") - F.col("score")), F.abs(F.col("score") - F.col("old")))
        before, folder = folder, work_path(spark, f"acctwatch-scores-{uuid.uuid4().hex}")
        (state.join(received, "id", "left").withColumn("new", score).select(
            "id", "total", "parts", "alert_flag", F.col("score").alias("old"), F.col("new").alias("score"),
            (moved > TOLERANCE * F.col("new")).alias("moving")).write.parquet(folder))
        if before:
            discard(spark, before)
        state = spark.read.parquet(folder)
        weight = 1 / (1 - spread ** 2 * weight / 4)
        check = state.agg(F.count_if("moving").alias("moving"), F.sum("score").alias("sum")).first()
        if check["moving"] == 0:
            return state.select("id", (F.col("score") / check["sum"]).alias("risk_score"))
        state = state.drop("moving")


def trace_money(clean: DataFrame, alert_keys: DataFrame) -> DataFrame:
    """Every account that money of alerted accounts may have reached, passed on within a day each time.

    ``clean`` are cleaned transfers, ``alert_keys`` distinct keys (acct). A transfer
    by an alerted account is on the trail at step 1; one by another account is if
    that account received a trail transfer earlier, by a day at most, one step
    after the lowest such. Columns: acct_id, alert_flag, steps (the lowest
    received), first_received, n_transfers, received_amt.

    Whether a transfer is on the trail follows from two times: the first trail
    receipt of its sender on the same day, and the last one on the day before. So
    the receipts of each step are kept as one row per account and day. Transfers
    are dealt out by sender and day once and stay there; a step moves and writes
    only what it newly found.
    """
    spark = clean.sparkSession
    keys = alert_keys.select(F.col("acct").alias("acct_id"), F.lit(1).alias("alerted")).distinct()
    at = epoch_seconds(F.col("txn_ts"))
    sent = (clean.where("txn_ts is not null and from_acct != to_acct")
            .select(F.col("from_acct").alias("acct_id"), F.floor(at / DAY).alias("day"), at.alias("at"),
                    F.col("to_acct").alias("to"), F.col("txn_amt").alias("amount"))
            .join(keys, "acct_id", "left"))
    with bucket_space(spark) as space:
        transfers, step = deal_out(sent, f"{space}.transfers", "acct_id", "day"), 1
        receipts = deal_out(_receipts(transfers.where("alerted = 1"), step), f"{space}.receipts", "acct_id", "day")
        while not receipts.where(F.col("step") == step).isEmpty():
            is_new = F.col("step") == step
            reach = receipts.groupBy("acct_id", "day").agg(
                *[f(F.when(new, F.col(c))).alias(f"{c}_{when}") for f, c in ((F.min, "first"), (F.max, "last_before"))
                  for when, new in (("now", is_new), ("then", ~is_new))]).where("first_now is not null or last_before_now is not null")

            def reached(when):
                return F.coalesce(F.col("at") > F.col(f"first_{when}"), F.lit(False)) | F.coalesce(
                    F.col("at") - F.col(f"last_before_{when}") <= DAY, F.lit(False))

            found = transfers.where("alerted is null").join(reach, ["acct_id", "day"]).where(reached("now") & ~reached("then"))
            step += 1
            receipts = deal_out(_receipts(found, step), f"{space}.receipts", "acct_id", "day")
        found = saved(receipts.where("n > 0").groupBy("acct_id").agg(
            F.min("step").alias("steps"), F.min("first").alias("first"), F.sum("n").alias("n_transfers"),
            F.sum("amount").alias("received_amt")))
    return found.join(keys, "acct_id", "left").select(
        "acct_id", F.coalesce("alerted", F.lit(0)).alias("alert_flag"), "steps",
        F.timestamp_add("SECOND", F.col("first"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("first_received"),
        "n_transfers", "received_amt")


def _receipts(sent: DataFrame, step: int) -> DataFrame:
    """What each account received on a day, and once more for the next day, which the last receipt reaches into."""
    daily = sent.groupBy(F.col("to").alias("acct_id"), "day").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    none = F.lit(None).cast("long")
    own = F.struct("day", "first", none.alias("last_before"), "n", "amount")
    following = F.struct((F.col("day") + 1).alias("day"), none.alias("first"), F.col("last").alias("last_before"),
                         F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("amount"))
    return daily.select("acct_id", F.inline(F.array(own, following)), F.lit(step).alias("step"))


def pass_through_bursts(legs: DataFrame) -> DataFrame:
    """Per account, the most money that came in within a day and left within the next.

    ``legs`` has one row per transfer and account. For each second t with a
    receipt, received_amt covers the day up to t and sent_amt the day after it;
    the burst is the earliest t at which the smaller of both is largest. Accounts
    that passed on nothing have no row.

    Each sum changes when a transfer enters or leaves its day, so both are
    running totals of such changes. They start anew every calendar day with what
    is then within reach, which splits hubs by day. A transfer is sent once to
    each of the two days that it counts in, and turned into changes only there.
    """
    own = legs.where("txn_ts is not null and (counterparty is null or counterparty != acct_id)").select(
        "acct_id", epoch_seconds(F.col("txn_ts")).alias("at"), "amount", (F.col("role") == "to").alias("received"))
    at, amount, zero, start = F.col("at"), F.col("amount"), F.lit(0.0), F.col("day") * DAY
    that_day = F.floor(at / DAY)
    days = F.when(F.col("received"), F.array(that_day, that_day + 1)).otherwise(F.array(that_day - 1, that_day))
    dealt = own.select("acct_id", F.explode(days).alias("day"), "at", "amount", "received").repartition("acct_id", "day")

    def change(at, received, sent, receipt=False):
        return F.struct(at.alias("at"), received.alias("received"), sent.alias("sent"), F.lit(receipt).alias("receipt"))

    same_day = that_day == F.col("day")
    came = F.when(same_day, F.array(change(at, amount, zero, True))).otherwise(
        F.array(change(start, amount, zero), change(at + DAY, -amount, zero)))
    went = F.when(same_day, F.array(change(start, zero, amount), change(at, zero, -amount))).otherwise(
        F.array(change(at - DAY, zero, amount)))
    changes = dealt.select("acct_id", "day", F.inline(F.when(F.col("received"), came).otherwise(went))).groupBy(
        "acct_id", "day", "at").agg(F.sum("received").alias("received"), F.sum("sent").alias("sent"),
                                    F.max("receipt").alias("receipt"))
    so_far = Window.partitionBy("acct_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select("acct_id", "at", "receipt", *[F.round(F.sum(c).over(so_far), 2).alias(c)
                                                          for c in ("received", "sent")]).where("receipt")
    burst = F.struct(F.least("received", "sent").alias("passed"), (-F.col("at")).alias("back"), "received", "sent")
    best = totals.where("received > 0 and sent > 0").groupBy("acct_id").agg(F.max(burst).alias("b"))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return best.select("acct_id", F.timestamp_add("SECOND", -F.col("b.back"), start).alias("burst_ts"),
                       F.col("b.received").alias("received_amt"), F.col("b.sent").alias("sent_amt"),
                       F.col("b.passed").alias("passed_amt"))
