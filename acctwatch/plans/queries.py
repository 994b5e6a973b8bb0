"""Named analyses over a data folder holding acct_transaction, acct_alert and acct_predict.

Every function takes (spark, data_dir) and returns a DataFrame; the inputs are
the Parquet tables in ``data_dir``. Work that later steps reuse (the feature
table, the training set, the model) is written under the session's shared
checkpoint folder, in a run folder named after the data folder, and resumed
from there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctwatch.functions.columns import epoch_seconds
from acctwatch.operators import explain as EX
from acctwatch.operators import features as FE
from acctwatch.operators import metrics as M
from acctwatch.operators import model as ML
from acctwatch.operators import sampling as S
from acctwatch.operators import scoring as SC
from acctwatch.operators import network as N
from acctwatch.operators.transactions import account_ids
from acctwatch.operators.transactions import (
    account_legs as _account_legs,
)
from acctwatch.operators.transactions import (
    clean_transactions as _clean_transactions,
)
from acctwatch.operators.transactions import (
    transaction_quality_report as _quality_report,
)
from acctwatch.plans import pipeline as P
from acctwatch.session import checkpoint_root, work_path
from acctwatch.streaming import upsert as UP
from acctwatch.sources import tables as IO

# Bumped whenever stored results would change, so old runs are not reused.
RESULT_VERSION = "4"
# Optional session setting that separates run folders, e.g. one per benchmark run.
RUN_TAG_KEY = "acctwatch.runTag"


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return IO.read_transactions(spark, IO.table_path(data_dir, "acct_transaction"))


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return IO.read_raw(spark, IO.table_path(data_dir, "acct_alert"))


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return IO.read_raw(spark, IO.table_path(data_dir, "acct_predict"))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_transactions(_txn(spark, data_dir))


def _legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.legs_for_features(_clean(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.build_account_features(_txn(spark, data_dir))


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_ids(_txn(spark, data_dir))


def _saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, for steps that read it more than once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _inputs_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Changes with any file of the three input tables; only file listings are read."""
    paths = [IO.table_path(data_dir, t) for t in ("acct_transaction", "acct_alert", "acct_predict")]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")))
    return str(files.agg(F.count("h"), F.sum("h")).first())


def run_layout(spark: SparkSession, data_dir: str, tag: str = "workflow") -> P.Layout:
    """The run folder for the present inputs under the shared checkpoint folder.

    New or changed input files lead to a new folder, so a finished run is only
    reused for the inputs it read.
    """
    run_tag = spark.conf.get(RUN_TAG_KEY, "")
    digest = hashlib.sha1(
        f"{RESULT_VERSION}:{run_tag}:{data_dir}:{_inputs_fingerprint(spark, data_dir)}".encode()).hexdigest()[:16]
    return P.Layout(work_path(spark, "acctwatch", f"{tag}-{digest}"))


def _workflow(spark: SparkSession, data_dir: str, upto: str) -> P.Layout:
    layout = run_layout(spark, data_dir)
    P.run_workflow(
        spark,
        IO.table_path(data_dir, "acct_transaction"),
        IO.table_path(data_dir, "acct_alert"),
        IO.table_path(data_dir, "acct_predict"),
        layout,
        upto=upto,
    )
    return layout


# Cleaning and legs -----------------------------------------------------------

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned transfers, written as the cleaned transfer table."""
    out = run_layout(spark, data_dir, "clean").path("clean_transactions")
    IO.write_table(_clean(spark, data_dir), out)
    return spark.read.parquet(out)


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the dirty values the cleaning step repairs."""
    return _quality_report(_txn(spark, data_dir))


def account_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One leg per non-null endpoint of every transfer."""
    return _account_legs(_clean(spark, data_dir))


# Per-account feature blocks --------------------------------------------------

def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.amount_stats(_legs(spark, data_dir))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.activity_span(_legs(spark, data_dir))


def night_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.night_ratio(_legs(spark, data_dir))


def self_txn_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.self_txn_ratio(_legs(spark, data_dir))


def channel_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.channel_diversity(_legs(spark, data_dir))


def unknown_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.unknown_ratios(_legs(spark, data_dir))


def counterparty_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.counterparty_diversity(_legs(spark, data_dir))


def approx_counterparty_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.approx_counterparty_diversity(_legs(spark, data_dir))


def build_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, written (replacing the previous one) and read back."""
    layout = run_layout(spark, data_dir, "features")
    P.run_features(spark, IO.table_path(data_dir, "acct_transaction"), layout)
    return P.read_features(spark, layout)


def build_account_features_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy feature layout: self-transfer ratio always 0, CSV in key order."""
    out = run_layout(spark, data_dir, "legacy").path("account_features_csv")
    table = FE.build_account_features(_txn(spark, data_dir), legacy=True)
    schema = table.schema
    IO.write_table(table, out, fmt="csv", sort_by="acct_id")
    return IO.read_table(spark, out, schema=schema, fmt="csv")


def busiest_accounts(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The accounts with the most legs and their share of all legs.

    A bounded top-k: each task keeps its ``top`` best rows, so no task sees
    more than ``top`` rows per partition.
    """
    stats = _saved(FE.amount_stats(_legs(spark, data_dir)))
    total = stats.agg(F.sum("txn_count").alias("t")).first()["t"] or 0
    best = stats.orderBy(F.desc("txn_count"), F.asc("acct_id")).limit(top)
    w = Window.orderBy(F.desc("txn_count"), F.asc("acct_id"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "acct_id", "txn_count", "total_amt",
        (F.col("txn_count") / F.lit(float(total) if total else None)).alias("leg_share"),
    )


def unusual_largest_transfer_ranking(spark: SparkSession, data_dir: str,
                                     top: int = 100) -> DataFrame:
    """Accounts whose largest transfer most exceeds their mean, with night share."""
    feats = _features(spark, data_dir)
    best = feats.orderBy(F.desc("max_to_avg"), F.asc("acct_id")).limit(top)
    w = Window.orderBy(F.desc("max_to_avg"), F.asc("acct_id"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "acct_id", "max_to_avg", "max_amt",
        "avg_amt", "txn_count", "night_txn_ratio")


# Labels and sampling ---------------------------------------------------------

def resolve_alert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.resolve_alert_keys(_alerts(spark, data_dir))


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.label_accounts(_features(spark, data_dir), S.resolve_alert_keys(_alerts(spark, data_dir)))


def label_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.label_accounts(_accounts(spark, data_dir), S.resolve_alert_keys(_alerts(spark, data_dir)))


def alert_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.class_counts(label_accounts(spark, data_dir))


def unmatched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.unmatched_alerts(S.resolve_alert_keys(_alerts(spark, data_dir)),
                              _accounts(spark, data_dir))


def alert_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A risk score by association for every account that is linked with another one."""
    return N.risk_by_association(N.account_links(_txn(spark, data_dir)), S.resolve_alert_keys(_alerts(spark, data_dir)))


def trace_alerted_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that money of alerted accounts may have reached, from hand to hand."""
    return N.trace_money(_clean(spark, data_dir), S.resolve_alert_keys(_alerts(spark, data_dir)))


def pass_through_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most money that each account received within a day and sent on within the next."""
    return N.pass_through_bursts(_account_legs(_clean(spark, data_dir)))


def activity_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's first and last transfer time as Unix seconds, free of the session's time zone."""
    seconds = [epoch_seconds(F.col(c).cast("timestamp_ntz")).alias(c) for c in ("first_txn", "last_txn")]
    return _features(spark, data_dir).select("acct_id", *seconds)


def undersample_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.undersample(_saved(label_accounts(spark, data_dir)))


def _training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.read_training_set(spark, _workflow(spark, data_dir, "training_set"))


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balanced training set, as written (in seeded shuffled order)."""
    return _training_set(spark, data_dir).select(*FE.FEATURE_COLUMNS, "alert_flag")


def shuffle_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training_set(spark, data_dir).select("acct_id", "alert_flag", "shuffle_pos")


def training_set_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.class_counts(_training_set(spark, data_dir))


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stratified_split(_saved(label_accounts(spark, data_dir))).select(
        "acct_id", "alert_flag", "is_validation")


def holdout_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    split = stratified_holdout_split(spark, data_dir)
    return split.groupBy("alert_flag", "is_validation").agg(F.count(F.lit(1)).alias("n"))


def alerted_vs_normal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each model feature per class of alerted and normal accounts."""
    labeled = _labeled(spark, data_dir)
    return labeled.groupBy("alert_flag").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in FE.MODEL_FEATURES])


# Training --------------------------------------------------------------------

def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out quality of the classifier trained by the workflow (one row)."""
    return P.read_holdout_metrics(spark, _workflow(spark, data_dir, "training"))


def _model_layout(spark: SparkSession, data_dir: str) -> P.Layout:
    return _workflow(spark, data_dir, "training")


def train_alert_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's ordered feature list."""
    layout = _model_layout(spark, data_dir)
    names = ML.model_features(ML.load_model(layout.model))
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)],
                                 "position int, feature string")


def score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class probability for every account with history."""
    layout = _model_layout(spark, data_dir)
    feats = P.read_features(spark, layout)
    return ML.score(ML.load_model(layout.model), feats).select("acct_id", "probability")


def validation_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _model_layout(spark, data_dir)
    return spark.read.parquet(layout.loss_curve)


def early_stopping_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best hold-out round, its loss, and the rounds the stopping rule ran."""
    curve = validation_loss_curve(spark, data_dir)
    return curve.agg(
        F.min_by(F.col("round"), F.struct("valid_log_loss", "round")).cast("int").alias("best_round"),
        F.min("valid_log_loss").alias("best_valid_log_loss"),
        F.max("round").cast("int").alias("rounds_run"),
    )


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _model_layout(spark, data_dir)
    return ML.split_importance(spark, layout.model)


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _model_layout(spark, data_dir)
    return ML.gain_importance(spark, ML.load_model(layout.model))


# Days by which the backtest's models are trained.
BACKTEST_DAYS = [60, 90]


# Scoring ---------------------------------------------------------------------

def resolve_predict_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.resolve_predict_keys(_listing(spark, data_dir), _accounts(spark, data_dir))


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.feature_means(_features(spark, data_dir))


def cold_start_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.cold_start_accounts(_listing(spark, data_dir), _accounts(spark, data_dir))


def scoring_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.scoring_feature_rows(_listing(spark, data_dir), _saved(_features(spark, data_dir)))


def list_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.coverage_report(_listing(spark, data_dir), _accounts(spark, data_dir))


def unmatched_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.unmatched_preview(cold_start_accounts(spark, data_dir))


# A model feature list with one feature the table lacks: aligning fills it with 0.
ALIGN_EXAMPLE_FEATURES = FE.MODEL_FEATURES + ["counterparty_count"]


def align_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.align_features(_features(spark, data_dir), ALIGN_EXAMPLE_FEATURES)


def scoring_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unused columns before scoring, and how unusual the listed accounts are."""
    return SC.scoring_input_check(_saved(_features(spark, data_dir)), ALIGN_EXAMPLE_FEATURES, _listing(spark, data_dir))


def predict_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full predictions of the workflow: one row per list row."""
    layout = _workflow(spark, data_dir, "prediction")
    return spark.read.parquet(layout.full_predictions).select(
        "acct", "label", "probability", "req_id")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature of every listed account raises or lowers its predicted probability."""
    layout = _model_layout(spark, data_dir)
    model, threshold = ML.load_model(layout.model), IO.load_threshold(spark, layout.threshold)
    features, names = P.read_features(spark, layout), ML.model_features(model)
    rows = SC.scoring_feature_rows(_listing(spark, data_dir), features, names)
    found = EX.feature_contributions(model, rows, SC.feature_means(features, names).first().asDict())
    return found.select(F.col("acct_id").alias("acct"), "feature", "value", "probability",
                        M.predicted(F.col("probability"), threshold).alias("label"), "contribution", "rank")


def end_to_end_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The submission of the whole resumable workflow, keyed by req_id."""
    layout = _workflow(spark, data_dir, "prediction")
    return spark.read.parquet(layout.full_predictions).select("req_id", "acct", "label")


# Streaming and incremental upkeep -------------------------------------------


# The log is merged in two batches split at this day: up to it, then after it.
UPSERT_SPLIT_DAY = 60


def upsert_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table built from the first batch of days and merged with the rest.

    A batch already merged (for instance when the job is run again) is
    skipped, so it is never counted twice.
    """
    root = run_layout(spark, data_dir, "upsert").root
    txns = _txn(spark, data_dir)
    batches = [
        (f"txn_date<={UPSERT_SPLIT_DAY}", txns.where(F.col("txn_date") <= UPSERT_SPLIT_DAY)),
        (f"txn_date>{UPSERT_SPLIT_DAY}", txns.where(F.col("txn_date") > UPSERT_SPLIT_DAY)),
    ]
    for batch_id, rows in batches:
        try:
            UP.upsert_features(spark, root, rows, batch_id)
        except UP.BatchAlreadyMerged:
            continue
    return UP.read_features(spark, root)
