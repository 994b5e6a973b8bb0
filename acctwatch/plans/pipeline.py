"""The four stages of the alert workflow as resumable Spark jobs.

1. features: transfer log -> one feature row per account.
2. training set: features + alert list -> labelled, balanced, shuffled rows.
3. training: training set -> model, threshold, split importance, loss curve
   and hold-out metrics.
4. prediction: features + list + model + threshold -> full predictions and
   the submission (acct, label), with coverage and label reports.

Each stage hands its result to the next through a written table. A stage
records completion by writing a small marker table after its outputs, so a
run that stops partway resumes at the first stage without a marker and
reuses every finished output.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from acctwatch.operators import metrics as M
from acctwatch.operators import model as ML
from acctwatch.operators import sampling as S
from acctwatch.operators import scoring as SC
from acctwatch.operators.features import FEATURE_COLUMNS, MODEL_FEATURES, build_account_features
from acctwatch.operators.transactions import transaction_quality_report
from acctwatch.sources import tables as IO

STAGES = ["features", "training_set", "training", "prediction"]


@dataclass(frozen=True)
class Layout:
    """Where one workflow run keeps its tables."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def features(self) -> str:
        return self.path("account_features")

    @property
    def quality_report(self) -> str:
        return self.path("transaction_quality")

    @property
    def training_set(self) -> str:
        return self.path("training_set")

    @property
    def model(self) -> str:
        return self.path("model")

    @property
    def threshold(self) -> str:
        return self.path("best_threshold")

    @property
    def importance(self) -> str:
        return self.path("feature_importance")

    @property
    def loss_curve(self) -> str:
        return self.path("loss_curve")

    @property
    def holdout_metrics(self) -> str:
        return self.path("holdout_metrics")

    @property
    def split(self) -> str:
        return self.path("holdout_split")

    @property
    def full_predictions(self) -> str:
        return self.path("predict_full")

    @property
    def submission(self) -> str:
        return self.path("predict_for_submit")

    @property
    def coverage(self) -> str:
        return self.path("list_coverage")

    @property
    def label_report(self) -> str:
        return self.path("label_distribution")

    @property
    def submission_check(self) -> str:
        return self.path("submission_check")

    def marker(self, stage: str) -> str:
        return self.path(f"_done_{stage}")


def stage_done(spark: SparkSession, layout: Layout, stage: str) -> bool:
    """True when the stage's completion marker table exists."""
    try:
        return spark.read.parquet(layout.marker(stage)).count() > 0
    except AnalysisException:
        return False


def mark_done(spark: SparkSession, layout: Layout, stage: str) -> None:
    spark.createDataFrame([(stage,)], "stage string").write.mode("overwrite").parquet(
        layout.marker(stage))


# Stage 1 -------------------------------------------------------------------

def run_features(spark: SparkSession, txn_path: str, layout: Layout, legacy: bool = False,
                 fmt: str = "parquet") -> None:
    """Build the feature table from the raw log and write it, replacing the old one."""
    txns = IO.read_transactions(spark, txn_path)
    IO.write_table(build_account_features(txns, legacy=legacy), layout.features, fmt=fmt)


def read_features(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.parquet(layout.features).select(*FEATURE_COLUMNS)


# Stage 2 -------------------------------------------------------------------

def build_training_set(features: DataFrame, alerts: DataFrame,
                       seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Labelled accounts: every alerted one plus min(P, N) normal ones.

    Fails when no alert key matches a feature row. Adds shuffle_pos, the
    seeded order in which the set is written.
    """
    return balanced_set(S.label_accounts(features, S.resolve_alert_keys(alerts)), seed)


def balanced_set(labeled: DataFrame, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """As ``build_training_set``, from accounts that have their alert_flag already."""
    return S.shuffle_positions(S.undersample(labeled, seed=seed), seed=seed)


def run_training_set(spark: SparkSession, alert_path: str, layout: Layout,
                     seed: int = S.DEFAULT_SEED) -> None:
    alerts = IO.read_raw(spark, alert_path)
    out = build_training_set(read_features(spark, layout), alerts, seed)
    IO.write_table(out, layout.training_set, sort_by="shuffle_pos")


def read_training_set(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.parquet(layout.training_set)


# Stage 3 -------------------------------------------------------------------

def train_and_evaluate(spark: SparkSession, training_set: DataFrame, layout: Layout,
                       params: dict | None = None, max_rounds: int = ML.MAX_ROUNDS,
                       patience: int = ML.PATIENCE, seed: int = S.DEFAULT_SEED) -> None:
    """Split, fit with early stopping, tune the threshold and save everything.

    Writes the model (with its ordered feature list), the threshold document,
    split importance (largest first), the per-round loss curve on both parts,
    the hold-out split and one row of hold-out metrics.
    """
    split = S.stratified_split(training_set.select("acct_id", "alert_flag", *MODEL_FEATURES),
                               seed=seed)
    split.write.mode("overwrite").parquet(layout.split)
    split = spark.read.parquet(layout.split)
    result, row = fit_and_tune(split, MODEL_FEATURES, params=params, max_rounds=max_rounds, patience=patience)
    ML.save_model(result.model, layout.model)
    curve = [(i + 1, float(t), float(v)) for i, (t, v) in
             enumerate(zip(result.train_loss, result.valid_loss))]
    spark.createDataFrame(curve, ML.LOSS_CURVE_SCHEMA).write.mode("overwrite").parquet(
        layout.loss_curve)
    IO.write_table(ML.split_importance(spark, layout.model), layout.importance, fmt="csv",
                   sort_by="rank")
    IO.save_threshold(spark, row["best_threshold"], layout.threshold)
    spark.createDataFrame([{k: row[k] for k in row if k != "valid_log_loss"}], HOLDOUT_SCHEMA).write.mode(
        "overwrite").parquet(layout.holdout_metrics)


def fit_and_tune(split: DataFrame, features: list[str], **stopping) -> tuple[ML.StoppingResult, dict]:
    """Fit on the rows of ``split`` that are not is_validation; stop and tune the threshold on the others.

    The second value holds the row counts, the rounds, and the hold-out quality
    at the tuned threshold. ``stopping`` goes to ``fit_with_early_stopping``.
    """
    valid = split.where("is_validation")
    result = ML.fit_with_early_stopping(split.where("not is_validation"), valid, features, **stopping)
    evaluation = M.full_evaluation(ML.score(result.model, valid)).first()
    counts = split.agg(F.count_if(~F.col("is_validation")).alias("n_train"),
                       F.count_if(F.col("is_validation")).alias("n_valid")).first()
    return result, {
        "n_train": int(counts["n_train"]), "n_valid": int(counts["n_valid"]),
        "best_round": int(result.best_round), "rounds_run": int(result.rounds_run),
        "valid_log_loss": float(result.valid_loss[result.best_round - 1]),
        **{k: evaluation[k] for k in ("best_threshold", "precision", "recall", "f1", "accuracy",
                                      "tn", "fp", "fn", "tp")},
    }


HOLDOUT_SCHEMA = (
    "n_train bigint, n_valid bigint, best_round int, rounds_run int, best_threshold double, "
    "precision double, recall double, f1 double, accuracy double, "
    "tn bigint, fp bigint, fn bigint, tp bigint"
)
HOLDOUT_COLUMNS = ["n_train", "n_valid", "best_round", "best_threshold", "precision", "recall",
                   "f1", "accuracy", "tn", "fp", "fn", "tp"]


def read_holdout_metrics(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.parquet(layout.holdout_metrics).select(*HOLDOUT_COLUMNS)


# Stage 4 -------------------------------------------------------------------

def predict_accounts(spark: SparkSession, features: DataFrame, listing: DataFrame,
                     model_path: str, threshold_path: str) -> DataFrame:
    """One row per list row: key (lower-cased), label, probability, other list columns.

    Distinct listed keys are scored once: known keys on their own features,
    the others on the all-account mean row. Rows whose key is null or empty
    keep the list's label (or 0) with probability 0.
    """
    model = ML.load_model(model_path)
    threshold = IO.load_threshold(spark, threshold_path)
    names = ML.model_features(model)
    rows = SC.scoring_feature_rows(listing, features, names)
    scored = ML.score(model, rows).select(
        "acct_id", "probability", M.predicted(F.col("probability"), threshold).alias("label"))
    return SC.reconcile_labels(listing, scored)


def run_prediction(spark: SparkSession, list_path: str, layout: Layout) -> None:
    """Score the list and write the full predictions, the submission and reports."""
    listing = IO.read_raw(spark, list_path)
    features = read_features(spark, layout)
    IO.write_table(SC.coverage_report(listing, features), layout.coverage)
    full = predict_accounts(spark, features, listing, layout.model, layout.threshold)
    IO.write_table(full, layout.full_predictions)
    full = spark.read.parquet(layout.full_predictions)
    IO.write_table(full.select("acct", "label"), layout.submission, fmt="csv")
    IO.write_table(SC.label_distribution(full), layout.label_report)
    check = SC.validate_submission(full.select("acct", "label"), listing)
    IO.write_table(check, layout.submission_check)
    bad = check.first()
    if bad["row_count_mismatch"] != 0 or bad["bad_labels"] != 0:
        raise RuntimeError(f"invalid submission: {bad.asDict()}")


# Whole workflow --------------------------------------------------------------

def run_workflow(spark: SparkSession, txn_path: str, alert_path: str, list_path: str | None,
                 layout: Layout, upto: str = "prediction", params: dict | None = None) -> None:
    """Run the stages in order up to ``upto``, skipping those already finished."""
    last = STAGES.index(upto)
    for stage in STAGES[: last + 1]:
        if stage_done(spark, layout, stage):
            continue
        if stage == "features":
            IO.write_table(transaction_quality_report(IO.read_transactions(spark, txn_path)),
                           layout.quality_report)
            run_features(spark, txn_path, layout)
        elif stage == "training_set":
            run_training_set(spark, alert_path, layout)
        elif stage == "training":
            train_and_evaluate(spark, read_training_set(spark, layout), layout, params=params)
        elif stage == "prediction":
            if list_path is None:
                raise ValueError("the prediction stage needs the list to score")
            run_prediction(spark, list_path, layout)
        mark_done(spark, layout, stage)
