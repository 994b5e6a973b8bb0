"""Threshold, classification metrics and log loss over a scored table.

A scored table has a 0/1 label column and a probability column. Every metric
is one aggregate pass: the seventeen-threshold sweep computes all its counts
with conditional counts in a single ``agg`` instead of exploding rows once
per threshold, so its cost does not grow with the grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctwatch.functions.columns import safe_share

# The candidate thresholds 0.10, 0.15, ..., 0.90 as (numerator over 100).
THRESHOLD_GRID = list(range(10, 91, 5))
# Probabilities are clipped to [EPS, 1 - EPS] before taking logarithms.
LOG_LOSS_EPS = 1e-15
FALLBACK_THRESHOLD = 0.5


def _threshold_value(i: int) -> float:
    return i / 100


def predicted(probability: Column, threshold: float) -> Column:
    """1 when probability >= threshold, else 0."""
    return F.when(probability >= F.lit(float(threshold)), 1).otherwise(0)


def apply_threshold(scored: DataFrame, threshold: float = 0.5, prob: str = "probability",
                    out: str = "predicted") -> DataFrame:
    """Add the 0/1 decision at ``threshold``; a probability equal to it is positive."""
    return scored.withColumn(out, predicted(F.col(prob), threshold))


def _cell_counts(label: Column, prob: Column, threshold: float, tag: str) -> list[Column]:
    pos = prob >= F.lit(float(threshold))
    return [
        F.count_if((label == 1) & pos).alias(f"tp_{tag}"),
        F.count_if((label == 0) & pos).alias(f"fp_{tag}"),
        F.count_if((label == 1) & ~pos).alias(f"fn_{tag}"),
        F.count_if((label == 0) & ~pos).alias(f"tn_{tag}"),
    ]


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return safe_share(2 * tp, 2 * tp + fp + fn)


def threshold_sweep(scored: DataFrame, label: str = "alert_flag", prob: str = "probability",
                    grid: list[int] | None = None) -> DataFrame:
    """tp, fp, fn, tn and F1 at each grid threshold; every threshold has a row."""
    grid = grid or THRESHOLD_GRID
    aggs = []
    for i in grid:
        aggs += _cell_counts(F.col(label), F.col(prob), _threshold_value(i), str(i))
    wide = scored.agg(*aggs)
    rows = ", ".join(
        f"cast({i} as double) / 100, tp_{i}, fp_{i}, fn_{i}, tn_{i}" for i in grid)
    long = wide.selectExpr(f"stack({len(grid)}, {rows}) as (threshold, tp, fp, fn, tn)")
    return long.select(
        "threshold", "tp", "fp", "fn", "tn",
        _f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
    )


def best_threshold(sweep: DataFrame) -> DataFrame:
    """Threshold of the highest F1 (> 0), lowest on a tie; 0.5 and 0.0 if none."""
    best = sweep.where(F.col("f1") > 0).agg(
        F.min_by(F.struct("threshold", "f1"), F.struct(-F.col("f1"), F.col("threshold"))).alias("b")
    )
    return best.select(
        F.coalesce(F.col("b.threshold"), F.lit(FALLBACK_THRESHOLD)).alias("best_threshold"),
        F.coalesce(F.col("b.f1"), F.lit(0.0)).alias("best_f1"),
    )


def _metric_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    return [
        safe_share(tp, tp + fp).alias("precision"),
        safe_share(tp, tp + fn).alias("recall"),
        _f1(tp, fp, fn).alias("f1"),
        safe_share(tp + tn, tp + fp + fn + tn).alias("accuracy"),
    ]


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1 and accuracy from columns tn, fp, fn, tp."""
    return counts.select("*", *_metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")))


def confusion_counts(scored: DataFrame, threshold: float, label: str = "alert_flag",
                     prob: str = "probability") -> DataFrame:
    """One row with tp, fp, fn, tn at ``threshold``."""
    return scored.agg(*_cell_counts(F.col(label), F.col(prob), threshold, "x")).select(
        *[F.col(f"{c}_x").alias(c) for c in ("tp", "fp", "fn", "tn")])


def classification_metrics(scored: DataFrame, threshold: float = 0.5, label: str = "alert_flag",
                           prob: str = "probability") -> DataFrame:
    """One row: threshold, precision, recall, F1, accuracy and the row count n."""
    counts = confusion_counts(scored, threshold, label, prob)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        F.lit(float(threshold)).alias("threshold"),
        *_metric_columns(tp, fp, fn, tn),
        (tp + fp + fn + tn).cast("long").alias("n"),
    )


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, label: str = "alert_flag",
                     prob: str = "probability") -> DataFrame:
    """Four rows (actual, predicted, n), empty cells included."""
    counts = confusion_counts(scored, threshold, label, prob)
    return counts.selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, n)")


def log_loss(scored: DataFrame, label: str = "alert_flag", prob: str = "probability") -> DataFrame:
    """Mean binary log loss with clipped probabilities, and the row count n."""
    p = F.least(F.greatest(F.col(prob), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    y = F.col(label).cast("double")
    loss = -(y * F.ln(p) + (F.lit(1.0) - y) * F.ln(F.lit(1.0) - p))
    return scored.agg(F.avg(loss).alias("log_loss"), F.count(F.lit(1)).alias("n"))


def full_evaluation(scored: DataFrame, label: str = "alert_flag",
                    prob: str = "probability") -> DataFrame:
    """Tuned threshold, metrics and confusion counts in one row.

    The sweep's aggregate is computed once; the threshold picked from it is
    then applied in a second small aggregate.
    """
    best = best_threshold(threshold_sweep(scored, label, prob)).first()
    t = float(best["best_threshold"])
    counts = confusion_counts(scored, t, label, prob)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        F.lit(t).alias("best_threshold"),
        F.lit(float(best["best_f1"])).alias("best_f1"),
        *_metric_columns(tp, fp, fn, tn),
        tn.alias("tn"), fp.alias("fp"), fn.alias("fn"), tp.alias("tp"),
    )
