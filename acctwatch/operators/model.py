"""The alert classifier: gradient-boosted trees with patience-based stopping.

The trees are grown by ``acctwatch.operators.boosting``, whose jobs read the
hold-out loss of every round along the way, so training ends as soon as the
patience rule fires. They are kept as an MLlib model: a ``PipelineModel`` of a
``VectorAssembler`` (whose input columns are the ordered feature list) and a
``GBTClassificationModel``, cut after the best round.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctwatch.operators import boosting

# Tree settings: log loss, learning rate 0.05, depth 6 (up to 64 leaves, the
# level-wise counterpart of 63 leaves), 80% of features and of rows per round,
# at least 20 rows per leaf, 255 histogram bins. A leaf's second derivatives add
# up to 0.001 at least, so accounts that are already certain are split no more.
DEFAULT_PARAMS = {
    "maxDepth": 6,
    "stepSize": 0.05,
    "featureShare": 0.8,
    "subsamplingRate": 0.8,
    "minInstancesPerNode": 20,
    "minWeightPerNode": 1e-3,
    "maxBins": 255,
    "seed": 42,
}
MAX_ROUNDS = 2000
PATIENCE = 100
FIRST_BLOCK = 20
# Rows per partition of the (small, balanced) training set.
ROWS_PER_PARTITION = 200_000


@dataclass
class StoppingResult:
    """Outcome of early stopping: the kept model and the per-round losses."""

    model: PipelineModel
    best_round: int
    rounds_run: int
    train_loss: list[float] = field(default_factory=list)
    valid_loss: list[float] = field(default_factory=list)


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def prepare_training_frame(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Features as doubles, the label and held_out, sized to few partitions and cached.

    The balanced training set is small next to the log, so it is packed into
    about one partition per 200,000 rows: each boosting round runs several
    jobs, and extra near-empty tasks only add scheduling time.
    """
    rows = df.count()
    parts = max(1, math.ceil(rows / ROWS_PER_PARTITION))
    cols = [F.col(c).cast("double").alias(c) for c in features]
    return df.select(*cols, F.col(label).cast("double").alias(label), "held_out").repartition(parts).cache()


def features_by_type(df: DataFrame, without: list[str]) -> tuple[list[str], list[str]]:
    """(inputs, left out): the numeric and boolean columns of ``df`` in order, and all its other columns.

    Columns named in ``without`` (such as the label) are in neither list.
    """
    columns = [f for f in df.schema if f.name not in without]
    inputs = [f.name for f in columns if isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    return inputs, [f.name for f in columns if f.name not in inputs]


def fit(df: DataFrame, features: list[str], label: str = "alert_flag", rounds: int = 100,
        params: dict | None = None) -> PipelineModel:
    """Assembler and boosted trees after a fixed number of rounds."""
    return _boosted(df.withColumn("held_out", F.lit(False)), features, label, params, rounds, None, FIRST_BLOCK)[0]


def _boosted(df: DataFrame, features: list[str], label: str, params: dict | None, max_rounds: int,
             patience: int | None, first_block: int) -> tuple[PipelineModel, list[tuple[float, float]]]:
    """The model with all its trees, and the losses of both parts after every round."""
    frame = prepare_training_frame(df, features, label)
    start, trees, limits, curve = boosting.boost(
        frame, features, {**DEFAULT_PARAMS, **(params or {})}, max_rounds, patience, first_block)
    frame.unpersist()
    return PipelineModel([_assembler(features), _as_ml_model(start, trees, limits)]), curve


def _as_ml_model(start: float, trees: list[boosting.Tree], limits: list) -> GBTClassificationModel:
    """The trees as MLlib's model, whose margins are half the log-odds; the first tree carries ``start``."""
    spark = SparkSession.active()
    jvm, new_array = spark._jvm, spark.sparkContext._gateway.new_array
    ml, regression = jvm.org.apache.spark.ml.tree, jvm.org.apache.spark.ml.regression
    one = new_array(jvm.double, 3)
    one[0] = 1.0  # importances are gain times rows, and gains here are of all rows of a node
    stats = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(one, 1)
    kept, weights = new_array(regression.DecisionTreeRegressionModel, len(trees)), new_array(jvm.double, len(trees))
    for i, tree in enumerate(trees):
        nodes = {}
        for n in reversed(range(len(tree.value))):  # children come after their parent
            value, left = tree.value[n] + (start if i == 0 else 0.0), tree.left[n]
            if left:
                at = ml.ContinuousSplit(tree.feature[n], float(limits[tree.feature[n]][tree.bin[n]]))
                nodes[n] = ml.InternalNode(value, 0.0, tree.gain[n], nodes.pop(left), nodes.pop(left + 1), at, stats)
            else:
                nodes[n] = ml.LeafNode(value, 0.0, stats)
        kept[i] = regression.DecisionTreeRegressionModel(f"tree_{i}", nodes[0], len(limits))
        weights[i] = 0.5
    name = jvm.org.apache.spark.ml.util.Identifiable.randomUID("gbtc")
    return GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        name, kept, weights, len(limits), 2))


def tree_model(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def model_features(model: PipelineModel) -> list[str]:
    """The ordered feature list the model was trained on."""
    return list(model.stages[0].getInputCols())


def first_rounds(model: PipelineModel, rounds: int) -> PipelineModel:
    """The same model with only its first ``rounds`` trees, as if the fit had ended there."""
    trees = tree_model(model)
    if rounds >= trees.getNumTrees:
        return model
    spark = SparkSession.active()
    jvm, new_array = spark._jvm, spark.sparkContext._gateway.new_array
    kept = new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = new_array(jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(trees._java_obj.trees()[:rounds], trees.treeWeights)):
        kept[i], weights[i] = tree, weight
    cut = GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        f"{trees.uid}_{rounds}", kept, weights, trees.numFeatures, 2))
    return PipelineModel([*model.stages[:-1], trees._copyValues(cut)])


def best_round(losses: list[float], patience: int | None = None) -> int:
    """1-based round of the lowest loss, the earliest on a tie.

    With ``patience``, rounds after that many without a lower loss are not seen.
    """
    best, best_i = math.inf, 0
    for i, v in enumerate(losses):
        if v < best:
            best, best_i = v, i
        elif patience is not None and i - best_i >= patience:
            break
    return best_i + 1


def fit_with_early_stopping(train: DataFrame, valid: DataFrame, features: list[str],
                            label: str = "alert_flag", params: dict | None = None,
                            max_rounds: int = MAX_ROUNDS, patience: int = PATIENCE,
                            first_block: int = FIRST_BLOCK) -> StoppingResult:
    """Fit until ``patience`` rounds pass without a lower hold-out loss.

    Returns the model cut after the best number of rounds, that round,
    the number of rounds the stopping rule ran (min(cap, best + patience)),
    and both loss curves over those rounds.
    """
    both = train.select(*features, label, F.lit(False).alias("held_out")).unionByName(
        valid.select(*features, label, F.lit(True).alias("held_out")))
    model, curve = _boosted(both, features, label, params, max_rounds, patience, first_block)
    train_loss, valid_loss = map(list, zip(*curve))
    best = best_round(valid_loss, patience)
    return StoppingResult(first_rounds(model, best), best, len(curve), train_loss, valid_loss)


def score(model: PipelineModel, df: DataFrame, out: str = "probability") -> DataFrame:
    """Add the positive-class probability; other input columns pass through.

    Missing model features are added as 0.0, so any table with the key
    columns can be scored. MLlib's own prediction column is dropped: the
    decision threshold is applied separately.
    """
    names = model_features(model)
    present = set(df.columns)
    typed = df.select(
        *[F.col(c) for c in df.columns if c not in names],
        *[(F.col(c).cast("double") if c in present else F.lit(0.0)).alias(c) for c in names],
    )
    scored = model.transform(typed.drop(out) if out in typed.columns else typed)
    prob = vector_to_array(F.col("probability")).getItem(1)
    keep = [c for c in typed.columns if c != out]
    return scored.select(*keep, prob.alias(out))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def split_importance(spark: SparkSession, model_path: str) -> DataFrame:
    """Splits per feature in the saved model, unused features at 0, ranked.

    Internal nodes are read from the model's saved tree table, whose rows
    are one node each; a node with a left child is a split.
    """
    model = load_model(model_path)
    names = model_features(model)
    # A saved pipeline keeps stage i under stages/<i>_<stage uid>.
    stage_dir = f"{len(model.stages) - 1}_{tree_model(model).uid}"
    nodes = spark.read.parquet(os.path.join(model_path, "stages", stage_dir, "data"))
    splits = nodes.where(F.col("nodeData.leftChild") >= 0).groupBy(
        F.col("nodeData.split.featureIndex").alias("idx")).agg(F.count(F.lit(1)).alias("n"))
    catalog = spark.createDataFrame(list(enumerate(names)), "idx int, feature string")
    joined = catalog.join(splits, "idx", "left").select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("importance"))
    return _rank(joined)


def gain_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Each feature's share of the model's total split gain, ranked.

    MLlib's ``featureImportances``: per tree, the gain of each split weighted
    by the rows reaching it, normalised, then averaged over trees and
    normalised to sum to 1.
    """
    names = model_features(model)
    values = tree_model(model).featureImportances.toArray().tolist()
    rows = [(n, float(values[i]) if i < len(values) else 0.0) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return _rank(df)


def _rank(df: DataFrame) -> DataFrame:
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


LOSS_CURVE_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()),
    T.StructField("train_log_loss", T.DoubleType()),
    T.StructField("valid_log_loss", T.DoubleType()),
])
