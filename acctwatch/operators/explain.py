"""How much each feature of an account raises or lowers its predicted probability."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctwatch.operators import model as ML


def feature_contributions(model: PipelineModel, rows: DataFrame, means: dict[str, float]) -> DataFrame:
    """(acct_id, feature, value, probability, contribution, rank): one row per account and model feature.

    ``rows`` has distinct acct_id and the model's features. A contribution is the
    probability minus that of the same row with the one feature set to its mean.
    All changed copies of all rows are scored in one job; a feature that equals
    its mean needs no copy and contributes 0. Ranks follow the contribution,
    largest first, then the name.
    """
    names = ML.model_features(model)
    typed = rows.select("acct_id", *[F.col(c).cast("double").alias(c) for c in names])
    mean = {c: F.lit(float(means[c] or 0.0)) for c in names}
    # The copy without a changed feature gives the probability itself.
    changed = F.array_compact(F.array(F.lit(""), *[F.when(~F.col(c).eqNullSafe(mean[c]), F.lit(c)) for c in names]))
    copies = typed.withColumn("changed", F.explode(changed)).select(
        "acct_id", "changed", *[F.when(F.col("changed") == c, mean[c]).otherwise(F.col(c)).alias(c) for c in names],
        F.when(F.col("changed") == "", F.struct(*names)).alias("own"))
    scored = ML.score(model, copies)
    per_account = scored.groupBy("acct_id").agg(
        F.max("own").alias("own"), F.max(F.when(F.col("changed") == "", F.col("probability"))).alias("probability"),
        F.map_from_entries(F.collect_list(F.struct("changed", "probability"))).alias("without"))
    each = F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(f"own.{c}").alias("value"),
        (F.col("probability") - F.coalesce(F.col("without")[c], F.col("probability"))).alias("contribution"))
        for c in names])
    order = Window.partitionBy("acct_id").orderBy(F.desc("contribution"), "feature")
    return (per_account.select("acct_id", "probability", F.inline(each))
            .select("acct_id", "feature", "value", "probability", "contribution",
                    F.row_number().over(order).cast("int").alias("rank")))
