"""Steps that several corpus operators share: saved intermediate tables, ranks and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctwatch.session import checkpoint_root

# Groups are numbered in this many hash parts, so no task sorts a whole group.
RANK_PARTS = 256


class RecentWords(dict):
    """Answers for recent words: two generations, so a full cache forgets only unused ones."""

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.older = limit, {}

    def recall(self, word: str):
        """The answer for a word, or None."""
        found = self.get(word)
        if found is None:
            found = self.older.get(word)
            if found is not None:
                self.learn(word, found)
        return found

    def learn(self, word: str, answer) -> None:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = answer


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_in_groups(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``_rank``, the 0-based place of each row in its group.

    Places follow a hash part of the ``order`` columns, then those columns, so
    a group that holds most rows is still numbered by many tasks. ``group`` must
    not be null. Pass saved rows: they are read twice.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(RANK_PARTS)).cast("int"))
    sizes = rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (rows.withColumn("_place", within).join(starts, [group, "_part"])
            .withColumn("_rank", F.col("_start") + F.col("_place")).drop("_part", "_start", "_place"))


def _fingerprint(edges: DataFrame) -> tuple:
    key = F.xxhash64("node", "near").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(key)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the component's smallest id.

    Alternates two regroupings: larger neighbours move to the smallest
    neighbour, then smaller ones do. Each pass is a grouped minimum and a join,
    and the graph turns into one star per component in about log(n) passes.
    The smallest id of a component is a root and has a row of its own.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
                  .where("node != near").distinct())
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        moved = (both.where("near > node").join(lowest, "node")
                 .select(F.col("near").alias("node"), F.col("low").alias("near")).distinct())
        lowest = moved.groupBy("node").agg(F.min("near").alias("low"))
        hooked = (moved.join(lowest, "node").where("near != low")
                  .select(F.col("near").alias("node"), F.col("low").alias("near")))
        edges = saved(hooked.unionByName(lowest.withColumnRenamed("low", "near")).distinct())
        previous, state = state, _fingerprint(edges)
        if state == previous:
            break
    roots = edges.select(F.col("near").alias("node")).distinct()
    return (edges.select("node", F.col("near").alias("root"))
            .unionByName(roots.select("node", F.col("node").alias("root"))))
