"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all rows that the one
before it kept. Stage results are written as Parquet and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwatch.llm.common import saved, table
from acctwatch.llm.exact_duplicates import exact_duplicates, text_digest
from acctwatch.llm.near_duplicates import near_duplicate_groups
from acctwatch.llm.packing import best_two_fit, token_pieces
from acctwatch.llm.personal_data import mask_personal_data
from acctwatch.llm.quality import KEEP_SCORE, fit_quality, quality_score
from acctwatch.session import work_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality(docs, table(spark, data_dir, "labels"))
    return docs.where(quality_score(spark, model) >= KEEP_SCORE)


def _matching(docs: DataFrame, rows: DataFrame, key: str, how: str) -> DataFrame:
    """Semi or anti join on doc_id and ``key``, as different texts may share a doc_id."""
    return docs.alias("d").join(rows.alias("r"), F.expr(f"d.doc_id <=> r.doc_id and d.{key} <=> r.{key}"), how)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts; a row that is there twice stays once."""
    copies = saved(exact_duplicates(docs).where("group_size > 1")
                   .groupBy("doc_id", "text_sha256", "kept").agg(F.count(F.lit(1)).alias("n")))
    keyed = docs.withColumn("text_sha256", text_digest(F.col("text")))
    single = _matching(keyed, copies.where("not kept or n > 1"), "text_sha256", "left_anti")
    repeated = _matching(keyed, copies.where("kept and n > 1"), "text_sha256", "left_semi")
    return (single.unionByName(repeated.dropDuplicates(["doc_id", "text_sha256"]))
            .select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    groups = near_duplicate_groups(keyed, carry=("text_hash",))
    dropped = saved(groups.where("not doc_id <=> component_id").select("doc_id", "text_hash"))
    return _matching(keyed, dropped, "text_hash", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document, as token ids, in training sequences of 4096 tokens."""
    return best_two_fit(saved(token_pieces(docs)), ["doc_id", "piece"])


STAGES = [
    ("quality", keep_good_texts),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order on the ``documents`` of ``data_dir``; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    folder = work_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
