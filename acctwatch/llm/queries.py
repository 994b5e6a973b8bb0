"""The corpus operators applied to whole tables of a data folder, each (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwatch.llm.common import saved, table
from acctwatch.llm.exact_duplicates import exact_duplicates
from acctwatch.llm.licenses import license_notices
from acctwatch.llm.near_duplicates import near_duplicate_groups
from acctwatch.llm.packing import best_two_fit, token_pieces
from acctwatch.llm.page_text import extract_pages
from acctwatch.llm.personal_data import BASE_KINDS, detect_personal_data
from acctwatch.llm.quality import KEEP_SCORE, fit_quality, held_out, quality_score
from acctwatch.llm.sharding import hilbert_shards
from acctwatch.llm.subwords import encode_documents
from acctwatch.llm.toxicity import TOXIC_SCORE, toxicity_scores
from acctwatch.llm.vector_codes import compressed_vectors
from acctwatch.llm.vector_search import top_k, usable_vectors

# Every n-th vector asks for its neighbours.
QUERY_STEP = 20


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its group of near copies."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learned from the labels of four fifths of the documents."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality(docs, table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        quality_score(spark, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def subword_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as subword ids, and the text that they decode to."""
    return encode_documents(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document, or each piece of a long one, goes in sequences of 4096 tokens."""
    pieces = saved(token_pieces(table(spark, data_dir, "documents"))
                   .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return best_two_fit(pieces, ["doc_id", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document's text names."""
    return license_notices(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all other vectors."""
    vectors = saved(usable_vectors(table(spark, data_dir, "embeddings")))
    return top_k(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight equal shards along a curve through language, source and size."""
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = saved(table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32")))
    return hilbert_shards(rows, ["lang", "source", "size"], ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    return extract_pages(table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_duplicates(table(spark, data_dir, "documents"), digest_all=True)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts per kind and all spans."""
    found = detect_personal_data(table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS],
                        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from many voters and the labels of three quarters of the documents."""
    return toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector as 16 codebook indexes, with what the code loses."""
    return compressed_vectors(table(spark, data_dir, "embeddings"))
