"""Exact duplicates by progressive refinement: length, then a prefix, then the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctwatch.llm.common import saved

PREFIX_CHARS = 256
# The broadcast set of surviving groups holds at most this many integers.
GROUP_SLOTS = 1 << 20
# A group with over one in this many of all copies is large; so there are fewer large groups than that.
LARGE_GROUPS = 1000


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null becomes empty."""
    # Single spaces already are what they become, so only other runs are matched.
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, in hex."""
    return F.sha2(normalized(text).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    Texts are equal when their normalised forms are. The first pass groups by
    length, then by length and prefix hash; only texts in groups that still have
    company are hashed in full, by a second pass. Surviving groups reach that
    pass as a set of at most 2**20 hash slots; a shared slot only costs a
    needless full hash. ``text_sha256`` is null for texts that were settled
    earlier, unless ``digest_all`` asks for it.

    The smallest doc_id of a group stays. Rows without a doc_id are never kept
    where a copy has one; a group without any keeps all its rows. Rows that
    repeat the kept doc_id count as kept. Other columns are ignored.
    """
    text = normalized(F.col("text"))
    rows = docs.select(F.col("doc_id"), text.alias("body"))
    size = F.length("body").alias("size")
    prefix = F.xxhash64(F.substring("body", 1, PREFIX_CHARS)).alias("prefix")

    groups = saved(rows.select(size, prefix).groupBy("size", "prefix")
                   .agg(F.count(F.lit(1)).alias("n")))
    lengths = groups.groupBy("size").agg(F.sum("n").alias("same_size")).where("same_size > 1")
    slot = F.pmod(F.xxhash64("size", "prefix"), F.lit(GROUP_SLOTS)).cast("int")
    slots = (groups.where("n > 1").join(lengths, "size", "left_semi")
             .select(slot.alias("slot")).distinct().withColumn("suspect", F.lit(True)))

    full = F.sha2(F.col("body").cast("binary"), 256)
    read = (rows.select("doc_id", "body", size, prefix).withColumn("slot", slot)
            .join(F.broadcast(slots), "slot", "left"))
    wanted = F.lit(True) if digest_all else F.col("suspect")
    hashed = saved(read.select("doc_id", "suspect", F.when(wanted, full).alias("text_sha256")))

    same = (hashed.where("suspect").groupBy("text_sha256")
            .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    same = saved(same)
    total = same.agg(F.sum("group_size")).first()[0] or 0
    large = F.broadcast(same.where(F.col("group_size") * LARGE_GROUPS > total))
    suspects = hashed.where("suspect")
    # Large groups stay where they are; only the rows of small ones meet by hash.
    checked = suspects.join(large, "text_sha256").unionByName(
        suspects.join(large, "text_sha256", "left_anti").join(same, "text_sha256"))
    alone = (hashed.where("suspect is null")
             .select("text_sha256", "doc_id", "suspect", F.col("doc_id").alias("keep_id"),
                     F.lit(1).cast("long").alias("group_size")))
    return (checked.select(alone.columns).unionByName(alone)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
