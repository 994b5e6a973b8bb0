"""The tree of shared beginnings of conversations, from bitsets of conversations per position and turn."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctwatch.llm.common import saved

# Turns are numbered in blocks of so many turn values, so no task sorts a whole long conversation.
TURN_BLOCK = 256
# A conversation is cut into sections of so many turns; a shard holds so many sections.
SECTION = 64
SHARD = 2048

# A node with over one in this many of all nodes as children is large; so there are fewer than that.
LARGE_FAMILIES = 1000

NODE = ["depth", "a", "b"]
_NODE_SCHEMA = ("depth long, a long, b long, up_a long, up_b long, chars long, n_convs long, conv_id long, "
                "first_end long, ends string")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): turns numbered from 0 in the order of ``turn``, null first.

    Null roles and texts become empty. Equal turn numbers follow role, then
    text; repeated rows each count. Rows without a conv_id are left out.
    """
    filled = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    rows = filled.withColumn("block", F.floor(F.col("turn") / TURN_BLOCK))
    sizes = rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Most conversations have one block and need no start.
    starts = sizes.withColumn("start", F.sum("n").over(earlier)).where("start is not null").select(
        F.col("conv_id").alias("c"), F.col("block").alias("k"), "start")
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    numbered = rows.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(starts, F.expr("conv_id = c and block <=> k"), "left").select(
        "conv_id", (F.col("place") + F.coalesce("start", F.lit(0))).cast("long").alias("place"), "role", "text")


def _sections(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Up to 64 turns of a conversation a row, with the identity of all turns before them.

    A beginning is known by the exclusive or of two 64-bit hashes of its turns
    with their places, so its identity after any turn follows from parts.
    """
    body = F.concat_ws(":", F.length("role"), "role", "text")
    hashed = turns.select(
        "conv_id", "place", F.floor(F.col("place") / SECTION).alias("section"), F.length("text").alias("chars"),
        F.xxhash64(F.lit(1), "place", F.md5(body)).alias("a"), F.xxhash64(F.lit(2), "place", F.md5(body)).alias("b"))
    cut = hashed.groupBy("conv_id", "section").agg(
        F.sort_array(F.collect_list(F.struct("place", "a", "b", "chars"))).alias("turns"),
        F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b"))
    order = Window.partitionBy("conv_id").orderBy("section")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    known = cut.select(
        "conv_id", (F.col("section") * SECTION).alias("start"), *[F.coalesce(F.bit_xor(f"all_{c}").over(before), F.lit(0)).alias(f"from_{c}") for c in "ab"],
        F.lead("section").over(order).isNull().alias("last"),
        *[F.col(f"turns.{c}").alias(c) for c in ("a", "b", "chars")])
    empty = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    none = F.array().cast("array<long>")
    turnless = empty.join(cut.select("conv_id").distinct(), "conv_id", "left_anti").select(
        "conv_id", F.lit(0).cast("long").alias("start"), *[F.lit(0).cast("long").alias(f"from_{c}") for c in "ab"],
        F.lit(True).alias("last"), none.alias("a"), none.alias("b"), none.cast("array<int>").alias("chars"))
    return known.unionByName(turnless)


def shard_nodes(shard: pd.DataFrame) -> Iterator[tuple]:
    """The tree's nodes as far as the sections of one shard show them; rows come in conv_id order.

    Bit i of a bitset is row i. A node's children are found by taking the next
    turn of its lowest row left, and the rows of the node that have that turn
    at that place. Counts and lists of ended conversations are read off the bits.
    """
    ids = shard.conv_id.tolist()
    starts = shard.start.tolist()
    turns = [list(zip(a.tolist(), b.tolist(), c.tolist())) for a, b, c in zip(shard.a, shard.b, shard.chars)]
    having: dict[tuple, int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    leaving: dict[int, int] = defaultdict(int)
    tops: dict[tuple, int] = defaultdict(int)
    for i, (start, own, last) in enumerate(zip(starts, turns, shard["last"].tolist())):
        bit = 1 << i
        for place, turn in enumerate(own, start):
            having[place, turn] |= bit
        leaving[start + len(own)] |= bit
        if last:
            ending[start + len(own)] |= bit
        tops[start, shard.from_a.iat[i], shard.from_b.iat[i]] |= bit

    def node(depth: int, a: int, b: int, up: tuple, chars: int, rows: int) -> tuple:
        ended, listed = rows & ending[depth], []
        while ended:
            lowest = ended & -ended
            listed.append(ids[lowest.bit_length() - 1])
            ended ^= lowest
        first = ids[(rows & -rows).bit_length() - 1]
        return (depth, a, b, *up, chars, rows.bit_count(), first, listed[0] if listed else 0,
                ",".join(map(str, listed)) if listed else None)

    stack = [(depth, a, b, rows) for (depth, a, b), rows in tops.items()]
    for depth, a, b, rows in stack:
        if depth == 0:
            yield node(0, a, b, (0, 0), 0, rows)
    while stack:
        depth, a, b, rows = stack.pop()
        left = rows & ~leaving[depth]
        while left:
            i = (left & -left).bit_length() - 1
            turn = turns[i][depth - starts[i]]
            child = rows & having[depth, turn]
            left &= ~child
            below = (depth + 1, a ^ turn[0], b ^ turn[1])
            yield node(*below, (a, b), turn[2], child)
            stack.append((*below, child))


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), SHARD):
            yield batch.iloc[at:at + SHARD].reset_index(drop=True)


def _all_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in _NODE_SCHEMA.split(", ")]
    for shard in _shards(batches):
        yield pd.DataFrame(shard_nodes(shard), columns=names)


def _ends_digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 per node from its lists of ids, which come in order; no list is held whole."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ends in batch[[*NODE, "ends"]].itertuples(index=False):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ends.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def _passed_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each conversation's own nodes add to the nodes above them, summed per shard and node."""
    for shard in _shards(batches):
        sums: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
        for row in shard.itertuples():
            n = max(min(len(row.a), row.top - 1 - row.start), 0)
            a, b = (np.bitwise_xor.accumulate(np.append(first, turns[:n]).astype(np.int64)).tolist()
                    for first, turns in ((row.from_a, row.a), (row.from_b, row.b)))
            # The node before a section's first turn belongs to the section before it, but for the empty beginning.
            for key in list(zip(range(row.start, row.start + n + 1), a, b))[row.start > 0:]:
                sums[key][0] += row.leaves
                sums[key][1] += row.saved
        yield pd.DataFrame([(*k, *v) for k, v in sums.items()], columns=[*NODE, "more_leaves", "more_saved"])


def _from_here_down(nodes: DataFrame) -> DataFrame:
    """Add the sums of ``leaf`` and ``saving`` over the nodes of the same conv_id from each one down."""
    rows = nodes.withColumn("block", F.floor(F.col("depth") / TURN_BLOCK))
    later = Window.partitionBy("conv_id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    below = (rows.groupBy("conv_id", "block").agg(F.sum("leaf").alias("l"), F.sum("saving").alias("s"))
             .select("conv_id", "block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(c) for c in "ls"]))
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(0, Window.unboundedFollowing)
    return (rows.withColumn("own_leaves", F.sum("leaf").over(within)).withColumn("own_saved", F.sum("saving").over(within))
            .join(below, ["conv_id", "block"])
            .withColumn("own_leaves", F.col("own_leaves") + F.col("l"))
            .withColumn("own_saved", F.col("own_saved") + F.col("s")).drop("l", "s", "block"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id. Parents of very many nodes are few and are broadcast, so no task takes all their children."""
    total = nodes.count()
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
        F.col("conv_id").alias("parent_conv_id"), (F.col("n_children") * LARGE_FAMILIES > total).alias("large"))
    key = ["depth", "up_a", "up_b"]
    many = F.broadcast(parents.where("large"))
    return (nodes.join(many, key).unionByName(nodes.join(many, key, "left_anti").join(parents, key, "left"))
            .drop("large"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) on.

    ``turns`` has (conv_id, place, role, text) as from ``ordered_turns``;
    ``conversations`` (conv_id) may name some without turns. Columns: conv_id, the
    smallest one that begins so; depth in turns; parent_conv_id; n_convs;
    n_children; n_leaves below or at it; saved_tokens, the characters that equal
    beginnings from here on need not store again; ends_sha256 of the conv_ids
    that end here. Without any conversation there are no rows.

    Sections of many conversations form a shard whatever their turns, so a very
    common beginning is spread over tasks; equal nodes of different shards are
    then added up. Each node belongs to its smallest conversation, which passes
    its own leaves and savings up to the nodes above, once each.
    """
    sections = saved(_sections(turns, turns if conversations is None else conversations.unionByName(
        turns.select("conv_id"), allowMissingColumns=True))
        .repartitionByRange("conv_id", "start").sortWithinPartitions("conv_id", "start"))
    found = saved(sections.mapInPandas(_all_nodes, _NODE_SCHEMA))
    merged = found.groupBy(*NODE).agg(
        F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"), F.max("chars").alias("chars"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    merged = saved(merged)

    children = merged.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    ends = (found.where("ends is not null").select(*NODE, "first_end", "ends").repartition(*NODE)
            .sortWithinPartitions(*NODE, "first_end")
            .mapInPandas(_ends_digest, "depth long, a long, b long, ends_sha256 string"))
    nodes = (merged.join(children, NODE, "left").fillna(0, ["n_children"])
             .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
             .withColumn("saving", (F.col("n_convs") - 1) * F.col("chars")))
    nodes = saved(_from_here_down(nodes))

    # A conversation's own nodes are the last ones on its way; their sums go to all nodes before them.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("own_leaves").alias("leaves"),
                                       F.max("own_saved").alias("saved"))
    above = (sections.join(own.where("top > 0"), "conv_id").where("start < top")
             .mapInPandas(_passed_up, "depth long, a long, b long, more_leaves long, more_saved long")
             .groupBy(*NODE).agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved")))
    return (_with_parents(nodes).join(above, NODE, "left").join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("own_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
