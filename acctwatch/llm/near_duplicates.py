"""Near-duplicate documents by SimHash fingerprints and a byte-position inverted index."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctwatch.llm.common import connected_components, saved

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
FINGERPRINT_BYTES = 8
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
# Texts are hashed in blocks of about this many bytes, which bounds memory.
BLOCK_BYTES = 1 << 20
# Posting lists up to this size are compared all at once, longer ones by search.
SHORT_LIST = 8


def _word_blocks(data: bytes, carry: int) -> Iterator[list[bytes]]:
    """Words of a text in bounded blocks; each block repeats the ``carry`` words before it."""
    tail: list[bytes] = []
    start = 0
    while start < len(data):
        end = start + BLOCK_BYTES
        if end < len(data):
            # Extend to the end of the word that the cut would split.
            space = _SPACE.search(data, end)
            end = space.start() if space else len(data)
        words = data[start:end].lower().split()
        yield tail + words
        tail = (tail + words)[-carry:] if carry else []
        start = end


def simhash(data: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 for a text without words."""
    counts, total, n_words, short = np.zeros(64, np.int64), 0, 0, []
    for words in _word_blocks(data or b"", words_per_shingle - 1):
        shingles = zip(*(words[i:] for i in range(words_per_shingle)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles),
                             np.uint64)
        if len(hashes):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
        n_words += len(words)
        short = words
    if not total:
        if not n_words:
            return 0
        whole = xxhash.xxh64_intdigest(b" ".join(short), HASH_SEED)
        return whole - (1 << 64) if whole >> 63 else whole
    return int.from_bytes(np.packbits(counts * 2 > total, bitorder="little").tobytes(),
                          "little", signed=True)


def _posting_masks(max_bits: int) -> list[int]:
    """One mask per set of byte positions that close fingerprints may share.

    ``max_bits`` differing bits touch at most that many bytes, so such a pair
    shares at least 8 - max_bits positional bytes: the guaranteed minimum.
    """
    shared = FINGERPRINT_BYTES - max_bits
    masks = []
    for places in combinations(range(FINGERPRINT_BYTES), shared):
        mask = sum(0xFF << (8 * p) for p in places)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _spread_links(codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links, by place, that join each group of close fingerprints of one posting list.

    Breadth-first search that compares every found member with the members not
    yet reached, so a dense group costs one link per member and not all pairs.
    """
    links, rest = [], np.arange(len(codes))
    while len(rest):
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = np.bitwise_count(codes[rest] ^ codes[frontier.pop()]) <= max_bits
            found = rest[near]
            links.extend((root, i) for i in found)
            frontier.extend(found)
            rest = rest[~near]
    return links


def _list_links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within the posting lists of a partition sorted by (slot, key)."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        same = ((batch.slot.values[1:] == batch.slot.values[:-1])
                & (batch.key.values[1:] == batch.key.values[:-1]))
        starts = np.flatnonzero(np.r_[True, ~same])
        # The last list may go on in the next batch.
        held = batch.iloc[starts[-1]:]
        yield _links_of_runs(batch.iloc[:starts[-1]], starts, max_bits)
    if held is not None:
        yield _links_of_runs(held, np.array([0, len(held)]), max_bits)


def _links_of_runs(rows: pd.DataFrame, starts: np.ndarray, max_bits: int) -> pd.DataFrame:
    codes = rows.code.values.view(np.uint64)
    ids = rows.id.values
    sizes = np.diff(starts)
    a, b = [], []
    place = np.arange(len(rows)) - np.repeat(starts[:-1], sizes)
    short = np.repeat(sizes <= SHORT_LIST, sizes)
    for lag in range(1, SHORT_LIST):
        at = np.flatnonzero(short & (place >= lag))
        at = at[np.bitwise_count(codes[at] ^ codes[at - lag]) <= max_bits]
        a.append(at - lag)
        b.append(at)
    for i in np.flatnonzero(sizes > SHORT_LIST):
        links = np.array(_spread_links(codes[starts[i]:starts[i + 1]], max_bits), np.int64).reshape(-1, 2)
        a.append(links[:, 0] + starts[i])
        b.append(links[:, 1] + starts[i])
    a, b = np.concatenate(a), np.concatenate(b)
    return pd.DataFrame({"a": ids[a], "a_code": rows.code.values[a], "b": ids[b],
                         "b_code": rows.code.values[b]}).drop_duplicates()


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, a_code, b, b_code) between fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has distinct ``code`` values with one ``id`` each. Every
    fingerprint is posted once per set of byte positions that a close partner
    may share with it, so a posting list holds exactly the pairs that reach the
    minimum number of shared positional bytes. The bit distance is then checked.
    A list holds at most 256**max_bits distinct fingerprints.
    """
    slots = F.array(*[F.struct(F.lit(i).cast("short").alias("slot"), F.lit(m).alias("mask"))
                      for i, m in enumerate(_posting_masks(max_bits))])
    postings = (prints.where("id is not null").select("id", "code", F.inline(slots))
                .select("slot", F.col("code").bitwiseAND(F.col("mask")).alias("key"), "code", "id"))
    listed = postings.repartition("slot", "key").sortWithinPartitions("slot", "key", "code")
    return listed.mapInPandas(lambda batches: _list_links(batches, max_bits),
                              "a long, a_code long, b long, b_code long").distinct()


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id reachable over links. Texts that are
    null, empty or white space have the fingerprint 0 and link like any other.
    Copies share a fingerprint and are compared once. Rows without a doc_id join
    the group of their fingerprint, or have a null component if they are alone.
    Repeated rows come back repeated, and different texts with one doc_id are
    grouped by their own fingerprints. Columns named in ``carry`` follow the
    three; others are ignored.
    """
    @F.pandas_udf("long")
    def code_of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    coded = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                              code_of(F.col("text").cast("binary")).alias("code"), *carry))
    prints = saved(coded.groupBy("code").agg(F.min("doc_id").alias("id")))
    # A node is a fingerprint; its smallest doc_id comes first, so that the root of a group has the smallest of all.
    links = fingerprint_links(prints, max_bits).select(*[
        F.struct(F.col(x).alias("id"), F.col(f"{x}_code").alias("code")).alias(x) for x in "ab"])
    roots = connected_components(links).select(F.col("node.code").alias("node"), F.col("root.id").alias("root"))
    groups = (prints.join(roots, F.col("code") == F.col("node"), "left")
              .select("code", F.coalesce("root", "id").alias("component_id")))
    return (coded.join(groups, "code")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                    "component_id", *carry))
