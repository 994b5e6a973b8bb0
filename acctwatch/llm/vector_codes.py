"""Product quantisation of vectors: short codes whose nearest entries are found exactly, in whole numbers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctwatch.llm.common import saved

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Vectors compared with all entries at a time, which bounds memory.
BLOCK = 4096
# A label with over one in this many of all vectors is large; so there are fewer large labels than that.
LARGE_LABELS = 1000


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` whose ``embedding`` is usable, with ``whole``: floor(256 * x) of each component.

    Vectors that are null or empty, or hold a null or non-finite component, are
    left out, and so are rows without a vec_id.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    values = F.transform("embedding", lambda x: x.cast("double"))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size(values) > 0) & F.forall(values, finite))
            .withColumn("whole", F.transform(values, lambda x: F.floor(x * SCALE))))


def sequency_matrix(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows ordered by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1), kind="stable")]


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each point's nearest entry, the lower index on a tie.

    Both sides are padded with zeros to a power of two and transformed, which
    scales squared distances by that size and puts most of them into the first
    coefficients. Coefficients are added in order; an entry goes as soon as its
    sum exceeds the whole distance of the entry that led after the first one.
    """
    width = points.shape[1]
    size = 1 << max(width - 1, 0).bit_length()
    largest = max(abs(int(f(a))) for a in (points, entries) for f in (np.min, np.max))
    if 4 * size ** 3 * largest ** 2 >= 1 << 63:
        raise ValueError(f"vector components are too large for exact distances: {largest} / {SCALE}")
    walsh = sequency_matrix(size)[:, :width].T
    turned, codes = points @ walsh, entries @ walsh
    sums = (turned[:, :1] - codes[:, 0]) ** 2
    leaders = codes[sums.argmin(axis=1)]
    bound = ((turned - leaders) ** 2).sum(axis=1)
    rows, places = np.nonzero(sums <= bound[:, None])
    left = sums[rows, places]
    for i in range(1, size):
        left = left + (turned[rows, i] - codes[places, i]) ** 2
        stay = left <= bound[rows]
        rows, places, left = rows[stay], places[stay], left[stay]
    # Rows come in order and places rise within a row, so the first lowest sum has the lower index.
    starts = np.searchsorted(rows, np.arange(len(points)))
    lowest = np.minimum.reduceat(left, starts)
    first = np.flatnonzero(left == lowest[rows])
    chosen = first[np.searchsorted(rows[first], np.arange(len(points)))]
    return places[chosen], lowest // size


@dataclass
class Codebooks:
    """Per part of a vector, its entries: an array (parts, entries, width) of whole numbers."""

    entries: np.ndarray

    def parts_of(self, vectors: pd.Series) -> np.ndarray:
        """An array (vectors, parts, width), shorter vectors filled up with zeros."""
        parts, _, width = self.entries.shape
        out = np.zeros((len(vectors), parts * width), np.int64)
        for i, vector in enumerate(vectors):
            out[i, :len(vector)] = vector
        return out.reshape(len(vectors), parts, width)

    def assign(self, vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of parts, the indexes of their nearest entries, and their squared distances."""
        for at in range(0, len(vectors), BLOCK):
            parts = self.parts_of(vectors.iloc[at:at + BLOCK])
            found = [nearest_entries(parts[:, p], book) for p, book in enumerate(self.entries)]
            yield parts, np.stack([i for i, _ in found], axis=1), np.stack([d for _, d in found], axis=1)

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _refined(whole: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the floored mean of the parts nearest to it; unused ones stay.

    A partition sends one row per used entry at most, and so does the sum of all.
    """
    parts, entries, width = books.entries.shape
    columns = [f"s{i}" for i in range(width)]
    shared = whole.sparkSession.sparkContext.broadcast(books)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for values, index, _ in shared.value.assign(batch.whole):
                slots = (index + entries * np.arange(parts)).ravel()
                np.add.at(total, slots, values.reshape(-1, width))
                n += np.bincount(slots, minlength=parts * entries)
        used = np.flatnonzero(n)
        yield pd.DataFrame(total[used], columns=columns).assign(slot=used, n=n[used])

    rows = (whole.select("whole").mapInPandas(sums, ", ".join(f"{c} long" for c in columns) + ", slot long, n long")
            .groupBy("slot").agg(F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(20,0)")).alias(c)
                                                          for c in columns]).collect())
    new = books.entries.copy()
    for r in rows:
        new[r.slot // entries, r.slot % entries] = [int(r[c]) // r.n for c in columns]
    return Codebooks(new)


def fit_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks that start from the vectors with the smallest vec_ids and are refined ``rounds`` times.

    ``whole`` must not be empty. Where a vec_id repeats, the smaller vector comes
    first. Vectors are as long as the longest, and filled up to equal parts.
    """
    length = whole.agg(F.max(F.size("whole"))).first()[0]
    first = whole.select("vec_id", "whole").orderBy("vec_id", "whole").limit(entries).collect()
    books = Codebooks(np.zeros((parts, len(first), -(-length // parts)), np.int64))
    books.entries = books.parts_of(pd.Series([r.whole for r in first])).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = _refined(whole, books)
    return books


def with_group_sum(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the rows with an equal ``key``; nulls are equal.

    Sums of large groups are few and are broadcast, so no task takes a large
    group whole. Pass saved rows: they are read more than once.
    """
    sums = saved(rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(out), F.count(F.lit(1)).alias("_n")))
    total = sums.agg(F.sum("_n")).first()[0] or 0
    is_large = F.col("_n") * LARGE_LABELS > total
    same = F.col(key).eqNullSafe(F.col("_key"))
    large = F.broadcast(sums.where(is_large))
    return (rows.join(large, same).unionByName(rows.join(large, same, "left_anti").join(sums, same))
            .drop("_key", "_n"))


def compressed_vectors(vectors: DataFrame, label: str = "label") -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every usable row of ``vectors``.

    ``code`` has two hex digits per part; ``error`` is the squared distance
    between a vector and what its code stands for, and ``label_error`` its sum
    over equal labels. Repeated rows each get a row; an empty table gives none.
    """
    whole = saved(whole_vectors(vectors).select("vec_id", F.col(label).alias("label"), "whole"))
    if whole.isEmpty():
        return whole.select("vec_id", F.lit("").alias("code"), *[F.lit(0).cast("long").alias(c) for c in (
            "error", "label_error")], F.lit("").alias("codebooks_sha256"))
    books = fit_codebooks(whole)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    @F.pandas_udf("code string, error long")
    def encode(values: pd.Series) -> pd.DataFrame:
        codes, errors = [], []
        for _, index, distance in shared.value.assign(values):
            codes += [row.tobytes().hex() for row in index.astype(np.uint8)]
            errors.append(distance.sum(axis=1))
        return pd.DataFrame({"code": codes, "error": np.concatenate(errors) if errors else np.zeros(0, np.int64)})

    coded = saved(whole.select("vec_id", "label", encode("whole").alias("e")).select("vec_id", "label", "e.*"))
    return with_group_sum(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
