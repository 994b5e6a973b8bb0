"""Exact top-k inner-product search by distributed histogram selection."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctwatch.llm.common import saved

TOP_K = 20
SCALE = 64
# Queries are searched in blocks of about this many, which bounds what is broadcast.
QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 512
BIN_BITS = 8
# Below this, float64 sums of whole numbers are exact.
EXACT_BITS = 53
SCORE_BITS = 62
_OWN = -(1 << SCORE_BITS)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) with components floor(64 * x), as doubles.

    Vectors that are null or empty, or hold a null or non-finite component, and
    rows without a vec_id are left out.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    values = F.transform("embedding", lambda x: x.cast("double"))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size(values) > 0) & F.forall(values, finite))
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(values, lambda x: F.floor(x * SCALE).cast("double"))
                    .alias("vector")))


class _QueryBlock:
    """Some queries and, per query, the score range in which its k-th highest score lies."""

    def __init__(self, rows: pd.DataFrame, size: int, bound: float, k: int):
        self.ids = rows.vec_id.to_numpy(np.int64)
        self.vectors = np.zeros((len(rows), size))
        for i, vector in enumerate(rows.vector):
            self.vectors[i, :len(vector)] = vector
        self.exact = bound < 2 ** EXACT_BITS
        self.bits = int(bound).bit_length() + 1 if self.exact else SCORE_BITS
        self.low = np.full(len(rows), -(1 << (self.bits - 1)), np.int64)
        self.need = np.full(len(rows), k, np.int64)

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(candidate ids, scores by query and candidate); a query's own row falls below any range."""
        for batch in batches:
            for at in range(0, batch.num_rows, CANDIDATE_BLOCK):
                part = batch.slice(at, CANDIDATE_BLOCK)
                ids, lists = part.column(0).to_numpy(), part.column(1)
                vectors = np.zeros((len(ids), self.vectors.shape[1]))
                filled = np.arange(vectors.shape[1]) < lists.value_lengths().to_numpy()[:, None]
                vectors[filled] = lists.flatten().to_numpy()
                scores = self._products(vectors)
                scores[self.ids[:, None] == ids] = _OWN
                yield ids, scores

    def _products(self, vectors: np.ndarray) -> np.ndarray:
        if self.exact:
            return (self.vectors @ vectors.T).astype(np.int64)
        whole = np.vectorize(int, otypes=[object])
        limit = (1 << (SCORE_BITS - 1)) - 1
        return np.clip(whole(self.vectors) @ whole(vectors).T, -limit, limit).astype(np.int64)


def _histogram(batches: Iterator[pa.RecordBatch], block: _QueryBlock) -> Iterator[pa.RecordBatch]:
    """Scores per query and bin of its range, from the top bin down to the k-th of this part."""
    bins, shift = 1 << BIN_BITS, max(block.bits - BIN_BITS, 0)
    counts = np.zeros(len(block.ids) * bins, np.int64)
    for _, scores in block.scored(batches):
        places = (scores - block.low[:, None]) >> shift
        query, candidate = np.nonzero((places >= 0) & (places < min(bins, 1 << block.bits)))
        counts += np.bincount(query * bins + places[query, candidate], minlength=len(counts))
    counts = counts.reshape(-1, bins)
    higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
    query, place = np.nonzero((counts > 0) & (higher < block.need[:, None]))
    yield pa.RecordBatch.from_arrays(
        [pa.array(query), pa.array(place), pa.array(counts[query, place]), pa.array(block.need[query])],
        ["query", "bin", "n", "need"])


def _refine(candidates: DataFrame, block: _QueryBlock) -> None:
    """Narrow each query's range to the bin that holds its k-th highest score overall."""
    shared = candidates.sparkSession.sparkContext.broadcast(block)
    counts = (candidates.mapInArrow(lambda batches: _histogram(batches, shared.value),
                                    "query long, bin long, n long, need long")
              .groupBy("query", "need", "bin").agg(F.sum("n").alias("n")))
    above = (Window.partitionBy("query").orderBy(F.desc("bin"))
             .rowsBetween(Window.unboundedPreceding, -1))
    found = (counts.withColumn("higher", F.coalesce(F.sum("n").over(above), F.lit(0)))
             .where("higher < need")
             .groupBy("query").agg(F.min("bin").alias("bin"), F.max("higher").alias("higher"))
             .toPandas())
    shift = max(block.bits - BIN_BITS, 0)
    block.low[found["query"]] += found["bin"].to_numpy() << shift
    block.need[found["query"]] -= found.higher.to_numpy()
    block.bits = shift


def _top_scores(batches: Iterator[pa.RecordBatch], block: _QueryBlock,
                k: int) -> Iterator[pa.RecordBatch]:
    """Scores above each query's k-th, and the k smallest ids among those equal to it."""
    ties = pd.DataFrame({"query": [], "vec_id": []}, dtype="int64")
    for ids, scores in block.scored(batches):
        query, candidate = np.nonzero(scores > block.low[:, None])
        yield _links(block, query, ids[candidate], scores[query, candidate])
        query, candidate = np.nonzero(scores == block.low[:, None])
        ties = (pd.concat([ties, pd.DataFrame({"query": query, "vec_id": ids[candidate]})])
                .sort_values("vec_id").groupby("query").head(k))
    yield _links(block, ties["query"].to_numpy(), ties.vec_id.to_numpy(),
                 block.low[ties["query"].to_numpy()])


def _links(block: _QueryBlock, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(block.ids[query]), pa.array(ids), pa.array(scores)],
                                      ["query_id", "vec_id", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best inner products of each query, ties to small ids.

    Both inputs are (vec_id, vector) with whole-number components, as from
    ``usable_vectors``; a candidate with the query's own vec_id is skipped.
    Every score is counted into a coarse histogram, then into finer ones of the
    bin that holds the k-th score, until that score is known; one more pass
    gathers what reaches it. No list of scores is kept or sorted, candidates are
    never shuffled, and each block of queries is bounded. With fewer than ``k``
    candidates all are returned. Shorter vectors count as padded with zeros. A
    vec_id that is there more than once asks one query, with its smallest vector;
    as candidates all its rows count. Scores from 2**61 on
    count as one less than that, and tie.
    """
    candidates, queries = saved(candidates), saved(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    both = candidates.unionByName(queries)
    size, bound = both.agg(F.max(F.size("vector")), F.max(squares)).first()
    blocks = -(-queries.count() // QUERY_BLOCK)
    results = []
    for part in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == part).toPandas()
        if rows.empty:
            continue
        block = _QueryBlock(rows, size, bound, k)
        while block.bits:
            _refine(candidates, block)
        shared = candidates.sparkSession.sparkContext.broadcast(block)
        results.append(candidates.mapInArrow(lambda b, shared=shared: _top_scores(b, shared.value, k),
                                             "query_id long, vec_id long, score long"))
    if not results:
        return candidates.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
