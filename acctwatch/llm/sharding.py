"""Spread documents over files in Hilbert-curve order of their metadata."""

from __future__ import annotations

import os.path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctwatch.llm.common import rank_in_groups, saved

SHARDS = 8
CURVE_BITS = 5
# Leading characters after the common prefix that place a string in order.
ORDER_BYTES = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whole numbers below 2**bits.

    Works from the coarsest bit down: each half-space swap or reflection turns
    the remaining bits into the frame of the sub-cube, then Gray decoding gives
    the order of sub-cubes.
    """
    axes = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flips
    place = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis >> bit) & 1
    return place


def _ordered_number(df: DataFrame, name: str) -> Column:
    """A number that keeps the order of a column, strings by what follows their common prefix."""
    column = F.col(name)
    if df.schema[name].dataType.typeName() != "string":
        return column.cast("double")
    low, high = df.agg(F.min(name), F.max(name)).first()
    skip = len(os.path.commonprefix([low or "", high or ""]))
    tail = F.hex(F.encode(F.substring(column, skip + 1, ORDER_BYTES), "UTF-8"))
    return F.conv(F.rpad(F.substring(tail, 1, 2 * ORDER_BYTES), 2 * ORDER_BYTES, "0"),
                  16, 10).cast("double")


def _quantized(df: DataFrame, names: list[str]) -> DataFrame:
    """Cell columns ``_axis_0``...: each value's place among 2**bits equal-count ranges; null is 0."""
    parts = 1 << CURVE_BITS
    numbers = [_ordered_number(df, n) for n in names]
    shares = [i / parts for i in range(1, parts)]
    cuts = df.agg(*[F.percentile_approx(c, shares, 10_000).alias(f"c{i}")
                    for i, c in enumerate(numbers)]).first()
    for i, number in enumerate(numbers):
        edges = sorted(set(cuts[i] or []))
        cell = sum([(number > F.lit(e)).cast("int") for e in edges], F.lit(0))
        df = df.withColumn(f"_axis_{i}", F.coalesce(cell, F.lit(0)))
    return df


def hilbert_shards(rows: DataFrame, dimensions: list[str], order: list[str],
                   shards: int = SHARDS) -> DataFrame:
    """``rows`` plus ``shard`` and ``slot``, in shards whose row counts differ by one at most.

    Rows are sorted by the place of their quantised ``dimensions`` on a Hilbert
    curve, and the order is cut into equal runs, so each file covers a compact
    region and readers can skip files on any of the dimensions. Nulls sort
    first. Pass saved rows, as they are read several times.
    """
    axes = [f"_axis_{i}" for i in range(len(dimensions))]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(columns), CURVE_BITS))

    placed = saved(_quantized(rows, dimensions).withColumn("_cell", place(*axes)).drop(*axes))
    # At most 2**(bits * dimensions) cells, however many rows.
    earlier = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy("_cell").agg(F.count(F.lit(1)).alias("n"))
             .select("_cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_cell_start")))
    total = placed.count()
    at = F.col("_cell_start") + F.col("_rank")
    return (rank_in_groups(placed, "_cell", order).join(F.broadcast(cells), "_cell")
            .withColumn("shard", F.floor(at * shards / max(total, 1)).cast("int"))
            .withColumn("slot", at - F.ceil(F.col("shard") * F.lit(total) / shards))
            .drop("_cell", "_rank", "_cell_start"))
