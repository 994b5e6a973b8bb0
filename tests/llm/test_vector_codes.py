"""Vector codes against plain distances and means in whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from acctwatch.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, parts=16, entries=64, rounds=2):
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = -(-max(len(v) for _, v, _ in kept) // parts)
    cut = [[(v + [0] * parts * width)[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for c in cut:
                groups.setdefault(nearest(p, c[p])[1], []).append(c[p])
            books[p] = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else e
                        for i, e in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    totals = {}
    for (_, _, label), error in zip(kept, errors):
        totals[label] = totals.get(label, 0) + error
    return sorted((i, "".join(f"{e:02x}" for _, e in f), error, totals[label], digest)
                  for (i, _, label), f, error in zip(kept, found, errors))


@pytest.mark.parametrize("size, n", [(64, 300), (32, 40), (50, 90), (7, 70)])
def test_codes_equal_brute_force(spark, size, n):
    draw = random.Random(size)
    rows = [(i * 2, [float(np.float32(draw.gauss(0, 1))) for _ in range(size)], draw.choice([None, 1, 1, 1, 2]))
            for i in range(n)]
    rows += [(1, None, 1), (3, [None] * size, 1), (5, [math.nan] * size, 1), (7, [math.inf] * size, None), (9, [], 1),
             (11, rows[4][1], 9), (11, rows[4][1], 9), (13, [0.5], 2)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in V.compressed_vectors(df).collect())
    assert got == brute_force(rows)


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, None, 1, "x")], SCHEMA)
    assert V.compressed_vectors(df).collect() == []


def test_distances_that_would_not_fit_are_refused():
    with pytest.raises(ValueError, match="too large"):
        V.nearest_entries(np.array([[1 << 40, 0]]), np.array([[0, 0]]))


def test_transform_keeps_scaled_distances_in_sequency_order():
    walsh = V.sequency_matrix(8)
    assert ((np.diff(walsh, axis=1) != 0).sum(axis=1) == np.arange(8)).all()
    assert (walsh @ walsh.T == 8 * np.eye(8)).all()
