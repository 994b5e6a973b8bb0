import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acctwatch.llm.common import saved
from acctwatch.llm.packing import TOKENIZER_FILE, best_two_fit, plan_sequences, token_pieces
from acctwatch.llm.sharding import hilbert_index, hilbert_shards
from acctwatch.llm.vector_search import top_k, usable_vectors

TEXTS = [None, "", "One word", "It's  THE<|endoftext|>end\t\x85 x'll 12", "long " * 9000, "σΣ ΟΔΟΣ é é",
         "one word"]


def test_token_pieces_equal_the_tokenizer(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "x", 1)],
                                 "doc_id long, text string, length long")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pieces = defaultdict(list)
    for r in token_pieces(docs).orderBy("doc_id", "piece").collect():
        assert r.length == len(r.ids) // 4 and r.start == r.piece * 4096
        pieces[r.doc_id].append(np.frombuffer(r.ids, "<u4"))
    assert [len(p) for p in pieces[4]] == [4096, 4096, 809]
    for i, text in enumerate(TEXTS):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.concatenate(pieces[i]).tolist() == expected
    assert len(pieces[None]) == 1


def test_sequences_are_full_and_without_gaps(spark):
    draw = random.Random(1)
    rows = [(i, min(int(draw.paretovariate(0.8) * 60), 4096), "x") for i in range(4000)]
    pieces = saved(spark.createDataFrame(rows, "doc_id long, length long, rank string"))
    placed = best_two_fit(pieces, ["doc_id"]).collect()
    assert sorted(r.doc_id for r in placed) == list(range(4000))
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= -(-sum(r.length for r in placed) // 4096) + 1


def test_smallest_member_gives_way_to_two_that_fit_better():
    # 6 + 3 leaves a gap of 1; 2 + 2 in place of the 3 fill it.
    plan = plan_sequences({6: 1, 3: 1, 2: 2}, capacity=10)
    assert plan[plan.sequence == 0].length.tolist() == [2, 6]
    assert plan_sequences({}, 10).empty


@pytest.mark.parametrize("axes,bits", [(2, 3), (3, 3)])
def test_hilbert_curve_visits_neighbouring_cells(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    places = hilbert_index(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_equal_and_compact(spark):
    rows = [(i, None if i % 50 == 0 else "ab"[i % 2], i % 7 * 10, "x") for i in range(1003)]
    data = saved(spark.createDataFrame(rows, "doc_id long, lang string, size long, cell string"))
    shards = hilbert_shards(data, ["lang", "size"], ["doc_id"])
    counts = shards.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot"), F.max("slot"),
                                         F.count_distinct("slot"), F.count_distinct("lang", "size")).collect()
    assert sum(r.n for r in counts) == 1003 and len(counts) == 8
    assert all(r.n in (125, 126) and tuple(r)[2:5] == (0, r.n - 1, r.n) for r in counts)
    assert all(r[5] <= 5 for r in counts)
    assert hilbert_shards(data.limit(0), ["lang", "size"], ["doc_id"]).count() == 0


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_top_k_equals_brute_force(spark, scale):
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(size=(160, 5)), 1) * scale
    vectors[40:80] = vectors[40]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0, None], "x"), (902, [float("nan")] * 5, "x"), (903, [], "x"),
           (904, [float("inf")] * 5, "x"), (None, [1.0] * 5, "x")]
    data = usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string"))
    whole = [[int(x) for x in np.floor(v * 64)] for v in vectors]
    found = defaultdict(list)
    for r in top_k(data.where("vec_id % 20 = 0"), data, 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    assert sorted(found) == list(range(0, 160, 20))
    limit = 2 ** 61 - 1
    for q, best in found.items():
        scores = [(min(sum(a * b for a, b in zip(whole[q], whole[i])), limit), i) for i in range(160) if i != q]
        assert best == sorted(scores, key=lambda s: (-s[0], s[1]))[:20]


def test_top_k_of_a_vector_that_is_there_twice(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(40)]
    data = usable_vectors(spark.createDataFrame(rows + [rows[0]], "vec_id long, embedding array<double>"))
    found = top_k(data.where("vec_id = 0"), data, 10).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [
        (n, i) for n, i in enumerate(range(1, 11), 1)]


def test_top_k_of_few_or_no_rows(spark):
    data = usable_vectors(spark.createDataFrame([(i, [1.0, i + 0.5]) for i in range(3)],
                                                "vec_id long, embedding array<float>"))
    assert top_k(data, data, 20).count() == 6
    assert top_k(data.limit(0), data, 20).count() == 0
