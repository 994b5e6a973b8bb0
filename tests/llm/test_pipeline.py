"""The pipeline's stages on small tables with odd rows. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as C

SCHEMA = "doc_id long, source string, lang string, text string, n_chars long"
WORDS = [f"word{i}" for i in range(400)]


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows):
    return spark.createDataFrame([(i, None, "en", t, None) for i, t in rows], SCHEMA)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_of_equal_texts_stays_and_ids_may_repeat(spark):
    a, b = prose(1), prose(2)
    rows = [(1, a), (5, a), (5, b), (7, b + " "), (7, b.replace(" ", "\n")), (8, None), (9, ""),
            (3, prose(3)), (3, prose(3)), (None, a), (None, prose(4))]
    left = kept(C.drop_exact_copies(spark, table(spark, rows), ""))
    assert left == sorted([(1, a), (5, b), (7, b + " "), (8, None), (3, prose(3)), (None, prose(4))], key=str)


def test_one_of_near_copies_stays_and_ids_may_repeat(spark):
    a, b = prose(1, 3000), prose(2, 3000)
    rows = [(1, a), (5, a + " end"), (5, b), (6, None), (None, prose(4))]
    left = kept(C.drop_near_copies(spark, table(spark, rows), ""))
    assert left == sorted([(1, a), (5, b), (6, None), (None, prose(4))], key=str)


def test_personal_data_goes_and_lengths_follow(spark):
    rows = [(1, "Write to someone@example.org now"), (2, None), (3, "clean")]
    masked = C.hide_personal_data(spark, table(spark, rows), "")
    assert {r.doc_id: (r.text, r.n_chars) for r in masked.collect()} == {
        1: ("Write to [EMAIL] now", 20), 2: (None, None), 3: ("clean", 5)}


@pytest.mark.parametrize("n", [0, 60])
def test_whole_run_packs_every_kept_document(spark, scratch, n):
    docs = table(spark, [(i, prose(i)) for i in range(n)] + [(n + i, prose(i)) for i in range(n // 2)])
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality").write.parquet(f"{scratch}/labels.parquet")
    packed = C.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in packed) == list(range(n))
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(end <= 4096 for end in ends.values())
