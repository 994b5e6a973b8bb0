import hashlib
import random
import re

import pytest
import xxhash

from acctwatch.llm.common import connected_components
from acctwatch.llm.exact_duplicates import exact_duplicates
from acctwatch.llm.near_duplicates import (
    BLOCK_BYTES,
    fingerprint_links,
    near_duplicate_groups,
    simhash,
)

SCHEMA = "doc_id long, text string, slot string, size string, code string"


def documents(spark, texts, ids=None):
    """Texts as documents, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", "x", "x") for i, t in zip(ids or range(1, len(texts) + 1), texts)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_simhash(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)][:len(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_search(codes, bits):
    """Smallest id reachable over pairs within ``bits``, by trying all pairs."""
    root = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            for j in codes:
                if (codes[i] ^ codes[j]).bit_count() <= bits and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "Two words", "a b c", "Ünï ÇODE Wörds İ\x1cx y z\x85k",
                                  "the same the same the same the same", "word " * 500])
def test_simhash_equals_plain_count(text):
    assert simhash((text or "").encode()) & (1 << 64) - 1 == plain_simhash(text)


def test_simhash_of_text_longer_than_a_block():
    draw = random.Random(3)
    text = " ".join(str(draw.randrange(10 ** 6)) for _ in range(BLOCK_BYTES // 5))
    assert simhash(text.encode()) & (1 << 64) - 1 == plain_simhash(text)


def test_fingerprint_links_reach_every_close_pair(spark):
    draw = random.Random(5)
    codes = []
    for size in (1, 1, 2, 3, 40, 200):
        centre = draw.getrandbits(64)
        codes += [centre ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(5)))
                  for _ in range(size)]
    codes = dict(enumerate(dict.fromkeys(codes)))
    rows = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes.items()]
    found = connected_components(fingerprint_links(spark.createDataFrame(rows, "id long, code long")))
    roots = {r.node: r.root for r in found.collect()}
    assert {i: roots.get(i, i) for i in codes} == groups_by_search(codes, 3)


def test_connected_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [base, base.upper(), base + " more", None, "", "  ", "other text here", base]
    ids = [9, 2, 3, 4, 5, 6, 7, None]
    rows = near_duplicate_groups(documents(spark, texts, ids)).collect()
    codes = {i: plain_simhash(t) for i, t in zip(ids, texts) if i is not None}
    expected = groups_by_search(codes, 3)
    assert len(rows) == 8
    for r in rows:
        if r.doc_id is not None:
            assert (r.component_id, int(r.fingerprint, 16)) == (expected[r.doc_id], codes[r.doc_id])
    assert {r.component_id for r in rows if r.doc_id in (4, 5, 6)} == {4}


def test_near_copies_of_different_texts_with_one_id(spark):
    a, b = (" ".join(f"{w}{i}" for i in range(3000)) for w in "ab")

    def near(text):
        """The text with just enough more words for another fingerprint within three bits."""
        longer = (f"{text} " + " ".join(f"more{i}" for i in range(n)) for n in range(5, 200, 5))
        return next(t for t in longer if 1 <= (plain_simhash(t) ^ plain_simhash(text)).bit_count() <= 3)

    texts = {a: 5, near(a): 1, b: 5, near(b): 3}
    codes = [plain_simhash(t) for t in texts]
    rows = near_duplicate_groups(documents(spark, list(texts), list(texts.values()))).collect()
    want = {(5, codes[0], 1), (1, codes[1], 1)} | {(5, codes[2], 3), (3, codes[3], 3)}
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in rows} == want


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicate_groups(documents(spark, ["x"]).limit(0)).count() == 0


def plain_digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


@pytest.mark.parametrize("digest_all", [True, False])
def test_exact_duplicates_equal_plain_grouping(spark, digest_all):
    long = "x" * 400
    texts = ["a b", "a  b", "a\n\tb", "b a", None, "", " ", "\n", long + "1", long + "2", long + "1", "a\xa0b",
             "only"]
    ids = [30, 20, 25, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11]
    rows = exact_duplicates(documents(spark, texts, ids), digest_all).collect()
    digests = {i: plain_digest(t) for i, t in zip(ids, texts)}
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    for r in rows:
        same = [i for i, d in digests.items() if d == digests[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        if digest_all or len(same) > 1:
            assert r.text_sha256 == digests[r.doc_id]


def test_exact_duplicates_without_ids_or_rows(spark):
    docs = documents(spark, ["a", "a", "b", "b"], [None, 3, None, None])
    kept = sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in exact_duplicates(docs).collect())
    assert kept == [(0, 0, True), (0, 0, True), (0, 3, False), (3, 3, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0
