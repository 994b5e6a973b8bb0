import os
import random
import re
import tempfile

import numpy as np
import pytest
import sentencepiece

from acctwatch.llm.licenses import NOTICES, license_notices
from acctwatch.llm.page_text import extract_pages, page_lines, shared_lines
from acctwatch.llm.personal_data import (
    detect_personal_data,
    find_spans,
    luhn,
    mask_personal_data,
    masked,
)
from acctwatch.llm.quality import fit_quality, held_out, quality_score, word_vectors
from acctwatch.llm.subwords import MODEL_FILE, PieceCodec, encode_documents

SCHEMA = "doc_id long, text string, score string, spans string"
ODD_TEXTS = [None, "", " ", "a", "\n\t", "é" * 3, "日本 🙂 x", "word " * 30_000]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], SCHEMA)


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def unigram_copy(path):
    """The same pieces and scores in a model file whose type asks for Viterbi segmentation."""
    data = open(path, "rb").read()
    at, out = 0, b""

    def number(at):
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    while at < len(data):
        start = at
        key, at = number(at)
        size, at = number(at)
        field, body = key >> 3, data[at:at + size]
        at += size
        # Field 3 of the trainer settings is the model type: 1 unigram, 2 byte pairs.
        out += data[start:at].replace(b"\x18\x02", b"\x18\x01", 1) if field == 2 and body else data[start:at]
    file = tempfile.NamedTemporaryFile(suffix=".model", delete=False)
    file.write(out)
    file.close()
    return file.name


def test_encoding_equals_viterbi_of_the_public_library():
    codec = PieceCodec(model_path())
    library = sentencepiece.SentencePieceProcessor(model_file=unigram_copy(model_path()))
    for text in ["Hello world, this is a test.", "  two  spaces ", "Ünïcode 日本語 🙂🙂", "x", "tab\tand\nline",
                 "the and attion to thanedble", "1234567890 %%% ### ||"]:
        # The n-best search is exact, unlike the shortcut that finds one segmentation.
        assert codec.encode(text) == library.nbest_encode_as_ids(text, 2)[0]


def test_subwords_round_trip(spark):
    rows = {r.doc_id: r for r in encode_documents(documents(spark, ODD_TEXTS)).collect()}
    assert [rows[i].decoded for i in range(len(ODD_TEXTS))] == [t or "" for t in ODD_TEXTS]
    assert rows[0].ids == rows[1].ids == []


def plain_spans(text):
    """Base finds by the plain patterns alone."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m.group())
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found)


def test_base_finds_equal_plain_patterns():
    draw = random.Random(2)
    # Random sign sequences that often come close to a match; made up for the test.
    signs = ["@", ".", "-", " ", "+", "(", ")", "a", "b.c", "12", "255", "256", "4111 1111 1111 1111", "0", "é",
             "x@y.z", "1.2.3.4", "+1 (017) 555-7713"]
    for _ in range(3000):
        text = "".join(draw.choices(signs, k=draw.randrange(1, 14)))
        spans = [(s.kind, s.start, s.end) for s in find_spans(text) if s.kind != "iban"]
        assert sorted(spans) == plain_spans(text), text


def test_check_digits_and_context_words():
    # A public example number, not a real account.
    account, = find_spans("pay to GB82 WEST 1234 5698 7654 32 now")
    assert (account.kind, account.start, account.end) == ("iban", 7, 34)
    assert find_spans("pay to GB83 WEST 1234 5698 7654 32 now") == []
    plain, named = find_spans("see 10.0.0.1")[0], find_spans("server 10.0.0.1")[0]
    assert named.score > plain.score
    text = "mail a@b.org or 4111 1111 1111 1111"
    assert masked(text, find_spans(text)) == "mail [EMAIL] or [CARD]"


def test_scores_follow_nearby_words_and_known_countries():
    def score(text):
        return round(find_spans(text)[0].score, 6)

    assert score("Call +44 20 7946 0958 today") == 0.8 and score("Code +44 20 7946 0958 today") == 0.6
    assert score("IBAN DZ58 0002 1000 0111 3000 0005 70") == 0.6 and score("x DZ58 0002 1000 0111 3000 0005 70") == 0.4


@pytest.mark.parametrize("number", [
    # Public example numbers, not real accounts.
    "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "NO93 8601 1117 947",
    "PL61 1090 1014 0000 0712 1981 2874", "SE45 5000 0000 0583 9825 7466", "GB82 WEST 1234 5698 7654 32",
    "DZ58 0002 1000 0111 3000 0005 70"])
def test_account_numbers_end_before_the_words_that_follow(number):
    for after in ["", " EUR 50", " BIC ABCDESMM", " 50", " 1234 5678", ", EUR", "\nEUR"]:
        for before in ["", "REF DE12 "]:
            for written in (number, number.replace(" ", "")):
                text = before + written + after
                assert masked(text, find_spans(text)) == f"{before}[IBAN]{after}"


def test_personal_data_of_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, "x@y.zz"])
    assert [len(r.spans) for r in detect_personal_data(docs).orderBy("doc_id").collect()] == [0] * 8 + [1]
    hidden = mask_personal_data(docs).orderBy("doc_id").collect()
    assert [r.text for r in hidden] == [*ODD_TEXTS, "[EMAIL]"] and hidden[0].spans == "x"
    assert detect_personal_data(docs.limit(0)).count() == 0


def test_quality_tells_prose_from_junk_on_held_out_rows(spark):
    draw = random.Random(4)
    words = ["the", "river", "old", "house", "of", "and", "light", "was", "in", "garden", "stone", "wind"]
    texts, labels = [], []
    for i in range(600):
        picked = draw.choices(words, k=draw.randrange(20, 80))
        good = i % 3 > 0
        texts.append(" ".join(picked) + "." if good else " | ".join(picked) if i % 2 else " ".join(picked[:1] * 40))
        labels.append((i, int(good), 0))
    docs = documents(spark, texts)
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = (docs.withColumn("p", quality_score(spark, model)).where(held_out(docs.doc_id)).collect())
    assert len(rows) > 80
    assert np.mean([(r.p >= 0.5) == (r.doc_id % 3 > 0) for r in rows]) > 0.97


def test_word_vectors_learn_from_documents_without_labels(spark):
    docs = documents(spark, ["the old house", "a quiet zebra sleeps"] * 5)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 10, 2)], "doc_id long, quality int, toxic int")
    np.testing.assert_array_equal(fit_quality(docs, labels).vectors, word_vectors(docs))
    assert not np.array_equal(word_vectors(docs), word_vectors(docs.where("doc_id % 2 = 0")))


def test_quality_without_labels_and_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = docs.select(quality_score(spark, fit_quality(docs, empty)).alias("p")).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= r.p <= 1 for r in scores)


def test_license_notices_are_found_whole_and_nearly_whole(spark):
    filler = " ".join(f"word{i}" for i in range(3000))
    texts = [f"{filler}\n{notice}\n{filler}" for _, notice in NOTICES]
    grant = next(n for _, n in NOTICES if "obtaining a copy" in n)
    almost = grant.replace("documentation files", "documents") + " and more"
    rows = license_notices(documents(spark, [*texts, "a license, version of nothing", filler, *ODD_TEXTS, almost]))
    found = {(r.doc_id, r.license) for r in rows.collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(NOTICES)} | {(len(NOTICES) + 2 + len(ODD_TEXTS), "MIT")}
    assert license_notices(documents(spark, ["x"]).limit(0)).count() == 0


def test_very_long_text_and_versions_of_a_licence(spark):
    long = "word " * 100_000 + "Licensed under the MIT License. " + "more " * 100_000
    gpl2 = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation; either version 2 of the License, or later.")
    texts = [long, gpl2, gpl2 + " " + gpl2.replace("version 2", "version 3"), "(c) Someone. All rights reserved.",
             "This library is licensed under the GNU Lesser General Public License, version 2.1.", "All rights"]
    found = {(r.doc_id, r.license) for r in license_notices(documents(spark, texts)).collect()}
    assert found == {(0, "MIT"), (1, "GPL-2.0"), (2, "GPL-2.0"), (2, "GPL-3.0"), (3, "All rights reserved"), (4, "LGPL-2.1")}


PAGE = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><a>Home</a></nav><div class="ad">Buy<article><h1>Big &amp; new</h1><p>First <b>bo</b>ld
 line.<br>Next<p>Last&nbsp;one</p></article><section class="comments"><article>Nice!</article></section>
<footer>&copy; us</footer>"""


def test_article_without_page_furniture():
    assert page_lines(PAGE) == (["Big & new", "First bold line.", "Next", "Last one"], [True] * 4)
    assert page_lines(None) == ([], [])


def test_shared_prompts_inside_articles_go_and_prose_stays(spark):
    def page(body):
        return (f"<article><div>Share this story</div><p>{body}<div>Read it in the app</div><p>A common saying.</p>"
                "<ul><li>Same point</li></ul></article>")

    rows = [(i, f"http://h.org/a/{i}", page(f"Story {min(i, 3)}")) for i in range(6)]
    texts = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")
                                                      .coalesce(1)).collect()}
    assert texts == {i: f"Story {min(i, 3)} A common saying. Same point" for i in range(6)}


def test_longest_common_subsequence():
    assert shared_lines(list("xabcy"), list("xbzcy")) == {0, 2, 3, 4}
    assert shared_lines([], ["a"]) == set()


def test_common_subsequence_is_longest_on_random_lines():
    def length(a, b):
        best = [0] * (len(b) + 1)
        for x in a:
            row = [0]
            for j, y in enumerate(b):
                row.append(best[j] + 1 if x == y else max(best[j + 1], row[j]))
            best = row
        return best[-1]

    draw = random.Random(5)
    for _ in range(300):
        a, b = (draw.choices("abcd", k=draw.randint(0, 12)) for _ in range(2))
        found = shared_lines(a, b)
        assert len(found) == length(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in sorted(found))


def test_pages_lose_lines_shared_with_the_nearest_url(spark):
    def page(body):
        return f"<body><p>Frame top</p><p>{body}</p><p>Frame end</p>"

    rows = [(1, "http://h.org/a/1", page("one")), (2, "http://h.org/a/2?x=1", page("two")),
            (3, "http://other.org/a/1", page("three")), (4, None, None), (5, "no url", "plain text"),
            (6, "http://copy.org/1", page("same")), (7, "http://copy.org/1", page("same"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    texts = {r.page_id: r.text for r in extract_pages(pages).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert texts == {1: "one", 2: "two", 3: "Frame top three Frame end", 4: "", 5: "plain text",
                     6: "Frame top same Frame end", 7: "Frame top same Frame end"}


@pytest.mark.parametrize("operator", [encode_documents, license_notices, detect_personal_data])
def test_repeated_rows_do_not_multiply(spark, operator):
    docs = documents(spark, ["Released under the MIT License."])
    assert operator(docs.union(docs)).count() <= 2
