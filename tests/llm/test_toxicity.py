"""Toxicity scores on texts made up for the tests: insults, invented slurs that only labels reveal, odd rows."""

import random

import numpy as np

from acctwatch.llm.toxicity import fit_linear, toxicity_scores, written_voters

SCHEMA = "doc_id long, text string, score string, votes string"
ODD = [None, "", " ", "a", "!" * 5, "🙂" * 40, "calm " * 50_000]


def made_up(n):
    draw = random.Random(5)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(draw.choices("aeioulmnrst", k=6)) for _ in range(60)]
        toxic = i % 6 == 0
        if toxic:
            words[9:9] = [["idiot,", "moron"], ["Zorblugs", "zorbluggy", "zorblugen"]][i // 6 % 2]
        docs.append((i, " ".join(words), "x", "x"))
        if i % 5:
            labels.append((i, int(toxic)))
    return docs, labels


def scores(spark, docs, labels):
    found = toxicity_scores(spark.createDataFrame(docs, SCHEMA).repartition(4),
                            spark.createDataFrame(labels, "doc_id long, toxic int"))
    return [tuple(r) for r in found.orderBy("doc_id").collect()]


def test_insults_and_learned_slurs_on_held_out_documents(spark):
    docs, labels = made_up(900)
    odd = [(10_000 + i, t, "x", "x") for i, t in enumerate(ODD)]
    got = scores(spark, docs + odd + [(None, "you idiot", "x", "x")], labels + [(None, 1), (3, None)])
    assert len(got) == len(docs) + len(odd) + 1 and all(0 <= s <= 1 for *_, s in got)
    held = [(i, s) for i, out, s in got if out and i is not None and i < 900]
    assert 150 < len(held) < 300
    assert all((s >= 0.3) == (i % 6 == 0) for i, s in held)
    assert all(s < 0.3 for i, _, s in got if i and i >= 10_000)


def test_without_labels_or_documents(spark):
    docs = [(1, "you pathetic idiot", "x", "x"), (2, "a calm text", "x", "x")]
    (_, _, bad), (_, _, good) = scores(spark, docs, [])
    assert bad > 0.3 > good
    assert scores(spark, [], []) == []


def test_written_voters():
    votes = written_voters().votes
    assert votes("An idiotic idea") == votes(None) == []
    assert {0, 7, 8} < set(votes("You absolute IDIOT!!!")) and votes("That clown.") == [0]


def test_linear_fit_recovers_probabilities():
    x = np.array([[0.0], [1.0]] * 500)
    w = fit_linear(x, np.where(x[:, 0] == 1, 0.8, 0.1), ridge=1e-6)
    assert np.allclose(1 / (1 + np.exp(-(x[:2, 0] * w[0] + w[1]))), [0.1, 0.8], atol=1e-3)
