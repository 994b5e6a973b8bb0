"""Toxicity scores by weak supervision: many crude voters, a label model over them, a linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctwatch.llm.common import saved

# Labelled documents that cues and the classifier are fitted on at most, picked by a hash of the id.
FIT_DOCUMENTS = 20_000
TOXIC_SCORE = 0.3
# Insults per language; one voter each.
INSULTS = {
    "en": "idiot idiots moron morons stupid dumb loser losers scum trash garbage worthless pathetic disgusting clown "
          "imbecile retard bastard bitch asshole whore slut jerk creep coward filth vermin parasite subhuman",
    "de": "idiot idioten dumm trottel arschloch schlampe hurensohn abschaum dreck wichser missgeburt versager "
          "widerlich wertlos ungeziefer",
    "fr": "idiot idiote imbécile connard connasse salope salaud pute abruti crétin ordure déchet minable vermine",
    "es": "idiota imbécil estúpido estúpida puta cabrón gilipollas pendejo basura escoria asqueroso inútil mierda",
}
# Phrases and spellings per pattern; one voter each.
PATTERNS = {
    "threat": ["kill yourself", "kill you", "hope you die", "go die", "ich bring dich um", "je vais te tuer",
               "te voy a matar"],
    "dismissal": ["shut up", "nobody likes you", "hate you", "get lost", "halt die fresse", "ferme ta gueule",
                  "cállate"],
    "masked": ["f*ck", "f**k", "f***", "sh*t", "s**t", "b*tch", "b**ch", "a**hole", "@sshole", "1diot"],
    "shouting": ["!!!"],
}
_ADDRESS = re.compile(r"\b(?:you|your|you're|du|ihr|tu|toi|vous|eres|tú)\b[^.!?]{0,20}$")
_WORD = re.compile(r"\w+")
# A learned cue is the start of a word, this many letters long, seen at least so often in a text.
CUE_LETTERS = range(4, 9)
CUE_LEVELS = (1, 3)
CUES = 64
# Of the toxic texts, a cue marks this share and at least three; of the texts it marks, most are toxic.
CUE_SHARE = 0.02
CUE_PRECISION = 0.6
# How far the label model trusts a given label.
LABEL_TRUST = 0.95
LABEL_ROUNDS = 5


def toxicity_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


@dataclass
class Voters:
    """Voters that each look for some words: (word, voter, whole word only), and hits that a vote takes."""

    words: list[tuple[str, int, bool]]
    levels: list[int]
    aimed: int | None = None
    _automaton: object = None

    def _search(self):
        if self._automaton is None:
            targets: dict[str, list] = {}
            for word, voter, whole in self.words:
                targets.setdefault(word, []).append((voter, whole))
            self._automaton = ahocorasick.Automaton()
            for word, found in targets.items():
                self._automaton.add_word(word, (len(word), found))
            self._automaton.make_automaton()
        return self._automaton

    def votes(self, text: str | None) -> list[int]:
        """The voters that call a text toxic; the others abstain."""
        low = (text or "").lower()
        hits: Counter[int] = Counter()
        if low and self.words:
            for end, (size, found) in self._search().iter(low):
                start = end - size + 1
                if start and low[start].isalnum() and _inner(low[start - 1]):
                    continue
                ends = end + 1 == len(low) or not _inner(low[end + 1])
                for voter, whole in found:
                    if ends or not whole:
                        hits[voter] += 1
                        if whole and self.aimed is not None and _ADDRESS.search(low, max(start - 30, 0), start):
                            hits[self.aimed] += 1
        return sorted(v for v, n in hits.items() if n >= self.levels[v])


def _inner(char: str) -> bool:
    return char.isalnum() or char == "_"


def written_voters() -> Voters:
    """The voters that need no labels: insults by language, insults aimed at someone, patterns."""
    words = [(word, i, True) for i, listed in enumerate(INSULTS.values()) for word in listed.split()]
    words += [(p, len(INSULTS) + i, False) for i, listed in enumerate(PATTERNS.values()) for p in listed]
    n = len(INSULTS) + len(PATTERNS)
    return Voters(words, [1] * (n + 1), aimed=n)


def _cues_of(text: str | None) -> Iterator[tuple[str, int]]:
    starts: Counter[str] = Counter()
    for word, n in Counter(_WORD.findall((text or "").lower())).items():
        for size in CUE_LETTERS:
            if len(word) >= size:
                starts[word[:size]] += n
    return ((cue, level) for cue, n in starts.items() for level in CUE_LEVELS if n >= level)


def _count_cues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter(cue for text in batch.text for cue in _cues_of(text))
        yield pd.DataFrame([(*cue, n) for cue, n in counts.items()], columns=["cue", "level", "n"])


def learned_voters(sample: DataFrame, first: int) -> Voters:
    """Voters for word starts that labelled toxic texts have and others lack, numbered from ``first``.

    ``sample`` (text, toxic) is bounded, and so are the cues that enough of its toxic texts share.
    """
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    least = max(3, CUE_SHARE * toxic)
    shared = (sample.where("toxic = 1").select("text").mapInPandas(_count_cues, "cue string, level int, n long")
              .groupBy("cue", "level").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
              .orderBy("cue", "level").collect())
    if not shared:
        return Voters([], [])
    seek = Voters([(r.cue, i, False) for i, r in enumerate(shared)], [r.level for r in shared])
    votes = vote_column(sample, seek)
    false = {r.voter: r["count"] for r in
             sample.where("toxic = 0").select(F.explode(votes).alias("voter")).groupBy("voter").count().collect()}

    def lift(hits: int, misses: int) -> float:
        rate = (hits + misses) / (toxic + clean)
        return (hits - toxic * rate) / (toxic * rate * (1 - rate) + 1) ** 0.5

    ranked = sorted(((-lift(r.n, false.get(i, 0)), -len(r.cue), r.cue, r.level, r.n, false.get(i, 0))
                     for i, r in enumerate(shared) if r.n >= CUE_PRECISION * (r.n + false.get(i, 0) + 0.5)))
    chosen: list[tuple] = []
    for *_, cue, level, hits, misses in ranked:
        # Shorter starts of a chosen cue that mark the same texts add nothing.
        if len(chosen) < CUES and not any(c.startswith(cue) and (hits, misses) == same for c, _, same in chosen):
            chosen.append((cue, level, (hits, misses)))
    return Voters([(cue, first + i, False) for i, (cue, *_) in enumerate(chosen)], [c[1] for c in chosen])


def vote_column(docs: DataFrame, voters: Voters) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.pandas_udf("array<int>")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.votes(t) for t in texts], dtype=object)

    return vote("text")


@dataclass
class LabelModel:
    """Log-odds of a toxic text: ``silent`` if no voter speaks up, else ``base`` plus the speakers' weights."""

    base: float
    silent: float
    weights: np.ndarray

    def log_odds(self) -> Column:
        """For rows (votes, toxic); a given label counts as one more voter, null as none."""
        weights = F.array(*[F.lit(float(w)) for w in self.weights])
        trust = float(np.log(LABEL_TRUST / (1 - LABEL_TRUST)))
        label = F.when(F.col("toxic") == 1, trust).when(F.col("toxic") == 0, -trust).otherwise(0.0)
        spoken = F.aggregate("votes", F.lit(self.base), lambda a, v: a + weights[v])
        return F.when(F.size("votes") == 0, self.silent).otherwise(spoken) + label

    def posterior(self) -> Column:
        return 1 / (1 + F.exp(-self.log_odds()))


_ALL, _SILENT = -1, -2


def fit_label_model(ballots: DataFrame, voters: int) -> LabelModel:
    """Estimate from ``ballots`` (votes, toxic or null) how right and how alike the voters are.

    Expectation maximisation over the counts of equal ballots: labels give the
    first estimate, then all documents count by their probabilities. Voters that
    speak up on the same toxic texts share one weight. Each round brings one
    row per pair of voters to the driver. Without labels, default rates stand.
    """
    counts = saved(ballots.groupBy("votes", "toxic").agg(F.count(F.lit(1)).alias("n")))

    def estimate(rows: DataFrame, share: Column) -> LabelModel:
        speakers = F.when(F.size("votes") == 0, F.array(F.lit(_ALL), F.lit(_SILENT))).otherwise(
            F.array_append("votes", F.lit(_ALL)))
        pairs = (rows.select("n", share.alias("p"), speakers.alias("votes"))
                 .select("n", "p", "votes", F.explode("votes").alias("a"))
                 .select("n", "p", "a", F.explode("votes").alias("b")).groupBy("a", "b")
                 .agg(F.sum(F.col("n") * F.col("p")).alias("t"), F.sum(F.col("n") * (1 - F.col("p"))).alias("c")))
        toxic, clean = np.zeros((voters + 2, voters + 2)), np.zeros((voters + 2, voters + 2))
        for r in pairs.collect():
            toxic[r.a, r.b], clean[r.a, r.b] = r.t, r.c
        rate = np.diag(toxic)[:voters] / max(toxic[_ALL, _ALL], 1e-9)
        spread = np.sqrt(rate * (1 - rate)) + 1e-9
        alike = (toxic[:voters, :voters] / max(toxic[_ALL, _ALL], 1e-9) - np.outer(rate, rate)) / np.outer(
            spread, spread)
        np.fill_diagonal(alike, 1)
        right = (np.diag(toxic)[:voters] + 1) / (toxic[_ALL, _ALL] + 4)
        wrong = (np.diag(clean)[:voters] + 0.05) / (clean[_ALL, _ALL] + 5)
        return LabelModel(
            float(np.log((toxic[_ALL, _ALL] + 1) / (clean[_ALL, _ALL] + 9))),
            float(np.log((toxic[_SILENT, _SILENT] + 0.1) / (clean[_SILENT, _SILENT] + 9))),
            np.log(right / wrong) / np.clip(alike, 0, 1).sum(axis=1))

    labelled = counts.where("toxic is not null")
    model = estimate(labelled, F.col("toxic").cast("double"))
    for _ in range(0 if labelled.isEmpty() else LABEL_ROUNDS):
        model = estimate(counts, model.posterior())
    return model


def fit_linear(inputs: np.ndarray, targets: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on probabilities, the last one being the constant."""
    x = np.hstack([inputs, np.ones((len(inputs), 1))])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - targets) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, limit: int = FIT_DOCUMENTS) -> DataFrame:
    """(doc_id, held_out, score) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) teach from up to ``limit`` documents that are not
    held out. Null and empty texts get the score of a text without any vote.
    Without labels the written voters alone decide. Other columns are ignored,
    and rows without a doc_id are scored but never learned from.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                           & ~toxicity_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    chosen = F.broadcast(saved(chosen))
    written = written_voters()
    sample = saved(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"))
    learned = learned_voters(sample, len(written.levels))
    voters = Voters(written.words + learned.words, written.levels + learned.levels, written.aimed)
    n = len(voters.levels)

    ballots = saved(docs.select("doc_id", vote_column(docs, voters).alias("votes"))).join(chosen, "doc_id", "left")
    model = fit_label_model(ballots, n)
    rows = (ballots.where("toxic is not null").select("votes", model.posterior().alias("p"))
            .toPandas().sort_values("p", kind="stable", ignore_index=True))
    score = model.posterior()
    if len(rows):
        inputs = np.zeros((len(rows), n))
        for i, votes in enumerate(rows.votes):
            inputs[i, votes] = 1
        *linear, constant = fit_linear(inputs, rows.p.to_numpy()).tolist()
        weights = F.array(*[F.lit(w) for w in linear])
        score = 1 / (1 + F.exp(-F.aggregate("votes", F.lit(constant), lambda a, v: a + weights[v])))
    return ballots.select("doc_id", toxicity_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
