"""Tokenise documents and pack them into training sequences with few gaps."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from acctwatch.llm.common import RecentWords, rank_in_groups

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Words kept per Python worker, and the longest one worth keeping.
CACHED_WORDS = 300_000
CACHED_CHARS = 64
_LAST_MARK = re.compile(r"(?<=[^\W_İ])([.,])(?=[ \n]|\Z)")
_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)


class WordTokens:
    """Token ids of texts under a tokenizer that drops white space.

    No token crosses white space, so a text's ids are those of its words in
    turn, and recent words are looked up instead of tokenised again.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.recent = RecentWords(CACHED_WORDS)
        self.model = self.tokenizer.model
        self.letters: dict[str, str] = {}

    def _word_ids(self, word: str) -> list[int]:
        if not (word.isalpha() and word.islower() and is_normalized("NFC", word)):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        # Normalising and splitting would leave such a word as it is.
        if not word.isascii():
            for letter in word:
                if letter not in self.letters:
                    self.letters[letter] = _BYTES.pre_tokenize_str(letter)[0][0]
            word = "".join(map(self.letters.__getitem__, word))
        return [token.id for token in self.model.tokenize(word)]

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        if "<|" not in text:
            # The tokenizer lowers all letters anyway; only the names of its
            # special tokens, which start like this, mind their case.
            text = text.encode("utf-8", "replace").lower().decode()
        # A lone mark after a word is a token of its own with or without a space.
        words = _LAST_MARK.sub(r" \1", text).replace("\n", " ").split(" ")
        known = {w: self.recent.recall(w) for w in set(words)}
        for word in [w for w, ids in known.items() if ids is None]:
            known[word] = np.array(self._word_ids(word), "<u4").tobytes()
            if len(word) <= CACHED_CHARS:
                self.recent.learn(word, known[word])
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str | None = None,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every row of ``docs`` (doc_id, text).

    A document is its token ids followed by the end id. Documents longer than
    ``capacity`` are cut into full pieces and a rest; others stay whole. ``ids``
    are little-endian unsigned 32-bit numbers. A null or empty text is the end
    id alone. ``tokenizer`` is a tokenizer file that every machine has; by
    default one from the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    end = np.array([END_ID], "<u4").tobytes()

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids: binary>>")
    def cut(texts: pd.Series) -> pd.Series:
        documents = []
        for text in texts:
            ids = _word_tokens(path).ids(text or "") + end
            parts = [ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)]
            documents.append([{"piece": i, "start": i * capacity, "length": len(part) // 4, "ids": part}
                              for i, part in enumerate(parts)])
        return pd.Series(documents, dtype=object)

    return docs.select("doc_id", F.inline(cut("text")))


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    """Lengths for the next sequence, taken from the counts ``left`` per length.

    Starts with the longest document and adds the longest that fits until none
    does. Then the smallest member gives way to the two unpacked documents that
    leave the smaller gap, if there are such two.
    """
    left = left.copy()
    members, gap = [], capacity
    while (fits := np.flatnonzero(left[:gap + 1])).size:
        members.append(int(fits[-1]))
        left[members[-1]] -= 1
        gap -= members[-1]
    room = gap + members[-1]
    if gap and len(members) > 1 and (lengths := np.flatnonzero(left[:room])).size:
        longest = np.maximum.accumulate(np.where(left[:room] > 0, np.arange(room), 0))
        partners = longest[room - lengths]
        # A length that is left only once has no second document of its own.
        lone = (partners == lengths) & (left[lengths] < 2)
        partners[lone] = longest[partners[lone] - 1]
        best = int(np.argmax(np.where(partners > 0, lengths + partners, 0)))
        if partners[best] and lengths[best] + partners[best] > members[-1]:
            members[-1:] = [int(lengths[best]), int(partners[best])]
    return members


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Which documents of each length go to which sequence, planned on counts alone.

    A filling is repeated for as many sequences as the counts allow, so the plan
    has some thousands of rows however many documents there are. Each row gives
    the ranks ``first`` to ``last`` (exclusive) of one length ``each`` places per
    sequence, from sequence ``sequence`` on, at token ``at``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    while left.any():
        lengths, each = np.unique(_fill(left, capacity), return_counts=True)
        repeats = int((left[lengths] // each).min())
        at = 0
        for length, n in zip(lengths, each):
            rows.append((length, used[length], used[length] + n * repeats, n, sequence, at))
            used[length] += n * repeats
            left[length] -= n * repeats
            at += length * n
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "first", "last", "each", "sequence", "at"],
                        dtype="int64")


def best_two_fit(pieces: DataFrame, order: list[str],
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``capacity``) plus ``sequence_id`` and ``offset``.

    Only the count per length reaches the driver. Documents of one length are
    numbered by ``order`` and take the planned places in turn. Pass saved pieces,
    as they are read three times.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, capacity),
        "length long, _first long, _last long, _each long, _sequence long, _at long")
    return (rank_in_groups(pieces, "length", order)
            .join(F.broadcast(places), "length").where("_rank >= _first and _rank < _last")
            .withColumn("sequence_id", F.expr("_sequence + (_rank - _first) div _each"))
            .withColumn("offset", F.expr("_at + (_rank - _first) % _each * length"))
            .drop("_rank", "_first", "_last", "_each", "_sequence", "_at"))
