"""Encode texts into SentencePiece ids and decode them, with an Aho-Corasick automaton."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctwatch.llm.common import RecentWords

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# A character that no piece covers costs this much more than the worst piece.
UNKNOWN_COST = 10.0
CACHED_RUNS = 200_000
CACHED_CHARS = 64
_RUNS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceCodec:
    """Best-scoring segmentation into the pieces of one SentencePiece model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = model.unk_id()
        self.special = {i for i in range(len(self.pieces)) if model.is_control(i)}
        self.automaton = ahocorasick.Automaton()
        self.single: set[str] = set()
        worst, crossing = 0.0, False
        for i, piece in enumerate(self.pieces):
            if i in self.special or i in self.byte_of or i == self.unknown or model.is_unused(i):
                continue
            score = model.get_score(i)
            self.automaton.add_word(piece, (len(piece), i, score))
            worst = min(worst, score)
            crossing |= SPACE in piece.lstrip(SPACE)
            if len(piece) == 1:
                self.single.add(piece)
        self.automaton.make_automaton()
        self.unknown_score = worst - UNKNOWN_COST
        # If no piece goes on past a space, each word is segmented on its own.
        self.by_word = not crossing
        self.recent = RecentWords(CACHED_RUNS)
        self.texts = [bytes((self.byte_of[i],)) if i in self.byte_of else b"" if i in self.special
                      else piece.replace(SPACE, " ").encode() for i, piece in enumerate(self.pieces)]

    def _segment(self, run: str) -> tuple[int, ...]:
        """One Viterbi pass: each match relaxes the best score at its end, longest match first."""
        n = len(run)
        best: list[float] = [0.0] + [float("-inf")] * n
        step: list[tuple[int, int]] = [(0, 0)] * (n + 1)
        at = 0
        for end, (size, piece, score) in chain(self.automaton.iter(run), [(n, (0, -1, 0.0))]):
            while at < end:
                # All matches that end before ``end`` are in; cover what no piece does.
                if run[at] not in self.single and best[at] + self.unknown_score > best[at + 1]:
                    best[at + 1], step[at + 1] = best[at] + self.unknown_score, (1, -1)
                at += 1
            if size and best[end + 1 - size] + score > best[end + 1]:
                best[end + 1], step[end + 1] = best[end + 1 - size] + score, (size, piece)
        ids: list[int] = []
        while n:
            size, piece = step[n]
            if piece >= 0:
                ids.append(piece)
            elif self.bytes:
                ids.extend(self.bytes[b] for b in reversed(run[n - 1].encode("utf-8", "replace")))
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
            n -= size
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """Ids of a text, which gets a leading space and else stays as it is."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return list(self._segment(marked))
        ids: list[int] = []
        for run in _RUNS.findall(marked):
            found = self.recent.recall(run)
            if found is None:
                found = self._segment(run)
                if len(run) <= CACHED_CHARS:
                    self.recent.learn(run, found)
            ids.extend(found)
        return ids

    def decode(self, ids) -> str:
        """The text of ids; bytes that form no character become replacement characters."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _model_path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``docs`` (doc_id, text).

    ``ids`` maximise the summed piece scores of the model file; ``decoded`` is
    the text read back from them. It equals the input unless that holds the mark
    U+2581, which comes back as a space. Null and empty texts have no ids and an
    empty decoded text. ``model`` is a file that every machine has; by default
    one from the folder that TOKENIZER_DIR names.
    """
    path = _model_path(model)

    @F.pandas_udf("ids array<int>, decoded string")
    def code(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(path)
        ids = [codec.encode(t or "") for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return docs.select("doc_id", code("text").alias("coded")).select("doc_id", "coded.*")
