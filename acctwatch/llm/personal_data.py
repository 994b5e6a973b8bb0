"""Find and mask personal data: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")
# Score of a confirmed match, and what a fitting word nearby adds.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8}
CONTEXT_BONUS = 0.2
# What an account number loses whose country is not in the list below.
UNKNOWN_COUNTRY = 0.4
CONTEXT_CHARS = 40
CONTEXT_WORDS = {
    "email": ("mail", "contact"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
}

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match starts a run of digits, as its rest would have matched from there too.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# May run on into the words that follow; the country's length tells the end.
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?")
_WORD_SIGN = re.compile(r"[A-Za-z0-9]")
# Signs in an account number, without spaces, for each country of the IBAN registry.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}.items() for country in countries.split()}


class Span(NamedTuple):
    """A find by code points, the end exclusive."""

    start: int
    end: int
    kind: str
    score: float


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether the check digits of an account number fit its country and number."""
    compact = iban.replace(" ", "")
    return 15 <= len(compact) <= 34 and int(
        "".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches found from each @ outwards, so words without one cost nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            # What precedes this sign cannot be part of a later match.
            done = at + 1
        at = text.find("@", done)


def _account_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that end where their country says; those of other countries may end after any word."""
    m = _IBAN.search(text)
    while m:
        signs = [i for i in range(*m.span()) if text[i] != " "]
        length = IBAN_LENGTHS.get(m.group()[:2])
        ends = [signs[n - 1] + 1 for n in ([length] if length else range(len(signs), 0, -1)) if n <= len(signs)]
        end = next((e for e in ends if not _WORD_SIGN.match(text, e) and mod_97(text[m.start():e])), None)
        if end:
            yield m.start(), end
        # What only looked like a number may hide the start of a real one.
        m = _IBAN.search(text, end or m.start() + 1)


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m.group())) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            yield "phone", *m.span()
    for start, end in _account_numbers(text):
        yield "iban", start, end


def find_spans(text: str | None) -> list[Span]:
    """Confirmed finds of every kind, sorted by start and then by kind."""
    text = text or ""
    spans = []
    for kind, start, end in _candidates(text):
        near = (text[max(start - CONTEXT_CHARS, 0):start] + " " + text[end:end + CONTEXT_CHARS]).lower()
        named = any(re.search(rf"\b{word}", near) for word in CONTEXT_WORDS[kind])
        # Check digits alone fit one in 97 such words, and any end may be tried where no country tells the length.
        unsure = UNKNOWN_COUNTRY * (kind == "iban" and text[start:start + 2] not in IBAN_LENGTHS)
        spans.append(Span(start, end, kind, min(SCORES[kind] - unsure + CONTEXT_BONUS * named, 1.0)))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def masked(text: str, spans: list[Span], min_score: float = 0.0) -> str:
    """The text with each find replaced by its kind in brackets; overlapping finds become one."""
    parts, done = [], 0
    for span in spans:
        if span.score < min_score:
            continue
        if span.start >= done:
            parts += [text[done:span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def detect_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row of ``docs`` (doc_id, text).

    ``spans`` is an array of (start, end, kind, score), empty for texts that are
    null, empty or clean. Every base find that passes its check is reported, with
    a higher score where words nearby name its kind. Repeated rows come back repeated.
    """
    @F.pandas_udf("array<struct<start: long, end: long, kind: string, score: double>>")
    def spans_of(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in find_spans(t)] for t in texts], dtype=object)

    return docs.select("doc_id", spans_of("text").alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every find in ``text`` replaced by its kind; null texts stay null."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else masked(t, find_spans(t)) for t in texts], dtype=object)

    return docs.withColumn("text", mask("text"))
