"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import id_and_text

# Local parts end at an "@", so the search starts there and looks back.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Characters of an account number by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
IBAN_RESTS = {length: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}\b") for length in IBAN_LENGTHS.values()}
# Other countries prescribe no length, so there all that follows counts.
ANY_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}\b")

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")

# Score of a confirmed match before its surroundings count.
CONFIDENCE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.3}
CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "host", "login"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "bank", "account", "transfer"),
    "national_id": ("ssn", "social security", "national id", "tax id"),
}
CONTEXT_WIDTH, CONTEXT_GAIN = 40, 0.4

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """The check digits of international bank account numbers."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _only_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for found in DOMAIN.finditer(text):
        # An earlier "@" can't be part of a local part, nor can what was matched already.
        first = max(end, text.rfind("@", end, found.start()) + 1)
        local = text[first:found.start()]
        start = first + len(local.rstrip(LOCAL))
        if start < found.start():
            end = found.end()
            yield start, end


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for found in DOTTED.finditer(text):
        parts, at = found[0].split("."), found.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            numbers = [p.lstrip("0") or "0" for p in four]
            if all(len(n) <= 3 and int(n) <= 255 for n in numbers):
                yield at, end
            at = end + 1


def cards(text: str) -> Iterator[tuple[int, int]]:
    for found in CARD.finditer(text):
        digits = _only_digits(found[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield found.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for found in PHONE.finditer(text):
        if 10 <= len(_only_digits(found[0])) <= 15:
            yield found.span()


def ibans(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for first in IBAN_START.finditer(text):
        if first.start() < end:
            continue
        rest = IBAN_RESTS.get(IBAN_LENGTHS.get(first[0][:2]), ANY_REST).match(text, first.end())
        if rest and passes_mod97((first[0] + rest[0]).replace(" ", "")):
            end = rest.end()
            yield first.start(), end


def national_ids(text: str) -> Iterator[tuple[int, int]]:
    return (found.span() for found in NATIONAL_ID.finditer(text))


FINDERS = {"email": emails, "ip": addresses, "card": cards, "phone": phones, "iban": ibans,
           "national_id": national_ids}


def private_spans(text: str | None, least: float = 0.5) -> list[dict]:
    """Every confirmed span of a text with a score of ``least`` or more, in order of start.

    A word that goes with the kind within 40 characters raises the score; a national id
    has no checksum and counts only with such a word.
    """
    spans = []
    for kind, finder in FINDERS.items():
        for start, end in finder(text or ""):
            near = (text[max(0, start - CONTEXT_WIDTH):start] + " "
                    + text[end:end + CONTEXT_WIDTH]).lower()
            score = min(1.0, CONFIDENCE[kind] + CONTEXT_GAIN * any(w in near for w in CONTEXT[kind]))
            if score >= least:
                spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, score) for every row.

    A null or empty text has no spans; repeated rows each get theirs; other columns are
    dropped. Texts are searched whole, and every search is linear in the text's length.
    """
    @F.pandas_udf(SPANS)
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(private_spans)

    return id_and_text(docs, id_col, text_col).select("doc_id", search("text").alias("spans"))
