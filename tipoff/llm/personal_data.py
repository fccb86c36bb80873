"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

==========  =======================================================  ==================
kind        proposed by                                              confirmed by
==========  =======================================================  ==================
email       a local part, ``@`` and a dotted domain                  the pattern
ip          four dotted numbers                                      each at most 255
card        12 to 19 digits with single spaces or hyphens            Luhn checksum
phone       ``+`` and 9 to 15 digits                                 the digit count
iban        two letters and digits up to the country's length        mod-97 checksum
national    three, two and four digits joined by hyphens             context words
==========  =======================================================  ==================

Spans count code points, the end excluded.  A kind's spans never overlap, but
those of two kinds may.  Null texts are empty and hold no spans.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.tables import documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# A number that starts in the middle of a run of digits can't match where the whole run doesn't.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
NATIONAL = re.compile(r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])")
#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
#: What follows the country and check digits, by country; other countries may have any length.
ACCOUNT = {country: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
           for length, countries in IBAN_LENGTHS.items() for country in countries.split()}
ANY_ACCOUNT = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")

#: Score of a confirmed span before its context is read, and the score needed to report it.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.95, "national": 0.4}
NEEDED = {"email": 0.0, "ip": 0.0, "card": 0.0, "phone": 0.0, "iban": 0.5, "national": 0.5}
CONTEXT_CHARS = 50
CONTEXT_STEP = 0.3
#: Words near a span that speak for each kind, and words that speak against any.
SUPPORT = {
    "email": ("mail", "contact", "kontakt", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "adresse"),
    "card": ("card", "visa", "mastercard", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "telefon", "telephone", "telefono"),
    "iban": ("iban", "bank", "account", "konto", "compte", "cuenta"),
    "national": ("ssn", "social", "security", "identity", "passport"),
}
DOUBT = ("example", "sample", "dummy", "isbn", "version", "serial")
WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    start: int
    order: int
    end: int
    score: float

    def __str__(self) -> str:
        return f"{KINDS[self.order]}:{self.start}:{self.end}"


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[0::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number with leading country and check digits passes the mod-97 checksum."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str):
    """Find addresses from their ``@``, so that long runs without one are read once."""
    free = 0
    for match in DOMAIN.finditer(text):
        at = match.start()
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            yield start, match.end()
            free = match.end()


def accounts(text: str):
    """Find account numbers; the search goes on after each one, or after the start of what is none."""
    free = 0
    for match in IBAN.finditer(text):
        rest = ACCOUNT.get(match[0][:2], ANY_ACCOUNT).match(text, match.end())
        if match.start() >= free and rest and mod_97((match[0] + rest[0]).replace(" ", "")):
            free = rest.end()
            yield match.start(), free


def proposals(text: str):
    """(kind, start, end) of all confirmed spans."""
    if "@" in text:
        yield from (("email", *span) for span in emails(text))
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                yield "phone", *m.span()
    yield from (("national", *m.span()) for m in NATIONAL.finditer(text))
    yield from (("iban", *span) for span in accounts(text))


def find(text: str | None) -> list[Span]:
    """All spans of personal data in a text, by start, then kind."""
    text = text if isinstance(text, str) else ""
    found = []
    for kind, start, end in proposals(text):
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        words = {w.lower() for w in WORD.findall(near)}
        score = SCORES[kind] + CONTEXT_STEP * (not words.isdisjoint(SUPPORT[kind])) - CONTEXT_STEP * (
            not words.isdisjoint(DOUBT))
        if score >= NEEDED[kind]:
            found.append(Span(start, KINDS.index(kind), end, round(min(1.0, max(0.0, score)), 2)))
    return sorted(found)


def redact(text: str | None) -> str | None:
    """The text with every span, or run of overlapping spans, replaced by its kind in brackets."""
    spans = find(text)
    if not spans:
        return text
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], f"[{KINDS[span.order].upper()}]"]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


FOUND = ("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
         "scores array<double>")


def found_spans(texts: pd.Series) -> pd.DataFrame:
    """Counts of the first four kinds, a digest of their spans, all spans and their scores."""
    rows = []
    for text in texts:
        spans = find(text)
        base = [s for s in spans if s.order < len(BASE_KINDS)]
        rows.append((*(sum(s.order == k for s in base) for k in range(len(BASE_KINDS))),
                     hashlib.sha256(",".join(map(str, base)).encode()).hexdigest(),
                     ",".join(map(str, spans)), [s.score for s in spans]))
    return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "scores"])


def redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; other columns stay, but ``n_chars`` follows."""
    clean = docs.withColumn("text", F.pandas_udf(redacted, "string")("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, digest and spans."""
    spans = F.pandas_udf(found_spans, FOUND)("text")
    return documents(spark, tables_dir).select("doc_id", spans.alias("f")).select("doc_id", "f.*")
