"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from cabtrail.llm.batches import map_slices, slices, texts_of

KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]
# What a span scores by its pattern and checksum alone, and the least score that is reported.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
REPORTED = 0.5
# Words that make a kind more likely when they stand within this many characters before or behind the span.
NEARBY = 40
CONTEXT_GAIN = 0.3
CONTEXT = {
    "email": re.compile(r"(?i)e-?mail|contact|write to"),
    "ip": re.compile(r"(?i)\bip\b|address|server|host"),
    "card": re.compile(r"(?i)card|visa|credit|debit|payment"),
    "phone": re.compile(r"(?i)phone|call|mobile|\btel\b|fax"),
    "iban": re.compile(r"(?i)iban|bank|account|konto|compte|cuenta"),
    "ssn": re.compile(r"(?i)\bssn\b|social security"),
}

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A stretch of digits and what may stand between them holds every address and card number.
NUMBERS = re.compile(r"[0-9][0-9.\x20-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# How long each country's account numbers are; those of other countries may have any length.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others: every second digit from the right is doubled."""
    twice = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    values = [ord(d) - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(twice[v] for v in values[1::2])) % 10 == 0


def mod_97(code: str) -> bool:
    """Whether an account number leaves 1 when its first four characters go last and letters count from 10."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def account_end(text: str, start: int) -> int | None:
    """Where the account number that starts here ends; words and numbers behind it may look like more of it."""
    found = IBAN.match(text, start)
    while found:
        code = found.group().replace(" ", "")
        if len(code) == IBAN_LENGTHS.get(code[:2], len(code)) and mod_97(code):
            return found.end()
        found = IBAN.match(text, start, max(0, text.rfind(" ", start, found.end())))
    return None


def emails(text: str):
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def numbers(text: str):
    for stretch in NUMBERS.finditer(text):
        start, end = stretch.span()
        if end - start < 7:
            continue
        for found in IP.finditer(text, start, end):
            if all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found.group().split("."))):
                yield "ip", *found.span()
        for found in CARD.finditer(text, start, end):
            digits = found.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                yield "card", *found.span()
        for found in SSN.finditer(text, start, end):
            yield "ssn", *found.span()
    end = 0
    for stretch in NUMBERS.finditer(text):
        start = stretch.start() - 2
        if start >= end and text[start].isascii() and text[start].isupper() and not text[start - 1 : start].isalnum():
            if found := account_end(text, start):
                end = found
                yield "iban", start, end


def phones(text: str):
    if "+" in text:
        for found in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, found.group())) <= 15:
                yield "phone", *found.span()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive, in characters) and score of all personal data, by start and kind."""
    spans = []
    for kind, start, end in (*emails(text), *numbers(text), *phones(text)):
        around = text[max(0, start - NEARBY) : start] + "\n" + text[end : end + NEARBY]
        score = SCORES[kind] + CONTEXT_GAIN * bool(CONTEXT[kind].search(around))
        if score >= REPORTED:
            spans.append((kind, start, end, min(score, 1.0)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redacted(text: str) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    parts, done, until = [], 0, -1
    for kind, start, end, _ in find_spans(text):
        if start >= until:
            parts += [text[done:start], f"[{kind.upper()}]"]
        until = done = max(end, until)
    return "".join([*parts, text[done:]]) if parts else text


def _spans(ids, texts):
    named = ("kind", "start", "end", "score")
    return {"doc_id": ids, "spans": [[dict(zip(named, s)) for s in find_spans(t)] for t in texts]}


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score; by start) of every text.

    Emails, IPv4 addresses, card numbers (Luhn) and international phone numbers are
    always reported, as are account numbers (IBAN, mod 97).  Social security
    numbers are reported near words that name them.  Null and empty texts
    have no spans.  Repeated rows give a row each; other columns are not read.
    """
    spans = "array<struct<kind: string, start: int, end: int, score: double>>"
    return map_slices(texts_of(docs, id_col, text_col), _spans, f"doc_id long, spans {spans}")


def _mask(column, batches):
    for part in slices(batches):
        texts = [None if text is None else redacted(text) for text in part.column(column).to_pylist()]
        yield part.set_column(column, part.schema.field(column), pa.array(texts, part.schema.field(column).type))


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind, such as ``[EMAIL]``.

    Null and empty texts and all other columns stay as they are.
    """
    return docs.mapInArrow(partial(_mask, docs.columns.index(text_col)), docs.schema)
