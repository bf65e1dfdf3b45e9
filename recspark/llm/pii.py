"""Personal data in texts: patterns propose spans, checks confirm them.

Electronic mail and internet addresses, payment cards and phone numbers with a
country code are found by form and a check (Luhn for cards). Kinds whose form
alone says little start from a base score, gain from a passed checksum and
from telling words nearby, and count from MIN_SCORE on: bank accounts (IBAN),
short card numbers (Luhn) and phone numbers without a country code. An IBAN
has the length of its country and passes mod 97; words nearby can't replace that.

Offsets are code points, the end exclusive. Matches of one kind never overlap.
Null and empty texts have no spans. Columns of the input stay; one that has
the result's name is replaced.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.common import per_text

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match can only begin where a run of digits does.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9]{4})")
# Characters of an IBAN by country, those in use without registration included.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# What follows the first four characters, in groups of four that may stand apart.
IBAN_REST = {
    country: re.compile(r"(?: ?[A-Z0-9]{4}){%d}%s(?![A-Za-z0-9])" % (n // 4 - 1, " ?[A-Z0-9]{%d}" % (n % 4) if n % 4 else ""))
    for n, countries in IBAN_LENGTHS.items() for country in countries.split()
}

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "short_card", "local_phone")
# Characters before and after a span in which telling words count.
CONTEXT = 40
TELLING = {
    "iban": re.compile(r"\b(iban|account|konto|compte|cuenta|bank|banque|banco)\b", re.IGNORECASE),
    "short_card": re.compile(r"\b(card|credit|visa|amex|karte|carte|tarjeta)\b", re.IGNORECASE),
    "local_phone": re.compile(r"\b(phone|tel|telephone|mobile|call|fax|telefon|handy|téléphone|teléfono|móvil)\b", re.IGNORECASE),
}
# Scores of the form, of a passed checksum and of a telling word; enough is MIN_SCORE.
FORM = {"iban": 0.3, "short_card": 0.1, "local_phone": 0.3}
CHECKED = 0.5
NEARBY = 0.4
MIN_SCORE = 0.7

SPANS = "spans array<struct<kind: string, start: int, end: int, score: double>>"


def luhn(digits: str) -> bool:
    """Does the last digit check the others, as on payment cards?"""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Do the two check digits of an IBAN fit?"""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of mail addresses, found from each @ outwards, so that long texts take linear time."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        # What precedes this @ can't be part of a later address.
        end = domain.end() if domain else at + 1
        if domain:
            found.append((start, end))
        at = text.find("@", end)
    return found


def ibans(text: str) -> list[tuple[int, int]]:
    """Spans of bank accounts that have their country's length and fitting check digits."""
    found, end = [], 0
    for m in IBAN_START.finditer(text):
        rest = IBAN_REST[m[1]].match(text, m.end()) if m.start() >= end and m[1] in IBAN_REST else None
        if rest and mod_97(text[m.start() : rest.end()].replace(" ", "")):
            end = rest.end()
            found.append((m.start(), end))
    return found


def _near(kind: str, text: str, start: int, end: int) -> float:
    around = text[max(0, start - CONTEXT) : start] + "\n" + text[end : end + CONTEXT]
    return NEARBY if TELLING[kind].search(around) else 0.0


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All spans of a text as (kind, start, end, score), by kind and then place."""
    if not text:
        return []
    found: list = [("email", *span, 1.0) for span in emails(text)]
    added: list = []
    if not any(d in text for d in "0123456789"):
        return found
    for m in ADDRESS.finditer(text):
        # Longer parts are above 255 unless they are padded with zeros.
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end(), 1.0))
    for m in DIGIT_GROUPS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19:
            if luhn(digits):
                found.append(("card", m.start(), m.end(), 1.0))
        elif 13 <= len(digits) <= 15 and luhn(digits):
            added.append(("short_card", m.start(), m.end(), FORM["short_card"] + CHECKED))
        elif 9 <= len(digits) <= 12 and digits[0] == "0":
            added.append(("local_phone", m.start(), m.end(), FORM["local_phone"]))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", m.start(), m.end(), 1.0))
    added += [("iban", *span, FORM["iban"] + CHECKED) for span in ibans(text)]
    base = [(start, end) for _, start, end, _ in found]
    scored = []
    for kind, start, end, score in added:
        # A span that a surer kind covers is the same datum.
        if not any(s < end and start < e for s, e in base):
            score += _near(kind, text, start, end)
            if score >= MIN_SCORE:
                scored.append((kind, start, end, round(min(score, 1.0), 2)))
    return found + sorted(scored, key=lambda x: (ADDED_KINDS.index(x[0]), x[1]))


def personal_data(docs: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """Add a struct with the spans of personal data in each text."""

    def compute(texts: list) -> dict:
        return {"spans": [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t)] for t in texts]}

    return docs.withColumn(into, per_text(SPANS, compute)(F.col(text)))


def mask(text: str | None) -> str | None:
    """The text with each span of personal data replaced by its kind in angle brackets."""
    spans = sorted((start, -end, kind) for kind, start, end, _ in find_spans(text))
    if not spans:
        return text
    out, at = [], 0
    for start, end, kind in spans:
        if -end <= at:
            continue
        # Of two that overlap, the second begins where the first ends.
        out += [text[at : max(at, start)], f"<{kind}>"]
        at = -end
    return "".join([*out, text[at:]])


def masked_text(text: Column) -> Column:
    """The text column with personal data masked."""
    return per_text("text string", lambda texts: {"text": [mask(t) for t in texts]})(text)["text"]


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each document hold personal data, and of which kinds?"""
    fields = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

    def digest(found: list) -> dict:
        out: dict = {name.split()[0]: [] for name in fields.split(", ")}
        for spans in found:
            said = [(s["kind"], f"{s['kind']}:{s['start']}:{s['end']}") for s in spans["spans"]]
            base = [x for kind, x in said if kind in BASE_KINDS]
            for kind in BASE_KINDS:
                out[f"n_{kind}"].append(sum(k == kind for k, _ in said))
            out["base_sha256"].append(hashlib.sha256(",".join(base).encode()).hexdigest())
            out["spans"].append(",".join(x for _, x in said))
        return out

    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = personal_data(docs).withColumn("digest", per_text(fields, digest)("personal"))
    return found.select("doc_id", "digest.*")
