"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, functions as F

from valora.shipping import ship_by_value

#: Kinds in the order in which spans with the same start are listed; the first four are reported at any score.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
CERTAIN = KINDS[:4]

#: Score of a confirmed match, and words nearby that raise it by CONTEXT_BONUS.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "national_id": 0.4}
CONTEXT = {
    "email": ("mail", "contact"), "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "mastercard", "credit", "debit"), "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank"), "national_id": ("ssn", "social security", "national id", "passport"),
}
CONTEXT_BONUS, CONTEXT_CHARS, LEAST_SCORE = 0.2, 40, 0.6
#: National ids with at most so many characters between them are rows of one list, and share their context.
LIST_CHARS = 200

SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"

# A pattern that starts with a run of characters may only start at the run's first one, and runs aren't given back:
# the matches are the same, and a very long run costs one pass instead of one for each of its characters.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account in each country of the IBAN registry, without blanks.
ACCOUNT_CHARS = {country: chars for chars, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")


def passes_luhn(digits: str) -> bool:
    """Luhn checksum of payment card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """ISO 7064 checksum of international bank account numbers."""
    plain = account.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of bank accounts.  IBAN also takes in short words after an account, so earlier word ends are tried too.

    In a country with a fixed length only the end at that length is, which
    keeps chance hits of the checksum rare.
    """
    at = 0
    while proposed := IBAN.search(text, at):
        start, end = proposed.span()
        ends = [end]
        while (end := text.rfind(" ", start, end)) >= 0:
            ends.append(end)
        if chars := ACCOUNT_CHARS.get(text[start:start + 2]):
            ends = [end for end in ends if end - start - text.count(" ", start, end) == chars] + ends[:1]
        found = next((end for end in ends if passes_mod97(text[start:end])), None)
        if found:
            yield start, found
        at = found or start + 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of local part, @ and a domain with a dot, found from each @ so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _has_context(text: str, start: int, end: int, kind: str) -> bool:
    """Whether a context word of the kind stands close before or after a span."""
    near = f"{text[max(0, start - CONTEXT_CHARS):start]}\n{text[end:end + CONTEXT_CHARS]}".lower()
    return any(word in near for word in CONTEXT[kind])


def _listed(ids: list[tuple[int, int]], known: list[bool]) -> set[tuple[int, int]]:
    """The ids with context, and those that a list connects with one of them."""
    last = len(ids) - 1
    for at, beside in [*((k, k - 1) for k in range(1, last + 1)), *((k, k + 1) for k in range(last - 1, -1, -1))]:
        gap = max(ids[at][0], ids[beside][0]) - min(ids[at][1], ids[beside][1])
        known[at] = known[at] or known[beside] and gap <= LIST_CHARS
    return {span for span, sure in zip(ids, known) if sure}


def spans(text: str) -> list[tuple[int, int, str, float]]:
    """Confirmed spans as (start, end, kind, score), by start and then kind; offsets count code points."""
    found = [(start, end, "email") for start, end in _emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    found += [(*m.span(), "card") for m in CARD.finditer(text)
              if 12 <= m.end() - m.start() and 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits)]
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    found += [(start, end, "iban") for start, end in _accounts(text)]
    ids = [m.span() for m in NATIONAL_ID.finditer(text)]
    sure = _listed(ids, [_has_context(text, *span, "national_id") for span in ids])
    found += [(*span, "national_id") for span in ids]
    scored = []
    for start, end, kind in found:
        context = (start, end) in sure if kind == "national_id" else _has_context(text, start, end, kind)
        score = SCORES[kind] + CONTEXT_BONUS * context
        if kind in CERTAIN or score >= LEAST_SCORE - 1e-9:
            scored.append((start, end, kind, round(score, 2)))
    return sorted(scored, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, found: list[tuple[int, int, str, float]]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names the whole."""
    out, end = [], 0
    for start, stop, kind, _ in found:
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def _as_text(value: pa.Scalar) -> str:
    return (value.as_py() or b"").decode("utf-8", "replace")


def find_spans(text: Column) -> Column:
    """Array of the spans (kind, start, end, score) found in a text.

    Emails, IP addresses, payment cards (Luhn) and phone numbers are all
    reported; bank accounts (mod 97) and national ids need a score of at least
    LEAST_SCORE, which a national id only has with context words on either side
    of it or of another id in the same list.
    Defined cases: a null or empty text has no spans; spans of different kinds
    may overlap.
    """
    @F.arrow_udf(SPAN)
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[{"kind": kind, "start": start, "end": end, "score": score}
                             for start, end, kind, score in spans(_as_text(text))] for text in texts],
                           pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                               ("score", pa.float64())])))

    return of_texts(text.cast("binary"))


def redacted(text: Column) -> Column:
    """The text with every found span replaced by its kind, such as ``[EMAIL]``; null stays null."""
    @F.arrow_udf("string")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([redact(plain := _as_text(text), spans(plain)) if text.is_valid else None
                            for text in texts], pa.string())

    return of_texts(text.cast("binary"))


ship_by_value(__name__)
