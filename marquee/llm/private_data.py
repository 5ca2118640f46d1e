"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Four base kinds (email, ip, card, phone) are reported wherever their pattern and check hold.
Further kinds are reported only when their score reaches a threshold: an account number passing
its mod-97 check scores high by itself, while numbers without a checksum need a telling word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
NEARBY = 48
THRESHOLD = 0.6
NOT_DIGITS = re.compile("[^0-9]")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(code: str) -> bool:
    """The check of international account numbers: country and check digits moved last, letters as numbers."""
    compact = code.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


#: Characters of an account number by country.
ACCOUNT_LENGTHS = {code[:2]: int(code[2:]) for code in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 "
    "FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 "
    "LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 "
    "SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30").split()}


def _digits(match: str) -> str:
    return NOT_DIGITS.sub("", match)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its check and the words that make it likelier or not."""

    name: str
    pattern: re.Pattern[str]
    check: Callable[[str], bool]
    score: float
    context: re.Pattern[str]

    def found(self, text: str) -> Iterator[tuple[int, int]]:
        return (match.span() for match in self.pattern.finditer(text) if self.check(match.group()))


class AccountKind(Kind):
    """Account numbers, whose pattern also takes in capitals and digits that follow a space.

    The number ends at the length of its country or, failing that, where the pattern ends.
    """

    def found(self, text: str) -> Iterator[tuple[int, int]]:
        last = 0
        for match in self.pattern.finditer(text):
            start, run = match.start(), match[1]
            if start < last:
                continue
            places = [i for i, c in enumerate(run, 1) if c != " "]
            length = ACCOUNT_LENGTHS.get(run[:2], len(places))
            ends = [places[length - 1]] if length <= len(places) else []
            for end in (*ends, len(run)):
                if run[end:end + 1] in ("", " ") and self.check(run[:end]):
                    last = start + end
                    yield start, last
                    break


def _words(*stems: str) -> re.Pattern[str]:
    return re.compile(r"\b(?:" + "|".join(stems) + ")", re.IGNORECASE)


#: Words that mark a number as something other than personal data.
HARMLESS = _words("isbn", "issn", "version", "order", "invoice", "serial", "part no", "sku", "build")
#: An address is found from its @: a domain behind it, then the run of address characters before it.
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_CONTEXT = _words("mail", "contact", "write", "address")
#: Patterns are written so that no text makes them slow: runs of digits are entered at their start only.
KINDS = (
    Kind("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}"),
         lambda m: all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.split(".")), 0.7, _words("ip", "host", "server", "login")),
    Kind("card", re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
         lambda m: 14 <= len(d := _digits(m)) <= 19 and luhn(d), 0.8, _words("card", "visa", "credit", "pay", "carte", "karte", "tarjeta")),
    Kind("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
         lambda m: 10 <= len(_digits(m)) <= 15, 0.7, _words("phone", "tel", "call", "mobile", "fax", "whatsapp")),
    AccountKind("iban", re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])))"),
         mod97, 0.9, _words("iban", "account", "bank", "konto", "compte", "cuenta")),
    Kind("ssn", re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
         lambda m: True, 0.4, _words("ssn", "social security", "social-security")),
    Kind("local_phone", re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
         lambda m: True, 0.4, _words("phone", "tel", "call", "mobile", "fax", "whatsapp")),
)
ORDER = {name: i for i, name in enumerate(("email", *(kind.name for kind in KINDS)))}


def _scored(text: str, start: int, end: int, base: float, context: re.Pattern[str]) -> float:
    around = text[max(0, start - NEARBY):start] + " " + text[end:end + NEARBY // 2]
    return round(min(1.0, max(0.0, base + 0.3 * bool(context.search(around)) - 0.3 * bool(HARMLESS.search(around)))), 2)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for match in EMAIL_DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in EMAIL_NAME:
            start -= 1
        if start < match.start():
            yield start, match.end()
            last = match.end()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by start, then kind; positions count code points, ends exclusive.

    Matches of one kind don't overlap. Kinds beyond the base give way to any span they touch.
    """
    spans = [("email", s, e, _scored(text, s, e, 0.9, EMAIL_CONTEXT)) for s, e in _emails(text)] if "@" in text else []
    for kind in KINDS:
        for start, end in kind.found(text):
            score = _scored(text, start, end, kind.score, kind.context)
            if kind.name in BASE_KINDS or score >= THRESHOLD and not any(s < end and start < e for _, s, e, _ in spans):
                spans.append((kind.name, start, end, score))
    return sorted(spans, key=lambda span: (span[1], ORDER[span[0]]))


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])


def find_private_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``; null texts count as empty, other columns are ignored."""
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.name for field in SPAN]
        for batch in batches:
            found = [[dict(zip(names, span)) for span in find_spans(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(SPAN))], ["doc_id", "spans"])

    return docs.mapInArrow(find, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int,score:double>>")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
