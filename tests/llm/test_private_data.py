"""Spans of personal data against the patterns applied as they are written. All numbers are made up."""

from __future__ import annotations

import random
import re

from made_up import odd_documents

from marquee.llm import private_data as P

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(12)
    bits = ["1", "4", "4111111111111111", "5500 0000 0000 0004", "+", "+44", " ", " ", "(", ")", ".", "..", "-", "@", "a", "Z", "%", "é",
            "x@y.z", "10.0.0.1", "256", "255", "٣", "\n", "008.8.8.8"]
    for _ in range(20_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 14)))
        base = [span[:3] for span in P.find_spans(text) if span[0] in P.BASE_KINDS]
        assert sorted(base) == sorted(expected(text)), text


def test_checks_and_context_decide_further_kinds():
    assert [s[0] for s in P.find_spans("Account GB82 WEST 1234 5698 7654 32 please")] == ["iban"]
    assert P.find_spans("Account GB83 WEST 1234 5698 7654 32 please") == []
    assert [s[0] for s in P.find_spans("his social security number is 219-09-9999")] == ["ssn"]
    assert P.find_spans("order 219-09-9999 has shipped") == []


def test_account_numbers_end_where_their_country_says():
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    for text, numbers in ((f"{german} BIC: X", [german]), (f"IBAN {german} BIC COBADEFFXXX", [german]), (f"{british} A note", [british]),
                          (f"REF AB12 {german}", [german]), (f"DE89 3704 0044 0532 0130 00 {british} B", ["DE89 3704 0044 0532 0130 00", british]),
                          (f"{german}12 A", [])):
        assert [text[s:e] for kind, s, e, _ in P.find_spans(text) if kind == "iban"] == numbers, text


def test_long_texts_take_linear_time():
    for bit in ("1", "a@", "1.", "+1 ", "a.", "AA11", "AA11 ", "1 ", "-"):
        P.find_spans(bit * 200_000)


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    found = P.find_private_data(docs)
    assert found.count() == docs.count() and all(r.spans == [] for r in found.collect())
    assert P.find_private_data(docs.limit(0)).count() == 0
