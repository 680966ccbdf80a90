import re

import pytest
from pyspark.sql import functions as F

from pitwall.llm.personal_data import KINDS, find_personal_data, passes_luhn, passes_mod_97, redact_personal_data
from tests.llm.corpora import ODD, documents

# Made-up addresses and numbers; the card numbers are public test numbers.
TEXTS = [
    "a@b.c@d.e x@y.com_z@w.org", "1.2.3.4.5.6.7.8 0300.1.2.3 00255.1.1.1 256.1.1.1", "pay 4111 1111 1111 1111, not 4111-1111-1111-1112",
    "call +1 (415) 555-0132 or +1+2", "\U0001f600é write me@x.io 10.0.0.1\U0001f600", "a" * 20_000 + "@b.cc", "1 " * 9_000, "+1" + " (" * 9_000, "x@y.",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def confirmed(kind, found):
    digits = re.sub(r"\D", "", found)
    return {
        "email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_spans_equal_a_plain_search(spark):
    texts = TEXTS + ODD
    for row in find_personal_data(documents(spark, texts)).collect():
        expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, texts[row.doc_id] or "") if confirmed(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.personal_data if s.kind in PATTERNS] == expected


def test_texts_with_many_spans(spark):
    # Made-up addresses, and the published example of a German account number.
    n, number = 40_000, "DE89370400440532013000 "
    mails, numbers = find_personal_data(documents(spark, ["me@x.io " * n, number * 1_000])).orderBy("doc_id").collect()
    assert [(s.start, s.end) for s in mails.personal_data] == [(8 * i, 8 * i + 7) for i in range(n)]
    assert [s.start for s in numbers.personal_data if s.kind == "iban"] == [len(number) * i for i in range(1_000)]
    assert redact_personal_data(documents(spark, [number * 1_000])).first().text == "[IBAN] " * 1_000


def test_words_before_a_span_raise_its_score(spark):
    found = find_personal_data(documents(spark, ["call +14155550132", "see +14155550132"])).orderBy("doc_id").collect()
    assert found[0].personal_data[0].score > found[1].personal_data[0].score


def test_redaction_replaces_spans_only(spark):
    rows = redact_personal_data(documents(spark, [*TEXTS[:5], *ODD])).orderBy("doc_id").collect()
    assert [r.text for r in rows[2:5]] == ["pay [CARD], not 4111-1111-1111-1112", "call [PHONE] or +1+2", "\U0001f600é write [EMAIL] [IP]\U0001f600"]
    assert [r.text for r in rows[5:]] == ODD


def test_account_numbers_end_where_their_country_says(spark):
    # Made-up texts; the account numbers are the published examples of their countries.
    de, gb, no = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    texts = {
        f"{de} BIC COBADEFFXXX": "[IBAN] BIC COBADEFFXXX", f"to {de.replace(' ', '')} Thanks": "to [IBAN] Thanks", f"{de} OK": "[IBAN] OK",
        f"{de} {gb} {no} 12": "[IBAN] [IBAN] [IBAN] 12", f"é😀 BE12 3456 {de}, {no}": "é😀 BE12 3456 [IBAN], [IBAN]",
        f"XY12 3456 {gb} A": "XY12 3456 [IBAN] A", f"{de[:-1]}1 {de}9 x{de}": f"{de[:-1]}1 {de}9 x{de}",
        # The end of this number would be one of its own.
        f"MT59 MALT 0110 0123 {no} {de}": "[IBAN] [IBAN]",
    }
    docs = documents(spark, list(texts))
    iban = tuple(kind for kind in KINDS if kind.name == "iban")
    redacted = [r.text for r in redact_personal_data(docs, iban).orderBy("doc_id").collect()]
    assert redacted == list(texts.values())
    for row, clean in zip(find_personal_data(docs, iban).orderBy("doc_id").collect(), redacted):
        text = row.text
        for span in reversed(row.personal_data):
            text = text[: span.start] + "[IBAN]" + text[span.end :]
        assert text == clean


@pytest.mark.parametrize("check, good, bad", [(passes_luhn, "4242 4242 4242 4242", "4242 4242 4242 4241"), (passes_mod_97, "GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 33")])
def test_checksums(spark, check, good, bad):
    row = spark.range(1).select(check(F.lit(good)).alias("good"), check(F.lit(bad)).alias("bad")).first()
    assert row.good and not row.bad
