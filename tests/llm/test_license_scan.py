import re

from pitwall.llm.license_scan import PHRASES, scan_licenses
from tests.llm.corpora import ODD, documents

TEXTS = [
    "Licensed under CC BY-NC 4.0. cc; by the way, CC/BY", "GNU General\nPublic LICENSE and all rights reserved", "general license public",
    "Permission is hereby granted, free of charge, to any person getting a copy of this software", "xcc by ccby éall rights reserved",
    "Released under the MIT License.", "all rights reserved all rights reserved", "by", "cc",
]


def test_phrases_equal_a_search_word_by_word(spark):
    texts = TEXTS + ODD
    for row in scan_licenses(documents(spark, texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        expected = [(t.label, i) for t in PHRASES for i in range(len(words)) if words[i : i + len(t.text.split())] == t.text.split()]
        assert row.licenses.n_words == len(words)
        assert sorted(map(tuple, row.licenses.phrases)) == sorted(expected)


def test_notices_need_their_key_phrase(spark):
    rows = scan_licenses(documents(spark, TEXTS)).orderBy("doc_id").collect()
    assert [[n.label for n in r.licenses.notices] for r in rows] == [["cc-by-nc"], [], [], ["mit"], [], ["mit"], [], [], []]


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
