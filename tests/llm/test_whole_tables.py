"""Jobs over the tables of a folder with odd rows, every column compared with a plain Python version."""

import hashlib
import os
import re

import pytest
from tokenizers import Tokenizer

from pitwall.llm.byte_pairs import VOCABULARY, run_token_round_trip
from pitwall.llm.decontamination import run_benchmark_passages
from pitwall.llm.near_duplicates import run_near_duplicates
from pitwall.llm.personal_data import run_personal_data
from tests.llm.test_decontamination import split
from tests.llm.test_near_duplicates import components
from tests.llm.test_personal_data import PATTERNS, confirmed


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_folder):
    """The text of each document, by ascending id."""
    rows = spark.read.parquet(f"{odd_folder}/documents.parquet").select("doc_id", "text").collect()
    return dict(sorted((r.doc_id, r.text) for r in rows))


def results(found, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in found.collect()}


def test_token_round_trip(spark, odd_folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    library.no_truncation()
    library.no_padding()
    expected = {}
    for doc, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc] = len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))
    assert results(run_token_round_trip(spark, odd_folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_personal_data(spark, odd_folder, texts):
    expected = {}
    for doc, text in texts.items():
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if confirmed(k, m[0])] for k, p in PATTERNS.items()}
        expected[doc] = *map(len, spans.values()), digest(",".join(s for found in spans.values() for s in found))
    assert results(run_personal_data(spark, odd_folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected


def test_benchmark_passages(spark, odd_folder, texts):
    windows = {}
    for item in spark.read.parquet(f"{odd_folder}/benchmark.parquet").collect():
        words = split(item.text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item.item_id)
    expected = {}
    for doc, text in texts.items():
        words, hit, items = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        expected[doc] = len(words), len(hit), len(items), digest(",".join(sorted(map(str, items)))), bool(hit)
    assert results(run_benchmark_passages(spark, odd_folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_near_duplicates(spark, odd_folder, texts):
    ids = list(texts)
    expected = {doc: (n, ids[first], doc == ids[first]) for doc, (n, first) in zip(ids, components(list(texts.values())))}
    assert results(run_near_duplicates(spark, odd_folder), "n_shingles", "component_id", "kept") == expected
