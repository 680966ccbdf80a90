import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from pitwall.llm import byte_pairs
from pitwall.llm.byte_pairs import BytePairs, Tokenizer, decode_documents, encode_documents
from tests.llm.corpora import ODD, documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
TEXTS = [t or "" for t in ODD] + [prose("de", 50, i) for i in range(20)] + [
    "it's we'll I'd 'tis  two  spaces \n\n end ", "x<|endoftext|>y <|endoftext|>", "²³ Ⅷ á 12,000.50", "\x85a\xa0\xa0b\x1c", "the" * 400, "=-" * 700,
    "internationalization" * 50, "Ã" * 300,
]


@pytest.fixture(scope="module")
def pairs():
    with open(PATH, encoding="utf-8") as file:
        return BytePairs(file.read())


@pytest.fixture(scope="module")
def library():
    return Library.from_file(PATH)


def tokens(pairs, text):
    return np.frombuffer(pairs.encode([text])[0], np.int32).tolist()


def test_tokens_equal_the_library(pairs, library):
    rng = random.Random(4)
    made = ["".join(rng.choices("abcdefgh eeeetttaaa\n.,'019é日", k=rng.randint(0, 200))) for _ in range(500)]
    for text in TEXTS + made:
        assert tokens(pairs, text) == library.encode(text, add_special_tokens=False).ids, ascii(text[:60])


def test_lookahead_and_segments_change_nothing(pairs, monkeypatch):
    expected = [tokens(pairs, text) for text in TEXTS]
    monkeypatch.setattr(byte_pairs, "SEGMENT_CHARS", 7)
    monkeypatch.setattr(byte_pairs, "KEPT_WORDS", 3)
    pairs.clear()
    assert [tokens(pairs, text) for text in TEXTS if len(text) < 10_000] == [e for e, text in zip(expected, TEXTS) if len(text) < 10_000]


def test_any_tokens_decode_as_in_the_library(pairs, library):
    rng = random.Random(5)
    for _ in range(300):
        ids = [rng.randrange(50_257) for _ in range(rng.randint(0, 40))]
        assert pairs.decode(np.array(ids, np.int32)) == library.decode(ids, skip_special_tokens=False)


def test_documents_round_trip(spark):
    tokenizer = Tokenizer(spark, PATH)
    rows = decode_documents(encode_documents(documents(spark, ODD), tokenizer), tokenizer).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [t or "" for t in ODD]
    assert decode_documents(encode_documents(documents(spark, []), tokenizer), tokenizer).count() == 0


def test_texts_are_encoded_once_where_tokens_are_also_decoded(spark):
    tokenizer = Tokenizer(spark, PATH)
    found = decode_documents(encode_documents(documents(spark, ["a b", None]), tokenizer), tokenizer).select("tokens", "decoded")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [encode(") == 1 and "decode(encode(" not in plan
    assert [r.decoded for r in found.collect()] == ["a b", ""]


def test_every_word_is_streamed_and_goes_on_from_a_shared_beginning(pairs, library, monkeypatch):
    read = {}
    plain = BytePairs._streamed
    monkeypatch.setattr(BytePairs, "_streamed", lambda self, data, last: read.update({data: len(last)}) or plain(self, data, last))
    pairs.clear()
    texts = ["interesting interest", "x interests", "", "internal x"]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in pairs.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert read == {b" interest": 0, b" interests": 9, b" x": 1, b"interesting": 0, b"internal": 5, b"x": 0}


def test_random_words_of_few_letters_equal_the_library(pairs, library):
    rng = random.Random(8)
    for letters in ("ab", "the", "-=", "aeinrst"):
        texts = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(300)] + ["".join(rng.choices(letters, k=3000))]
        assert [np.frombuffer(ids, np.int32).tolist() for ids in pairs.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
