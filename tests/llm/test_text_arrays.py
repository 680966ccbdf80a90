import re

import numpy as np
import pyarrow as pa

from pitwall.llm.text_arrays import ALPHANUMERIC, NOT_BLANK, hash_shingles, hash_words, pieces, split_words
from tests.llm.corpora import ODD

COLUMN = pa.array([*ODD, "a b a b a b", "A-b c_d", "b a"])


def test_words_equal_the_patterns():
    for word_bytes, pattern in ((ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (NOT_BLANK, r"[^\x20\x09-\x0D]+")):
        for piece in pieces(COLUMN, limit=50_000):
            words = split_words(piece, word_bytes)
            found = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
            for i, text in enumerate(piece.to_pylist()):
                lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
                assert found[words.first[i] : words.first[i + 1]] == re.findall(pattern, lower)


def test_hashes_do_not_depend_on_the_place():
    texts = pa.array(["x " * 50 + "one two three four five six", "one two three four five", "one two", "two one"], pa.large_string())
    words = split_words(texts, NOT_BLANK)
    hashes = hash_words(words)
    assert hashes[50] == hashes[words.first[1]] == hashes[words.first[2]]
    shingles, text_of = hash_shingles(hashes, words.first, 5)
    sets = [set(shingles[text_of == i].tolist()) for i in range(4)]
    assert sets[1] < sets[0] and len(sets[2]) == len(sets[3]) == 1 and sets[2] != sets[3]


def test_pieces_keep_every_row_and_bound_their_size():
    sizes = [len(p) for p in pieces(COLUMN, limit=100, rows=3)]
    assert sum(sizes) == len(COLUMN) and max(sizes) <= 3
    assert list(pieces(pa.array([], pa.string()))) == [] and np.sum(sizes) == len(COLUMN)
