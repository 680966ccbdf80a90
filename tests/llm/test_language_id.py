import numpy as np
import pyarrow as pa

from pitwall.llm.language_id import CrossParser, identify_languages, sample_texts, suffix_automaton
from tests.llm.corpora import ODD, SYLLABLES, documents, prose


def test_automaton_accepts_exactly_the_substrings():
    text = b"abcbcabb"
    moves = suffix_automaton(text)

    def accepts(word):
        state = 0
        for byte in word:
            if byte not in moves[state]:
                return False
            state = moves[state][byte]
        return True

    words = {bytes(w) for n in range(5) for w in np.ndindex(*[3] * n)}
    for word in (bytes(97 + b for b in w) for w in words):
        assert accepts(word) == (word in text)


def test_phrase_counts_equal_greedy_parsing():
    samples = {"a": "bananaband", "b": "cabana"}
    parser = CrossParser(samples)
    for text in ("banana", "bandana", "cabcabdab", ""):
        for column, sample in enumerate(samples.values()):
            phrases, phrase = int(text > ""), ""
            for c in text:
                phrases += phrase + c not in sample
                phrase = phrase + c if phrase + c in sample else c if c in sample else ""
            assert parser.phrases(pa.array([text], pa.large_string()))[0, column] == phrases


def test_languages_of_unseen_texts(spark):
    labelled = spark.createDataFrame([(prose(lang, 80, i), lang) for lang in SYLLABLES for i in range(20)] + [(None, "en"), ("text", None)], "text string, lang string")
    texts = [prose(lang, 30, 100 + i) for lang in SYLLABLES for i in range(10)]
    rows = identify_languages(documents(spark, texts + ODD), labelled).orderBy("doc_id").collect()
    assert [r.language.lang for r in rows[:30]] == [lang for lang in SYLLABLES for _ in range(10)]
    assert all(0.5 <= r.language.score <= 1 for r in rows[:30])
    assert [r.language.lang == "und" for r in rows[30:]] == [True] * 4 + [False] * 4


def test_shared_openings_do_not_stand_for_a_language(spark):
    opening = {"de": prose("en", 80, 1), "es": "0123456789 " * 40, "en": ""}
    labelled = spark.createDataFrame([(opening[lang] + prose(lang, 600, i), lang) for lang in SYLLABLES for i in range(40)], "text string, lang string")
    texts = [prose(lang, 30, 100 + i) for lang in SYLLABLES for i in range(10)]
    rows = identify_languages(documents(spark, texts), labelled).orderBy("doc_id").collect()
    assert [r.language.lang for r in rows] == [lang for lang in SYLLABLES for _ in range(10)]


def test_sampled_pieces_differ_and_have_letters(spark):
    rows = [("same words", "en")] * 5 + [("1" * 5000 + "word" + "2" * 5000, "de")]
    assert sample_texts(spark.createDataFrame(rows, "text string, lang string")) == {"en": "same words", "de": "word" + "2" * 296}


def test_nothing_learned_or_nothing_to_do(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert {r.language.lang for r in identify_languages(documents(spark, ["some text"]), none).collect()} == {"und"}
    assert identify_languages(documents(spark, []), spark.createDataFrame([("a b", "en")], "text string, lang string")).count() == 0


def test_a_tiny_sample_does_not_win_other_languages(spark):
    labelled = spark.createDataFrame([("the", "xx"), *[(prose("en", 300, i), "en") for i in range(4)], *[(prose("de", 300, i), "de") for i in range(4)]], "text string, lang string")
    docs = spark.createDataFrame([(i, prose(lang, 40, 50 + i)) for i, lang in enumerate(["en", "de"] * 25)], "doc_id bigint, text string")
    found = {r.doc_id: r.language.lang for r in identify_languages(docs, labelled).collect()}
    assert found == {i: lang for i, lang in enumerate(["en", "de"] * 25)}
