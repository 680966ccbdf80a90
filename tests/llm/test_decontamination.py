import re

from pitwall.llm import decontamination
from tests.llm.corpora import ODD, documents, prose


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items, size):
    """Hit words and items by comparing every window at every place."""
    words, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        for k in range(max(1, len(item) - size + 1) if item else 0):
            window = item[k : k + size]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {name} - {None}
    return len(words), len(hit), sorted(found)


def corpus():
    items = [("7", prose("en", 25, 1)), ("10", prose("de", 12, 2)), ("8", "two words"), ("9", ""), (None, prose("es", 15, 3)), ("11", prose("en", 25, 1)), ("12", None)]
    cut = " ".join(prose("en", 25, 1).split()[5:18])
    texts = [
        prose("en", 60, 9) + " " + items[0][1].upper() + " " + prose("en", 5, 8), cut, " ".join(cut.split()[:9]), "Two, words? two words two",
        items[4][1], prose("de", 12, 2) * 2, prose("en", 400, 10), "two", *ODD,
    ]
    return items, texts


def check(spark, size=10):
    items, texts = corpus()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for row in decontamination.find_benchmark_passages(documents(spark, texts), benchmark, size).collect():
        assert (row.leaks.n_words, row.leaks.n_hit, row.leaks["items"]) == search(texts[row.doc_id], items, size), row.doc_id


def test_hits_equal_a_search_of_every_window(spark):
    check(spark)
    check(spark, size=3)


def test_a_benchmark_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 50)
    check(spark)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [r.leaks.n_hit for r in decontamination.find_benchmark_passages(documents(spark, ["some words", None]), none).collect()] == [0, 0]
    some = spark.createDataFrame([(1, "some words")], "item_id bigint, text string")
    assert decontamination.find_benchmark_passages(documents(spark, []), some).count() == 0
