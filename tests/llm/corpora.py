"""Small made-up corpora, with odd rows, that the tests of the corpus operators share."""

import random
import re

SYLLABLES = {
    "en": "the and ing er on th re at ly tion sh ou".split(),
    "de": "der und sch ein ung keit ch ver ge ber ü ß".split(),
    "es": "ción que ar los mente do as ñ ra ez ado ie".split(),
}


def words(lang: str, n: int, seed: int) -> list[str]:
    """``n`` invented words of a language, the same for the same seed."""
    rng = random.Random(f"{lang}{seed}")
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)]


def prose(lang: str, n: int, seed: int) -> str:
    return re.sub(r"((?:\S+ ){8}\S+) ", r"\1. ", " ".join(words(lang, n, seed))) + "."


#: Null, empty and blank texts, signs only, one word, a very long text without spaces and one of 60,000 words.
ODD = [None, "", " \n\t ", "?!... ---", "Word", "x" * 30_000, " ".join(["again and"] * 30_000), "é́ 日本語 \U0001f600\u0000"]


def documents(spark, texts, **columns):
    """Documents numbered from 0, with extra columns whose names operators use themselves."""
    clashing = {"language": "x", "leaks": 1, "licenses": "y", "tokens": 2, "score": 0.5, "label": 3, "node": 4, "n": 5, "word": "z"} | columns
    rows = [(i, text, *clashing.values()) for i, text in enumerate(texts)]
    kinds = {int: "bigint", str: "string", float: "double"}
    return spark.createDataFrame(rows, "doc_id bigint, text string, " + ", ".join(f"{k} {kinds[type(v)]}" for k, v in clashing.items()))
