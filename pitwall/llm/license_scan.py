"""License scans with a positional index of rare words, in DataFrame functions only.

A template is a short run of words that names a license. The index files each template under its rarest words, rare
meaning found in few documents of the corpus at hand. Each place of such a word in a document says where the template
would start; places that all of a template's rare words agree on are candidates, and a candidate counts if the
template's key phrase stands there word for word.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Everything but digits, letters and characters beyond ASCII parts words (the text is lower-case then).
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a template that have to agree on its place.
RARE_WORDS = 3

#: Columns that exist while documents are scanned: their words, and the places of rare words as (word, at).
_WORDS, _RARE = "_license_words", "_license_rare_words"


class Template(NamedTuple):
    """``text`` marks ``label``. ``key``: the part that must stand word for word; of the rest, ``share`` of the words."""

    label: str
    text: str
    key: str
    share: float = 1.0


#: Short phrases that any statement of these rights contains.
PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)
#: Openings of common licenses and usual short notices.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2", 0.7),
    Template("mit", "released under the mit license", "mit license", 0.4),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge", 0.8),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms", 0.8),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy modify", 0.8),
    Template("lgpl", "gnu lesser general public license", "lesser general public license", 0.8),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
    Template("public-domain", "released into the public domain", "public domain", 0.8),
)


def words_of(text: str) -> Column:
    """The words of a text column in lower case; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS), "")


def document_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many texts each of a few ``words`` occurs."""
    found = docs.select(F.explode(F.array_intersect(words_of("text"), F.lit(words))).alias("word")).groupBy("word").count()
    return {word: 0 for word in words} | {r["word"]: r["count"] for r in found.collect()}


def _rarest(template: Template, frequency: dict[str, int]) -> list[str]:
    """The rarest words of the key phrase, under which the template is filed."""
    return sorted(set(template.key.split()), key=lambda w: (frequency[w], w))[:RARE_WORDS]


def _starts(word: str, offset: int) -> Column:
    """Where a template that has ``word`` at ``offset`` would start."""
    return F.transform(F.filter(_RARE, lambda r: r["word"] == word), lambda r: r["at"] - offset)


def _places(template: Template, frequency: dict[str, int]) -> Column:
    """Where ``template`` starts in a document whose words and places of rare words are at hand."""
    words, key = template.text.split(), template.key.split()
    key_at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
    starts = None
    for word in _rarest(template, frequency):
        own = _starts(word, words.index(word, key_at))
        starts = own if starts is None else F.array_intersect(starts, own)
    keyed = F.filter(starts, lambda s: (s + key_at >= 0) & (F.slice(_WORDS, F.greatest(s + key_at, F.lit(0)) + 1, len(key)) == F.lit(key)))
    if template.share == 1:
        return keyed

    def agreeing(start: Column) -> Column:
        return sum((F.coalesce(F.get(_WORDS, start + i) == word, F.lit(False)).cast("int") for i, word in enumerate(words)), F.lit(0))

    return F.filter(keyed, lambda s: agreeing(s) >= template.share * len(words))


def scan_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """``docs`` with a struct column ``licenses``: ``n_words``, ``phrases`` and ``notices``.

    The latter are arrays of (label, at), one for each place where a template starts (in words, from 0), ordered by
    template and place. A null or empty text has no words and no places.
    """
    templates = [*phrases, *notices]
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    frequency = document_frequencies(docs, vocabulary)
    rare = sorted({w for t in templates for w in _rarest(t, frequency)})

    def labelled(found: tuple[Template, ...]) -> Column:
        def places(template: Template) -> Column:
            return F.transform(_places(template, frequency), lambda s: F.struct(F.lit(template.label).alias("label"), s.cast("bigint").alias("at")))

        none = F.array().cast("array<struct<label: string, at: bigint>>")
        return F.when(F.size(_RARE) > 0, F.concat(*map(places, found))).otherwise(none) if found else none

    indexed = docs.withColumn(_WORDS, words_of("text")).withColumn(
        _RARE, F.filter(F.transform(_WORDS, lambda w, i: F.when(w.isin(rare), F.struct(w.alias("word"), i.alias("at")))), lambda r: r.isNotNull())
    )
    found = F.struct(F.size(_WORDS).cast("bigint").alias("n_words"), labelled(phrases).alias("phrases"), labelled(notices).alias("notices"))
    return indexed.withColumn("licenses", found).drop(_WORDS, _RARE)


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in every document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` to ``base_labels`` tell of the short phrases; ``labels`` has the notices' labels as well. ``score`` is
    the share of a document's labels that a notice confirms, 0.5 at least where there is any.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan_licenses(docs)
    at = F.col("licenses.phrases.at")
    base, noticed = F.array_distinct("licenses.phrases.label"), F.array_distinct("licenses.notices.label")
    labels = F.array_union(base, noticed)
    return found.select(
        "doc_id", "licenses.n_words", F.size(at).cast("bigint").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size(labels) == 0, 0.0).otherwise(0.5 + 0.5 * F.size(noticed) / F.size(labels)).alias("score"),
    )
