"""Prepares a corpus for training: from raw documents to the tokens of clean ones.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of the table ``documents`` (doc_id, text,
lang, source, n_chars, and any others) and ``sf_dir`` is the folder of the tables, and returns what it keeps of them in
the same columns; only the last returns tokens. Nothing is sampled or cut, and an empty table goes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.byte_pairs import VOCABULARY, Tokenizer, decode_documents, encode_documents
from pitwall.llm.decontamination import find_benchmark_passages
from pitwall.llm.language_id import UNDETERMINED, identify_languages
from pitwall.llm.near_duplicates import drop_near_duplicates
from pitwall.llm.personal_data import redact_personal_data
from pitwall.session import cut_lineage


def keep_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language (no text, or no letter in it) and writes the language found to ``lang``.

    Where no document has a label, no language can be learned, and ``lang`` stays null.
    """
    found = identify_languages(docs.where(F.col("text").rlike(r"\p{L}")), docs, into="_language")
    return found.withColumn("lang", F.coalesce(F.nullif("_language.lang", F.lit(UNDETERMINED)), "lang")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of a benchmark item."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), into="_leaks")
    return found.where(F.col("_leaks.n_hit") == 0).select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document, and whether they decode to its text: ``doc_id, n_tokens, tokens, decodes``."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    found = decode_documents(encode_documents(docs.select("doc_id", "text"), tokenizer), tokenizer)
    return found.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), "tokens", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("language", keep_language),
    ("near duplicates", drop_copies),
    ("benchmark passages", drop_benchmark_leaks),
    ("personal data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
