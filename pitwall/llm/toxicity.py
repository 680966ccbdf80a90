"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Text is folded first: letters of other alphabets that look like Latin ones, and digits and signs used in their place,
become those letters, and everything else between words a space. An Aho-Corasick automaton then finds the longest
entry at the start of each word in one pass. Entries are word stems, weighted by how much likelier toxic documents
hold them; longer words that clean documents also use are exceptions with no weight. The sum of weights and its share
of the document's length give the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.labelled import labelled_sample
from pitwall.llm.text_arrays import pieces

#: Labelled documents of each class that the lexicon is learned from.
SAMPLE_PER_CLASS = 3000
#: Lengths of the stems that are counted beside whole words.
STEMS = range(4, 9)
#: An entry must be in this share of the toxic documents, be so many times likelier there, and have this much evidence
#: (twice the logarithm of the likelihood ratio), which one in 20,000 words without meaning has by chance.
LEAST_SHARE, LEAST_RATIO, LEAST_EVIDENCE = 0.01, 20.0, 16.0

#: Cyrillic and Greek letters that look like Latin ones, digits and signs that stand for letters.
LOOKALIKES = dict(zip("абвгеіјкмнорстухѕԁԛѡαβεικνορτυχ0134579@$", "abbreijkmhopctyxsdqwabeiknoptuxoieastgas"))
FOLDED = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalnum()} | LOOKALIKES)


def fold(text: str) -> str:
    """Lower-case text with lookalike letters replaced and a space for every other ASCII sign; starts with a space."""
    return " " + text.lower().translate(FOLDED)


class Lexicon(NamedTuple):
    """Stems with weights (0: an exception), and the logistic function of a document's two totals."""

    weights: dict[str, float]
    slope: tuple[float, float, float] = (0.0, 0.0, -30.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(" " + stem, weight)
        found.make_automaton()
        return found if self.weights else None


def totals(texts: Iterable[str], automaton: ahocorasick.Automaton | None) -> np.ndarray:
    """For each text the logarithms of its sum of weights and of that sum per thousand characters."""
    sums, lengths = [], []
    for text in texts:
        sums.append(sum(weight for _, weight in automaton.iter_long(fold(text))) if automaton else 0.0)
        lengths.append(len(text))
    total = np.array(sums, float)
    return np.stack([np.log1p(total), np.log1p(1000 * total / np.maximum(1, lengths))], axis=1) if sums else np.zeros((0, 2))


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (text, label), how many toxic and clean texts have each word or stem."""
    for batch in batches:
        counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = {w for w in fold(text).split(" ") if len(w) >= 3}
            counts[label].update(words | {w[:n] for w in words for n in STEMS if len(w) > n})
        # Stems that no toxic text of a batch has matter only as exceptions, so they are sent on as well.
        stems = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts[::-1])], ["stem", "toxic", "clean"])


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: Iterable[str] = (), rows_per_class: int = SAMPLE_PER_CLASS) -> Lexicon:
    """A lexicon from the documents that ``labels`` (doc_id, toxic) marks; ``exceptions`` are never counted as toxic.

    Without toxic or clean examples the lexicon is empty, and every score is near 0.
    """
    sample, sizes = labelled_sample(docs, labels, "toxic", rows_per_class)
    if len(sizes) < 2:
        return Lexicon({})
    n = {label: min(rows_per_class, size) for label, size in sizes.items()}
    ratio = ((F.col("toxic") + 0.5) / (n[1] + 1.0)) / ((F.col("clean") + 0.5) / (n[0] + 1.0))
    counted = (
        sample.mapInArrow(_stem_counts, "stem string, toxic bigint, clean bigint")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("weight", F.log(ratio))
        .withColumn("evidence", 2 * F.col("toxic") * F.log((n[0] + n[1]) / n[1] * F.col("toxic") / (F.col("toxic") + F.col("clean"))))
    )
    toxic = (
        counted.where((F.col("toxic") >= LEAST_SHARE * n[1]) & (F.col("evidence") >= LEAST_EVIDENCE) & (F.col("weight") >= math.log(LEAST_RATIO)))
        .select("stem", "weight").collect()
    )
    weights = {r["stem"]: r["weight"] for r in toxic}
    starts = F.exists(F.lit(list(weights)), lambda s: F.col("stem").startswith(s)) if weights else F.lit(False)
    clean = counted.where((F.col("clean") >= 2) & (F.col("weight") < 0)).where(starts).select("stem").collect()
    weights |= dict.fromkeys([r["stem"] for r in clean] + [fold(e).strip() for e in exceptions], 0.0)
    return Lexicon(weights, _fit(sample, weights, {label: sizes[label] / n[label] for label in n}))


def _fit(sample: DataFrame, weights: dict[str, float], times: dict[int, float]) -> tuple[float, float, float]:
    """Logistic regression of the label on :func:`totals` by Newton's method; ``times``: the rows each one stands for."""
    shared = sample.sparkSession.sparkContext.broadcast(weights)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Lexicon(shared.value).automaton()
        for batch in batches:
            x = totals(batch.column(0).to_pylist(), automaton)
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column(1)], ["total", "density", "label"])

    rows = np.array(sorted(map(tuple, sample.mapInArrow(measure, "total double, density double, label int").collect())), float)
    x, y = np.column_stack([rows[:, :2], np.ones(len(rows))]), rows[:, 2]
    w, beta = np.where(y == 1, times[1], times[0]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (w * (y - p)) - 0.1 * beta
        beta = beta + np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), gradient)
    return tuple(beta.tolist())


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of the whole ``text``; a null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        automaton, (total, density, rest) = shared.value.automaton(), shared.value.slope
        found = [pa.array([], pa.float64())]
        for piece in pieces(texts):
            x = totals(piece.to_pylist(), automaton)
            found.append(pa.array(1 / (1 + np.exp(-np.clip(x @ (total, density) + rest, -30, 30)))))
        return pa.concat_arrays(found)

    return docs.withColumn("toxicity", score("text"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    A fifth of the documents, chosen by the checksum of their id, is held out from learning.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
