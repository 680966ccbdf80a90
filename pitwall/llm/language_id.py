"""Language identification by cross-parsing text against labelled text of each language.

A suffix automaton holds every substring of a language's sample text. Reading a document through it cuts the
document into the longest phrases that also occur in the sample; text in that language needs few, long phrases.
The count, times the bits that name a place in the sample, estimates the cross entropy of the document, and the
language with the lowest estimate wins (Ziv and Merhav, 1993).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import pieces, utf8

#: Texts of each language that the sample takes a piece of, and the characters of a piece.
SAMPLE_TEXTS = 60
PIECE_CHARS = 300
#: Phrases also end at every multiple of this many bytes of a document, so that long texts are read in parallel lanes.
LANE_BYTES = 256
UNDETERMINED = "und"

_SCHEMA = "lang string, score double"


def sample_texts(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = PIECE_CHARS) -> dict[str, str]:
    """A bounded sample of text for each language of ``labelled`` (text, lang): at most ``texts`` pieces of ``chars``.

    A piece starts anywhere in its text, so that openings which many texts share do not stand for the language. Places
    and pieces are chosen by hashes, so equal pieces count once and every run chooses the same. Rows without letters or
    language are left out; where a piece has no letter, the one from the text's first letter on takes its place.
    """
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - chars + 1)).cast("int") + 1
    piece = F.substr("text", start, F.lit(chars))
    lettered = F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{chars - 1}}}", 0)
    labelled = labelled.select("lang", F.when(piece.rlike(r"\p{L}"), piece).otherwise(lettered).alias("piece"))
    place = F.pmod(F.xxhash64("piece"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("piece")).alias("n")).collect()
    if not sizes:
        return {}
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(3.0 * texts / max(r["n"], 1))) for r in sizes])
    chosen = (
        labelled.where(place < share)
        .select("lang", place.alias("place"), "piece")
        .distinct()
        .collect()
    )
    by_lang: dict[str, list[str]] = {}
    for row in sorted(chosen, key=lambda r: (r["lang"], r["place"], r["piece"])):
        by_lang.setdefault(row["lang"], []).append(row["piece"])
    return {lang: "\n".join(found[:texts]) for lang, found in by_lang.items()}


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``data``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in data:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            to = moves[at][byte]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(moves)
                moves.append(dict(moves[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(byte) == to:
                    moves[at][byte] = twin
                    at = link[at]
                link[to] = link[new] = twin
        last = new
    return moves


class CrossParser:
    """Counts the phrases that texts need in each language, for whole columns at once.

    All automata lie in one table of (state, byte class). An entry holds the next state's row and, in its lowest
    bit, whether a phrase ended because the state had no such transition.
    """

    def __init__(self, samples: dict[str, str]) -> None:
        self.langs = sorted(samples)
        texts = [samples[lang].lower().encode() for lang in self.langs]
        letters = sorted({b for text in texts for b in text if b >= 128 or chr(b).isalpha()})
        #: Class 0 pads lanes, 1 is any byte that no sample has as a letter (spaces, digits, signs).
        self.classes = np.ones(256, np.uint8)
        self.classes[letters] = np.arange(2, len(letters) + 2)
        for byte in range(65, 91):
            self.classes[byte] = self.classes[byte + 32]
        width = len(letters) + 2
        tables, self.roots, self.bits = [], [], []
        for text in texts:
            base = sum(map(len, tables))
            moves = suffix_automaton(self.classes[np.frombuffer(text, np.uint8)].tobytes())
            table = np.empty((len(moves), width), np.int32)
            root = np.full(width, base * width * 2 + 1, np.int32)
            for byte, to in moves[0].items():
                root[byte] = (base + to) * width * 2 + 1
            table[:] = root
            for state, edges in enumerate(moves):
                for byte, to in edges.items():
                    table[state, byte] = (base + to) * width * 2
                table[state, 0] = (base + state) * width * 2
            tables.append(table)
            self.roots.append(base * width)
            # A phrase is a place in the sample and the byte after the match, so a tiny sample does not make phrases free.
            self.bits.append(np.log2(max(2, len(text))) + 8)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)

    def phrases(self, column: pa.Array) -> np.ndarray:
        """For each text (rows) and language (columns), the number of phrases."""
        data, offsets = utf8(column)
        symbols = np.append(self.classes[data], np.uint8(0))
        lanes = -(-np.diff(offsets) // LANE_BYTES)
        text_of = np.repeat(np.arange(len(lanes)), lanes)
        nth = np.arange(len(text_of)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        start = offsets[text_of] + nth * LANE_BYTES
        stop = np.minimum(start + LANE_BYTES, offsets[text_of + 1])
        state = np.repeat(np.array(self.roots, np.int64)[:, None], len(text_of), axis=1)
        count = np.ones(state.shape, np.int32)
        for step in range(int((stop - start).max(initial=0))):
            at = start + step
            move = self.table[state + symbols[np.where(at < stop, at, len(data))]]
            count += move & 1
            state = (move >> 1).astype(np.int64)
        return np.stack([np.bincount(text_of, weights=c, minlength=len(lanes)) for c in count], axis=1)

    def best(self, column: pa.Array) -> pa.Array:
        """The language of each text, and the second-best estimate's share of the best two (0.5 to 1)."""
        bits = self.phrases(column) * np.array(self.bits)
        order = np.argsort(bits, axis=1, kind="stable")
        lowest = np.take_along_axis(bits, order[:, :2], axis=1)
        total = lowest.sum(axis=1)
        score = np.where(total > 0, lowest[:, -1] / np.maximum(total, 1e-9), 0.0) if len(self.langs) > 1 else np.ones(len(bits))
        return pa.StructArray.from_arrays([pa.array(np.array(self.langs, object)[order[:, 0]], pa.string()), pa.array(score)], ["lang", "score"])


def language_of(spark: SparkSession, samples: dict[str, str]) -> Callable[[str], Column]:
    """A function of a text column that gives its language as a struct (lang, score).

    ``und`` with score 0 where the text is null or has no letter, or where no language has been learned.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not samples:
        return lambda text: unknown
    shared = spark.sparkContext.broadcast(CrossParser(samples))

    @F.arrow_udf(_SCHEMA)
    def parse(texts: pa.Array) -> pa.Array:
        found = [shared.value.best(piece) for piece in pieces(texts)]
        return pa.concat_arrays(found) if found else pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    # Not called deterministic, or Spark would parse texts again for each condition on the result.
    once = parse.asNondeterministic()
    return lambda text: F.when(F.col(text).rlike(r"\p{L}"), once(text)).otherwise(unknown)


def identify_languages(docs: DataFrame, labelled: DataFrame, into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` (lang, score), learned from ``labelled`` (text, lang).

    See :func:`language_of` for texts that have no language. A column of that name is replaced.
    """
    return docs.withColumn(into, language_of(docs.sparkSession, sample_texts(labelled))("text"))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``.

    A third of the documents, chosen by the checksum of their id, is held out from learning.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
