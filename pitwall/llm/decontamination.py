"""Benchmark decontamination: which words of a corpus repeat a passage of a benchmark item.

An item is compared by windows of consecutive words; a window matches where all its words stand in the same
order. That is a set join at full containment, so a match must contain every word of its window and one word is
prefix enough: each window is filed under its rarest word, counted over the whole corpus. Each place of that word
in a document gives one place where the window could start; it is dropped if the window would cross the ends of
the document, and kept if all other words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import ALPHANUMERIC, hash_words, pieces, split_words

WINDOW_WORDS = 10
#: Benchmark text held in memory at once; a larger benchmark is joined in several blocks, each against all documents.
BLOCK_CHARS = 16_000_000

_HITS = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])
_HITS_SQL = "n_words bigint, spans array<struct<first: bigint, last: bigint>>, items array<string>"


class Windows:
    """The distinct windows of a block of benchmark items, and the items that each occurs in."""

    def __init__(self, items: list[tuple[str | None, str]], size: int) -> None:
        self.size = size
        self.names = [name for name, _ in items]
        words = split_words(pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC)
        hashes = hash_words(words)
        counts = np.diff(words.first)
        starts = np.concatenate([np.arange(a, max(a + (n > 0), a + n - size + 1)) for a, n in zip(words.first, counts)] or [[]]).astype(np.int64)
        item_of = np.searchsorted(words.first, starts, side="right") - 1
        lengths = np.minimum(size, counts[item_of])
        at = starts[:, None] + np.arange(size)
        inside = np.arange(size) < lengths[:, None]
        table = np.where(inside, hashes[np.minimum(at, max(0, len(hashes) - 1))] if len(hashes) else 0, np.uint64(0))
        keyed = np.concatenate([table, lengths[:, None].astype(np.uint64)], axis=1)
        distinct, which = np.unique(keyed, axis=0, return_inverse=True)
        self.words, self.lengths = distinct[:, :size], distinct[:, size].astype(np.int64)
        order = np.argsort(which.ravel(), kind="stable")
        self.items = item_of[order]
        self.items_first = np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1))
        self.vocabulary = np.unique(hashes)

    def file_by_rarest(self, frequency: dict[int, int]) -> None:
        """Files each window under its least frequent word."""
        counts = np.array([frequency.get(int(w), 0) for w in self.vocabulary.astype(np.int64)], np.int64)
        rarity = np.where(np.arange(self.size) < self.lengths[:, None], counts[self._known(self.words)] if len(counts) else 0, np.iinfo(np.int64).max)
        self.offsets = rarity.argmin(axis=1) if len(rarity) else np.zeros(0, np.int64)
        rarest = self.words[np.arange(len(self.words)), self.offsets]
        self.order = np.argsort(rarest, kind="stable")
        self.keys, self.keys_first = np.unique(rarest[self.order], return_index=True)
        self.keys_first = np.append(self.keys_first, len(rarest))
        self.filter = np.zeros(1 << 16, bool)
        self.filter[self.keys >> np.uint64(48)] = True

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)

    def count(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which of the windows' words the texts hold, and how often."""
        hashes = hash_words(split_words(column, ALPHANUMERIC))
        if not len(self.vocabulary):
            return hashes[:0], np.zeros(0, np.int64)
        at = self._known(hashes)
        counts = np.bincount(at[self.vocabulary[at] == hashes], minlength=len(self.vocabulary))
        return self.vocabulary[counts > 0], counts[counts > 0]

    def find(self, column: pa.Array) -> pa.Array:
        """For each text its number of words, the word ranges that windows cover, and the items they are from."""
        words = split_words(column, ALPHANUMERIC)
        hashes = hash_words(words)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(48)])
        key = np.searchsorted(self.keys, hashes[at])
        known = self.keys[np.minimum(key, len(self.keys) - 1)] == hashes[at] if len(self.keys) else np.zeros(0, bool)
        at, key = at[known], key[known]
        window, place = _expand(self.keys_first, key)
        window = self.order[window]
        start = at[place] - self.offsets[window]
        text = np.searchsorted(words.first, at[place], side="right") - 1
        fits = (start >= words.first[text]) & (start + self.lengths[window] <= words.first[text + 1])
        window, start, text = window[fits], start[fits], text[fits]
        for j in range(self.size):
            same = (self.lengths[window] <= j) | (hashes[np.minimum(start + j, len(hashes) - 1)] == self.words[window, j])
            window, start, text = window[same], start[same], text[same]
        return self._hits(words.first, window, start, text)

    def _hits(self, first: np.ndarray, window: np.ndarray, start: np.ndarray, text: np.ndarray) -> pa.Array:
        edges = np.zeros(int(first[-1]) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + self.lengths[window], -1)
        covered = np.concatenate(([False], np.cumsum(edges) > 0))
        # A range also ends where its text does.
        begins = covered[1:] & (~covered[:-1] | np.isin(np.arange(len(edges)), first))
        opens = np.flatnonzero(begins)
        ends = np.flatnonzero(covered[1:] & np.append(~covered[2:] | begins[1:], True)) + 1
        owner = np.searchsorted(first, opens, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array(opens - first[owner]), pa.array(ends - 1 - first[owner])], ["first", "last"])
        item, place = _expand(self.items_first, window)
        pairs = np.unique(np.stack([text[place], self.items[item]], axis=1), axis=0)
        named: list[list[str]] = [[] for _ in range(len(first) - 1)]
        for row, found in pairs.tolist():
            if self.names[found] is not None:
                named[row].append(self.names[found])
        bounds = np.searchsorted(owner, np.arange(len(first)))
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans), pa.array([sorted(set(n)) for n in named], pa.list_(pa.string()))],
            fields=list(_HITS),
        )


def _expand(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of ``rows`` in a table where row i has the entries first[i] to first[i + 1], and each one's row."""
    counts = first[rows + 1] - first[rows]
    place = np.repeat(np.arange(len(rows)), counts)
    return np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[rows], counts), place


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    block, chars = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull()).distinct()
    for name, text in rows.toLocalIterator():
        block.append((name, text))
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _frequencies(docs: DataFrame, windows: Windows) -> dict[int, int]:
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0)):
                words, counts = shared.value.count(piece)
                yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(counts)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in rows.collect()}


def _covered(spans: Column) -> Column:
    """Number of words in the union of ranges."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).cast("bigint").alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0).cast("bigint"), s["last"] - F.greatest(s["first"] - 1, a["upto"]))).alias("n"),
            F.greatest(a["upto"], s["last"]).alias("upto"),
        ),
        lambda a: a["n"],
    )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, into: str = "leaks") -> DataFrame:
    """``docs`` with a struct column ``into``, which replaces one of that name: ``n_words``, ``n_hit``, ``spans``, ``items``.

    ``spans`` are the ranges of words (from 0, last included) that repeat ``size`` consecutive words of an item of
    ``benchmark`` (item_id, text), ``n_hit`` the words in them and ``items`` the sorted ids of those items. An item
    of fewer words is compared whole. Null and empty texts have no words; items without an id count as hits but
    are not listed; without items nothing is hit.
    """
    hits = []
    for block in _blocks(benchmark):
        windows = Windows(block, size)
        windows.file_by_rarest(_frequencies(docs, windows))
        hits.append(_finder(docs.sparkSession, windows))
    hits = hits or [_finder(docs.sparkSession, _no_windows(size))]
    names = [f"_hits_{i}" for i in range(len(hits))]
    found = docs.withColumns({name: find("text") for name, find in zip(names, hits)})
    spans = F.concat(*[F.col(f"{n}.spans") for n in names])
    items = F.array_sort(F.array_distinct(F.concat(*[F.col(f"{n}.items") for n in names])))
    leaks = F.struct(F.col(f"{names[0]}.n_words").alias("n_words"), _covered(spans).alias("n_hit"), spans.alias("spans"), items.alias("items"))
    return found.withColumn(into, leaks).drop(*names)


def _no_windows(size: int) -> Windows:
    windows = Windows([], size)
    windows.file_by_rarest({})
    return windows


def _finder(spark: SparkSession, windows: Windows):
    shared = spark.sparkContext.broadcast(windows)

    @F.arrow_udf(_HITS_SQL)
    def find(texts: pa.Array) -> pa.Array:
        found = [shared.value.find(piece) for piece in pieces(texts)]
        return pa.concat_arrays(found) if found else pa.array([], _HITS)

    return find


def run_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )
