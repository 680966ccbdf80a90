"""Text quality scored by a small convolutional network over bytes, trained here with numpy.

Each filter responds to a few bytes in a row. Its responses are averaged over overlapping chunks that cover the whole
text; hidden units judge each chunk, and of each unit the strongest judgement anywhere in the text goes into one
probability. So a stretch of junk shows however long the text around it is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.labelled import labelled_sample
from pitwall.llm.text_arrays import pieces, utf8

WIDTH, FILTERS, HIDDEN = 4, 16, 12
#: A chunk is two neighbouring segments of so many bytes, so each segment is in two chunks.
SEGMENT_BYTES = 128

#: Labelled documents of each class for training, passes over them, and documents in a step.
SAMPLE_PER_CLASS, EPOCHS, BATCH, RATE = 1200, 6, 48, 0.01


class Network(NamedTuple):
    """``filters`` (place, byte, filter), their ``bias``; weights of the hidden units and of the output."""

    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def random(cls, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(0.5, WIDTH, 256, FILTERS), np.zeros(FILTERS, np.float32), draw(1.0, FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32), draw(0.3, HIDDEN), np.zeros(1, np.float32))


class _Pass(NamedTuple):
    """What a forward pass leaves for the backward one."""

    data: np.ndarray
    responses: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    means: np.ndarray
    units: np.ndarray
    first: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def _forward(net: Network, column: pa.Array) -> _Pass:
    """Texts end with zero bytes for the filters to run out on; an empty text is one such place."""
    string = pa.large_string()
    data, offsets = utf8(pc.binary_join_element_wise(column, pa.scalar("\0" * WIDTH, string), pa.scalar("", string)))
    places = len(data) - WIDTH + 1
    responses = net.filters[0][data[:places]] + net.bias
    for j in range(1, WIDTH):
        responses += net.filters[j][data[j : j + places]]
    np.maximum(responses, 0, out=responses)
    lengths = np.diff(offsets) - WIDTH + 1
    segments = -(-lengths // SEGMENT_BYTES)
    text = np.repeat(np.arange(len(lengths)), segments)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(segments) - segments, segments)
    starts = offsets[text] + nth * SEGMENT_BYTES
    sizes = np.minimum(SEGMENT_BYTES, lengths[text] - nth * SEGMENT_BYTES)
    bounds = np.stack([starts, starts + sizes], axis=1).ravel()
    sums = np.add.reduceat(responses, np.minimum(bounds, places - 1), axis=0)[::2]
    if bounds[-1] >= places:
        sums[-1] = responses[starts[-1] :].sum(axis=0)
    # A chunk starts at each segment but a text's last, unless it has only one.
    opens = (nth < segments[text] - 1) | (segments[text] == 1)
    joined = opens & (segments[text] > 1)
    follower = np.minimum(np.arange(len(text)) + 1, len(text) - 1)
    total = sums + np.where(joined[:, None], sums[follower], 0)
    span = (sizes + np.where(joined, sizes[follower], 0))[opens]
    means = total[opens] / span[:, None].astype(np.float32)
    units = np.tanh(means @ net.hidden + net.hidden_bias)
    first = np.searchsorted(text[opens], np.arange(len(lengths)))
    pooled = np.maximum.reduceat(units, first, axis=0)
    return _Pass(data, responses, starts[opens], span, means, units, first, pooled, pooled @ net.out + net.out_bias)


def _gradients(net: Network, run: _Pass, error: np.ndarray) -> Network:
    """Gradients for ``error``, the loss by each text's output. Only chunks that won a unit count, in equal parts where several did."""
    text = np.repeat(np.arange(len(run.first)), np.diff(np.append(run.first, len(run.units))))
    won = run.units == run.pooled[text]
    won = won / np.add.reduceat(won, run.first, axis=0, dtype=np.float32)[text]
    units = won * (error[text][:, None] * net.out) * (1 - run.units**2)
    chunk = np.flatnonzero(won.any(axis=1))
    means = (units[chunk] @ net.hidden.T) / run.lengths[chunk][:, None]
    place = np.repeat(np.arange(len(chunk)), run.lengths[chunk])
    at = np.arange(len(place)) - np.repeat(np.cumsum(run.lengths[chunk]) - run.lengths[chunk], run.lengths[chunk]) + run.starts[chunk][place]
    own = means[place] * (run.responses[at] > 0)
    column = np.arange(FILTERS)
    filters = [np.bincount((run.data[at + j].astype(np.int64)[:, None] * FILTERS + column).ravel(), own.ravel(), 256 * FILTERS).reshape(256, FILTERS) for j in range(WIDTH)]
    return Network(np.stack(filters), own.sum(axis=0), run.means.T @ units, units.sum(axis=0), run.pooled.T @ error, error.sum(keepdims=True))


def train(texts: pa.Array, labels: np.ndarray, weights: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """A network that gives the probability of label 1, by steps along averaged gradients (Adam)."""
    net, rng = Network.random(seed), np.random.default_rng(seed)
    mean, square, step = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net], 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            run = _forward(net, texts.take(pa.array(rows)))
            error = ((1 / (1 + np.exp(-np.clip(run.logits, -30, 30))) - labels[rows]) * weights[rows] / weights[rows].sum()).astype(np.float32)
            step += 1
            moved = []
            for i, (value, slope) in enumerate(zip(net, _gradients(net, run, error))):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.99 * square[i] + 0.01 * slope**2
                change = mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-6)
                moved.append((value - RATE * change).astype(np.float32))
            net = Network(*moved)
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_PER_CLASS) -> Network:
    """A network trained on a bounded sample of the documents that ``labels`` (doc_id, quality) marks.

    Each example weighs as many rows as it stands for. Without examples of both classes, all texts score alike.
    """
    sample, sizes = labelled_sample(docs, labels, "quality", rows_per_class)
    rows = sorted((r["text"], r["label"]) for r in sample.collect())
    if len({label for _, label in rows}) < 2:
        flat = Network(*(np.zeros_like(p) for p in Network.random(0)))
        return flat._replace(out_bias=np.full(1, 5.0 if 1 in sizes else -5.0 if 0 in sizes else 0.0, np.float32))
    marks = np.array([label for _, label in rows])
    times = np.array([sizes[k] / max(1, (marks == k).sum()) for k in (0, 1)])
    return train(pa.array([text for text, _ in rows], pa.large_string()), marks, times[marks])


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) of the whole ``text``; a null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [_forward(shared.value, piece).logits.astype(float) for piece in pieces(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *found]), -30, 30))))

    return docs.withColumn("quality", score("text"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    A fifth of the documents, chosen by the checksum of their id, is held out from learning. A score of 0.3 is enough
    for a document to count as good.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    network = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted")
    )
