import numpy as np
import pyarrow as pa

from pitwall.llm import quality
from tests.llm.corpora import ODD, documents, prose, words


def junk(n, seed):
    """Made-up junk: words with signs behind them, as scraped menus have."""
    return " ".join(w + "*&$#"[len(w) % 4] * 3 for w in words("en", n, seed))


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(1)
    net = quality.Network.random(3)
    texts = pa.array(["some text here " * 30, "", "short", "*** &&& " * 80], pa.large_string())
    labels = np.array([1, 0, 1, 0])

    def loss(n):
        p = 1 / (1 + np.exp(-quality._forward(n, texts).logits.astype(float)))
        return -np.log(np.where(labels == 1, p, 1 - p)).sum()

    run = quality._forward(net, texts)
    slopes = quality._gradients(net, run, (1 / (1 + np.exp(-run.logits)) - labels).astype(np.float32))
    for part, (value, slope) in enumerate(zip(net, slopes)):
        for place in {int(np.abs(slope).argmax()), int(rng.integers(value.size))}:
            step = np.zeros(value.size, np.float32)
            step[place] = 1e-2
            up, down = (loss(net._replace(**{net._fields[part]: value + sign * step.reshape(value.shape)})) for sign in (1, -1))
            assert abs((up - down) / 2e-2 - slope.ravel()[place]) < 0.02 + 0.05 * abs(slope.ravel()[place])


def test_score_depends_on_the_text_alone():
    net = quality.Network.random(5)
    texts = [t or "" for t in ODD]
    together = quality._forward(net, pa.array(texts, pa.large_string())).logits
    alone = [quality._forward(net, pa.array([t], pa.large_string())).logits[0] for t in texts]
    assert np.allclose(together, alone, atol=1e-4)


def test_unseen_junk_is_told_from_prose(spark):
    texts = [prose("en", 150, i) if i % 2 else junk(150, i) for i in range(400)]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(0, None), (None, 1)], "doc_id bigint, quality int")
    rows = quality.score_quality(docs, quality.learn_quality(docs, labels)).orderBy("doc_id").collect()
    assert np.mean([(r.quality >= 0.5) == (r.doc_id % 2 == 1) for r in rows[300:400]]) > 0.95
    assert all(0 <= r.quality <= 1 for r in rows)


def test_without_labels(spark):
    docs = documents(spark, ["text"])
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.score_quality(docs, quality.learn_quality(docs, none)).first().quality == 0.5
    assert quality.score_quality(docs.limit(0), quality.Network.random(0)).count() == 0
