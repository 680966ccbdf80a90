import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pitwall.llm import near_duplicates
from pitwall.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import ODD, documents, words


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def components(texts):
    """Smallest reachable number of each text, by comparing all pairs."""
    sets, smallest = [shingle_set(t) for t in texts], list(range(len(texts)))
    links = [(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0]
    while any(smallest[i] != smallest[j] for i, j in links):
        for i, j in links:
            smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    return [(len(s), c) for s, c in zip(sets, smallest)]


def corpus():
    """Copies edited to every degree, texts that share a passage, and texts of few words."""
    rng = random.Random(3)
    base, passage, texts = words("en", 150, 1), words("en", 60, 2), []
    for i in range(120):
        copy = list(base)
        for at in rng.sample(range(150), rng.randint(0, 9)):
            copy[at] = f"edit{i}x{at}"
        texts.append(" ".join(copy))
    texts += [" ".join(words("de", 40, i) + passage + words("es", 40, i)) for i in range(60)]
    return texts + ["a b c d e f g h", "a b c d e f g", "A  B\tc d e f g", "a b c", "a b c", "a b", *ODD, ODD[6], texts[0].upper()]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = corpus()
    rows = find_near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == components(texts)
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows)


def test_registers_estimate_the_similarity():
    rng = np.random.default_rng(2)
    both, ours, theirs = (rng.integers(1 << 52, size=n, dtype=np.uint64) for n in (1500, 250, 250))
    registers = [near_duplicates.draw_registers(np.concatenate([both, x]), np.array([0, 1750])) for x in (ours, theirs)]
    found = near_duplicates.likeliest_similarity(*registers, np.array([1750.0]), np.array([1750.0]))[0]
    assert abs(found - 0.75) < 0.12
    union = near_duplicates.draw_registers(np.concatenate([both, ours, theirs]), np.array([0, 2000]))
    assert (np.maximum(*registers) == union).all()


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "ONE two three four five six"), (3, None), (None, "alone"), (4, "else")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["1", "3", "4", "None"]
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_empty_column():
    assert len(near_duplicates.sketch.func(pa.array([], pa.string()))) == 0


def test_pages_of_a_template_do_not_all_meet(spark):
    """Pages share 80 of 100 shingles each, which is too few. A row meets no more others when there are four times as many pages."""

    def meetings(pages):
        prefixes = spark.range(pages).selectExpr("100 n", "explode(sequence(1, 26)) place", "id").selectExpr("n", "place", "if(place > 20, -place, id * 100 + place) shingle")
        keys = near_duplicates._meeting(prefixes).groupBy("shingle", "size").agg(F.count_if("smaller").alias("waits"), F.count_if(~F.col("smaller")).alias("looks"))
        return keys.agg(F.sum(F.col("waits") * F.col("looks"))).first()[0]

    assert 0 < meetings(200) <= 4.1 * meetings(50)


def test_similar_sets_of_all_sizes_meet(spark):
    """The first shingle that two similar sets share brings them together, wherever the others stand."""
    sizes = [(n, m, both) for n in range(1, 90) for m in range(n, 90) for both in (-(-75 * (n + m) // 175), n) if both <= n and 100 * both >= 75 * (n + m - both)]
    rows = spark.createDataFrame([(i, side, size, size - both + 1) for i, (*pair, both) in enumerate(sizes) for side, size in enumerate(pair)], "pair int, side int, n int, place int")
    met = near_duplicates._meeting(rows)
    small, large = met.where("side = 0 and smaller").select("pair", "size"), met.where("side = 1 and not smaller").select("pair", "size")
    assert small.join(large, ["pair", "size"]).count() == len(sizes)
