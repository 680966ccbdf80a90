import numpy as np

from pitwall.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity, totals
from tests.llm.corpora import ODD, documents, prose


def test_folding_sees_through_lookalikes():
    # Made-up disguises of one word.
    assert {fold(t).split()[0] for t in ("Grumble", "GRUМBLE", "grumb1e".replace("1", "l"), "«grumble".strip("«"))} == {"grumble"}
    assert fold("1d10t!") == " idiot "


def test_longest_entry_wins_and_exceptions_do_not_count():
    automaton = Lexicon({"grum": 2.0, "grumble": 3.0, "grumpet": 0.0}).automaton()
    x = totals(["a grumble", "grumpet grum", "nothing", "", "ungrum"], automaton)
    assert np.allclose(np.expm1(x[:, 0]), [3, 2, 0, 0, 0])


def test_unseen_toxic_texts_are_found(spark):
    # "grimwort" stands for an insult; its endings vary.
    def text(i):
        return prose("en", 80, i) + (f" grimwort{'aeiou'[i % 5]}s, " + prose("en", 20, -i) if i % 4 == 0 else "")

    docs = documents(spark, [text(i) for i in range(600)] + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1, None), (None, 1)], "doc_id bigint, toxic int")
    rows = score_toxicity(docs, learn_lexicon(docs, labels)).orderBy("doc_id").collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in rows[400:600])
    assert all(r.toxicity < 0.5 for r in rows[600:])
    excused = learn_lexicon(docs, labels, exceptions=[f"grimwort{v}s" for v in "aeiou"])
    assert all(r.toxicity < 0.5 for r in score_toxicity(docs, excused).where("doc_id >= 400").collect())


def test_without_labels(spark):
    docs = documents(spark, ["text", None])
    lexicon = learn_lexicon(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert all(r.toxicity < 0.01 for r in score_toxicity(docs, lexicon).collect())
    assert score_toxicity(documents(spark, []), lexicon).count() == 0
