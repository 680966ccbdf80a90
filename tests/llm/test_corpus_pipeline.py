import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import ODD, documents, prose


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    benchmark = prose("en", 30, 77)
    clean = [prose("en", 60, i) for i in range(5)]
    texts = [*clean, clean[0].upper(), prose("en", 20, 50) + " " + benchmark, "write to me@x.io now", *ODD]
    docs = documents(spark, texts, lang="en", source="s", n_chars=0)
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, benchmark)], "item_id bigint, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    stage = docs
    for _, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, scratch)
        assert stage.columns == docs.columns
    left = {r.doc_id: r.text for r in stage.collect()}
    assert sorted(left) == [0, 1, 2, 3, 4, 7, 12, 13, 14, 15] and left[7] == "write to [EMAIL] now" and left[1] == clean[1]
    tokens = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in tokens.collect()} == set(left) and tokens.where(~F.col("decodes") | (F.col("n_tokens") != F.size("tokens"))).isEmpty()


def test_documents_without_any_language_label_are_kept(spark):
    docs = documents(spark, [prose("en", 60, 1), prose("de", 60, 2), *ODD], source="s", n_chars=0).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 6, 7, 8, 9] and {r.lang for r in kept} == {None}


def test_language_found_replaces_a_wrong_label(spark):
    texts = [prose(lang, 200, i) for lang in ("en", "de") for i in range(10)]
    label = F.when(F.col("doc_id") == 3, "de").when(F.col("doc_id") != 14, F.when(F.col("doc_id") < 10, "en").otherwise("de"))
    docs = documents(spark, [*texts, prose("en", 900, 50)], source="s", n_chars=0).withColumn("lang", F.when(F.col("doc_id") == 20, "de").otherwise(label))
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_language(spark, docs, "").collect()}
    assert kept[20] == "en" and kept[14] == "de" and len(kept) == 21


def test_empty_corpus(spark, scratch):
    spark.createDataFrame([(1, "some text")], "item_id bigint, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    stage = documents(spark, [], lang="en", source="s", n_chars=0)
    for _, function in corpus_pipeline.STAGES:
        stage = function(spark, stage, scratch)
    assert stage.count() == 0
