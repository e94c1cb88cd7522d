import os

import pytest
from pyspark.sql import functions as F
from rows import ODD, corpus, prose

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    copy = prose(300, 1)
    rows = [(100 + i, prose(50 + i, 10 + i), ["xa", None][i % 2], f"s{i % 4}") for i in range(60)]
    rows += [(200, copy, "xa", "s1"), (201, copy, "xa", "s2"), (202, copy + " end", "xa", None), (203, prose(40, 999), "xa", "s0")]
    corpus(spark, [*rows, *ODD]).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, prose(40, 999))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(100, 1, 0), (101, 0, 0), (101, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    return root


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: [r[0] for r in df.select("doc_id").collect()]
    named = corpus_pipeline.identify_languages(spark, docs, folder)
    assert set(ids(docs)) - set(ids(named)) == {1, 2, 3, 4, 8}
    assert named.where("lang is null").count() == 0 and named.columns == docs.columns
    single = corpus_pipeline.drop_near_duplicates(spark, named, folder)
    assert set(ids(named)) - set(ids(single)) == {201, 202} and ids(single).count(7) == 1
    clean = corpus_pipeline.drop_benchmark_passages(spark, single, folder)
    assert set(ids(single)) - set(ids(clean)) == {203} and clean.columns == docs.columns
    mix = corpus_pipeline.mix_sources(spark, clean, folder)
    assert mix.columns == docs.columns and mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_whole_run_and_empty_table(spark, folder, tmp_path):
    done = corpus_pipeline.run(spark, folder)
    assert done.count() > 50 and done.where("n_tokens < 2").count() == 0
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
