import pytest
from pyspark.sql import functions as F
from rows import ODD, corpus, prose

from affinity.llm.mixing import letter_share, mixed


def slow_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, full, left = dict.fromkeys(names, 0.0), set(), share * sum(sizes.values())
    while left > 1e-6:
        free = [s for s in names if s not in full]
        total, over = sum(weight[s] for s in free), 0.0
        for s in free:
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                over, target[s] = over + target[s] - most * sizes[s], most * sizes[s]
                full.add(s)
        left = over
    return target


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["b", "a", None, "Z", "é", "c", "aa"]
    rows = [(i, prose(20 + i % 50, i), None, sources[min(i % 17, 6)]) for i in range(3_000)]
    return corpus(spark, rows + ODD)


def test_targets_and_words_taken(spark, docs):
    mix = mixed(docs).cache()
    sizes = {r["source"]: r["size"] for r in mix.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    expected = slow_targets(sizes)
    for r in mix.groupBy("source").agg(F.max("target").alias("target"), F.sum("taken").alias("taken"),
                                       F.max("size").alias("longest")).collect():
        assert r["target"] == pytest.approx(expected[r["source"]])
        assert abs(r["taken"] - r["target"]) <= r["longest"] / 2 + 1
    assert mix.count() == docs.count() and mix.where("taken > 2 * size or epochs * size != taken").count() == 0
    again = mixed(docs.repartition(7)).select("doc_id", "taken")
    assert again.exceptAll(mix.select("doc_id", "taken")).count() == 0


def test_complete_epochs_come_first(spark, docs):
    spread = mixed(docs).where("size > 0").groupBy("source").agg(F.max("epochs") - F.min("epochs")).collect()
    assert {r[1] for r in spread} <= {0, 1}


def test_better_documents_are_preferred(spark):
    rows = corpus(spark, [(i, "a b c", None, "s" if i % 4 else "t") for i in range(4_000)])
    good = (F.col("doc_id") % 2 == 1)
    shares = dict(mixed(rows, F.when(good, 4.0).otherwise(1.0), weights=(1.0, 9.0), share=0.5, most_epochs=1.0)
                  .where("source = 's'").groupBy(good).agg(F.avg("epochs")).collect())
    assert shares[True] > 2 * shares[False]


def test_empty_table_and_no_words(spark):
    assert mixed(corpus(spark, [])).count() == 0
    assert {r["taken"] for r in mixed(corpus(spark, [(1, None), (2, "")])).collect()} == {0}


def test_a_long_text_of_digits_leaves_the_prose(spark):
    rows = corpus(spark, [(i, "some plain words", None, "s") for i in range(100)] + [(100, "1234567 " * 10_000, None, "s")])
    got = mixed(rows, F.pow(letter_share(F.col("text")), 4), weights=(1.0,), share=0.5, most_epochs=1.0).collect()
    assert {r["doc_id"]: r["epochs"] for r in got} == {i: int(i < 100) for i in range(101)}
