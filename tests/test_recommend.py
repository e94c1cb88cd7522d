"""Recommendation and scoring on golden and random baskets."""

import random

import pytest

from affinity.operators import baskets as B
from affinity.operators import mining as M
from affinity.operators import recommend as E

GOLDEN = ["abc", "ab", "ab", "ac", "cd", "cd", "be", "abc"]
TEST = ["ab", "abc", "cd", "ef"]


def frame(spark, texts, prefix="u"):
    return spark.createDataFrame([(f"{prefix}{k}", sorted(set(t))) for k, t in enumerate(texts)],
                                 "hash_watcher_id string, items array<string>")


def golden_rules(spark):
    return M.rules_from_itemsets(M.frequent_itemsets(frame(spark, GOLDEN), 0.25), 8, 0.5)


def test_golden_predictions_and_scores(spark):
    held = B.leave_last_out(frame(spark, TEST, "t"))
    pred = E.recommend(held, golden_rules(spark), items_col="history")
    got = {r["hash_watcher_id"]: (r["history"], r["held_out"], r["prediction"]) for r in pred.collect()}
    assert got == {"t0": (["a"], "b", ["b", "c"]), "t1": (["a", "b"], "c", ["c"]),
                   "t2": (["c"], "d", ["a"]), "t3": (["e"], "f", [])}
    s = E.evaluate(pred).first()
    assert (s.n_test, s.n_covered, s.n_hit, s.coverage, s.hit_rate) == (4, 3, 2, 0.75, 0.5)


def test_no_test_users_scores_zero(spark):
    empty = spark.createDataFrame([], "hash_watcher_id string, history array<string>, held_out string, prediction array<string>")
    s = E.evaluate(empty).first()
    assert (s.n_test, s.coverage, s.hit_rate) == (0, 0.0, 0.0)


def brute(baskets_rows, rules_rows):
    out = {}
    for u, items in baskets_rows:
        pred = set()
        for a, c in rules_rows:
            if set(a) <= set(items) and c not in items:
                pred.add(c)
        out[u] = sorted(pred)
    return out


def test_recommend_equals_brute_force(spark):
    rnd = random.Random(11)
    train = ["".join(rnd.sample("abcdefghij", rnd.randint(2, 6))) for _ in range(80)]
    test = ["".join(rnd.sample("abcdefghijk", rnd.randint(1, 5))) for _ in range(40)]
    rules = M.rules_from_itemsets(M.frequent_itemsets(frame(spark, train), 0.04), 80, 0.2)
    rules_rows = [(r["antecedent"], r["consequent"][0]) for r in rules.collect()]
    tb = frame(spark, test, "t")
    freq = {r["items"][0]: r["freq"] for r in M.frequent_itemsets(frame(spark, train), 0.04).collect() if len(r["items"]) == 1}
    for kwargs in ({}, {"item_freq": freq}, {"n_rules": len(rules_rows)}):
        got = {r["hash_watcher_id"]: r["prediction"] for r in E.recommend(tb, rules, **kwargs).collect()}
        assert got == brute([(r["hash_watcher_id"], r["items"]) for r in tb.collect()], rules_rows)


def test_counted_rules_are_reduced_and_looked_up_without_a_join(spark, monkeypatch):
    monkeypatch.setattr(E, "MANY_RULES", 10, raising=False)
    draw = random.Random(3)
    rules = sorted({(tuple(sorted(draw.sample("abcdefgh", draw.randint(1, 4)))), draw.choice("abcdefghz")) for _ in range(150)})
    held = [(f"u{k}", sorted(draw.sample("abcdefghx", draw.randint(0, 5)))) for k in range(40)]
    got = E.recommend(spark.createDataFrame(held, "hash_watcher_id string, items array<string>"),
                      spark.createDataFrame([(list(a), [c]) for a, c in rules], "antecedent array<string>, consequent array<string>"),
                      n_rules=len(rules), item_freq=dict.fromkeys("abcdefghz", 1))
    assert "Join" not in got._jdf.queryExecution().toString()
    assert {r[0]: r["prediction"] for r in got.collect()} == brute(held, rules)


def test_top_recommendations_rank(spark):
    rules = golden_rules(spark)
    freq = {"a": 5, "b": 5, "c": 5, "d": 2}
    for kwargs in ({}, {"item_freq": freq}):
        top = E.top_recommendations(frame(spark, ["a", "c"], "w"), rules, 3, **kwargs).collect()
        got = {(r["hash_watcher_id"], r["rank"]): (r["category_name"], r["score"]) for r in top}
        assert got == {("w0", 1): ("b", 0.8), ("w0", 2): ("c", 0.6), ("w1", 1): ("a", 0.6)}


def test_top_recommendations_of_one_file_are_chosen_by_many_tasks(spark):
    baskets = spark.createDataFrame([(f"w{i}", ["a"]) for i in range(100)], "hash_watcher_id string, items array<string>").coalesce(1)
    rules = spark.createDataFrame([(["a"], ["b"], 0.5, 2.0)], "antecedent array<string>, consequent array<string>, confidence double, lift double")
    top = E.top_recommendations(baskets, rules, n_rules=1)
    assert top.count() == 100 and top.selectExpr("spark_partition_id()").distinct().count() > 1


def test_no_basket_with_a_recommendation(spark):
    baskets = spark.createDataFrame([("w1", ["x"]), ("w2", ["a", "b"])], "hash_watcher_id string, items array<string>")
    rules = spark.createDataFrame([(["a"], ["b"], 0.5, 2.0)], "antecedent array<string>, consequent array<string>, confidence double, lift double")
    assert E.top_recommendations(baskets, rules, n_rules=1).collect() == []


def test_split_is_disjoint_complete_and_stable(spark):
    rows = frame(spark, ["ab"] * 200)
    a = B.split_baskets(rows).collect()
    b = B.split_baskets(rows.repartition(7)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert len(a) == 200 and {r["split"] for r in a} == {"train", "test"}


def test_recommend_equals_fpgrowth_transform(spark):
    from pyspark.ml.fpm import FPGrowth
    rnd = random.Random(5)
    train = frame(spark, ["".join(rnd.sample("abcdefg", rnd.randint(2, 5))) for _ in range(50)])
    test = frame(spark, ["".join(rnd.sample("abcdefgh", rnd.randint(1, 4))) for _ in range(30)], "t")
    model = FPGrowth(itemsCol="items", minSupport=0.1, minConfidence=0.3).fit(train)
    want = {r["hash_watcher_id"]: sorted(r["prediction"]) for r in model.transform(test).collect()}
    rules = M.rules_from_itemsets(M.frequent_itemsets(train, 0.1), 50, 0.3)
    got = {r["hash_watcher_id"]: r["prediction"] for r in E.recommend(test, rules).collect()}
    assert got == want


def test_predictions_never_repeat_history_and_hits_imply_coverage(spark):
    rnd = random.Random(9)
    train = frame(spark, ["".join(rnd.sample("abcdefg", rnd.randint(2, 5))) for _ in range(60)])
    rules = M.rules_from_itemsets(M.frequent_itemsets(train, 0.05), 60, 0.2)
    held = B.leave_last_out(frame(spark, ["".join(rnd.sample("abcdefg", rnd.randint(2, 5))) for _ in range(40)], "t"))
    pred = E.recommend(held, rules, items_col="history").collect()
    assert all(not set(r["prediction"]) & set(r["history"]) for r in pred)
    s = E.evaluate(spark.createDataFrame(pred)).first()
    assert s.n_hit <= s.n_covered <= s.n_test


@pytest.mark.parametrize("n_items", [63, 64, 65, 200])
def test_same_recommendations_for_any_number_of_items(spark, n_items):
    draw = random.Random(n_items)
    names = [f"i{k:03d}" for k in range(n_items)]
    rules = {(tuple(sorted(draw.sample(names, draw.choice([1, 2])))), draw.choice(names)) for _ in range(300)}
    rules |= {((names[0],), names[-1]), ((names[-1],), names[0])}
    held = {f"u{k}": sorted(draw.sample(names, 12)) for k in range(20)} | {"first": [names[0]], "last": [names[-1]], "other": ["x"]}
    want = {u: sorted({c for a, c in rules if set(a) <= set(b)} - set(b)) for u, b in held.items()}
    got = E.recommend(spark.createDataFrame(list(held.items()), "hash_watcher_id string, items array<string>"),
                      spark.createDataFrame([(list(a), [c]) for a, c in rules], "antecedent array<string>, consequent array<string>"),
                      item_freq=dict.fromkeys(names, 1))
    assert {r["hash_watcher_id"]: r["prediction"] for r in got.collect()} == want
