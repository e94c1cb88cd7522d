"""Itemsets and rules on golden baskets and against brute-force enumeration."""

import itertools
import math
import random

import pytest

from affinity.operators import mining as M
from affinity.operators import rules as R

GOLDEN = ["abc", "ab", "ab", "ac", "cd", "cd", "be", "abc"]


def baskets(spark, texts):
    return spark.createDataFrame([(f"u{k}", sorted(set(t))) for k, t in enumerate(texts)],
                                 "hash_watcher_id string, items array<string>")


def brute_itemsets(texts, min_support):
    n = len(texts)
    need = math.ceil(min_support * n)
    counts = {}
    for t in texts:
        s = sorted(set(t))
        for k in range(1, len(s) + 1):
            for combo in itertools.combinations(s, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {c: f for c, f in counts.items() if f >= need}


def brute_rules(texts, min_support, min_conf):
    its = brute_itemsets(texts, min_support)
    n = len(texts)
    out = {}
    for s, fs in its.items():
        if len(s) < 2:
            continue
        for c in s:
            a = tuple(x for x in s if x != c)
            conf = fs / its[a]
            if conf >= min_conf:
                out[(a, (c,))] = (conf, conf / (its[(c,)] / n), fs / n, fs)
    return out


def test_golden_itemsets(spark):
    its = {tuple(r["items"]): r["freq"] for r in M.frequent_itemsets(baskets(spark, GOLDEN), 0.25).collect()}
    assert its == {("a",): 5, ("b",): 5, ("c",): 5, ("d",): 2, ("a", "b"): 4, ("a", "c"): 3,
                   ("b", "c"): 2, ("c", "d"): 2, ("a", "b", "c"): 2}


def test_golden_rules_and_order(spark):
    b = baskets(spark, GOLDEN)
    rules = M.rules_from_itemsets(M.frequent_itemsets(b, 0.25), 8, 0.5)
    top = [("".join(r["antecedent"]), r["consequent"][0]) for r in R.top_rules(rules, 10).collect()]
    assert top == [("bc", "a"), ("d", "c"), ("a", "b"), ("b", "a"), ("ac", "b"), ("a", "c"), ("c", "a"), ("ab", "c")]
    q = M.filter_quality_rules(rules, 1.2, 3)
    assert sorted(("".join(r["antecedent"]), r["consequent"][0]) for r in q.collect()) == [("a", "b"), ("b", "a")]
    best = R.best_rule(rules).first()
    assert ("".join(best["antecedent"]), best["consequent"][0], best["support_count"]) == ("bc", "a", 2)


def test_support_threshold_in_doubles(spark):
    texts = ["xy"] * 7 + ["z"] * 93
    its = M.frequent_itemsets(baskets(spark, texts), 0.07).collect()
    assert all(r["freq"] >= 8 for r in its)
    assert ("x",) not in {tuple(r["items"]) for r in its}


@pytest.mark.parametrize("seed", [1, 2])
def test_rules_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    texts = ["".join(rnd.sample("abcdefgh", rnd.randint(1, 6))) for _ in range(60)] + ["", "a", "aa"]
    b = baskets(spark, texts)
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["confidence"], r["lift"], r["support"], r["support_count"])
           for r in M.rules_from_itemsets(M.frequent_itemsets(b, 0.05), len(texts), 0.2).collect()}
    assert got == brute_rules(texts, 0.05, 0.2)


def test_downward_closure(spark):
    rnd = random.Random(7)
    texts = ["".join(rnd.sample("abcdefg", rnd.randint(2, 5))) for _ in range(40)]
    its = {tuple(r["items"]): r["freq"] for r in M.frequent_itemsets(baskets(spark, texts), 0.1).collect()}
    for s, f in its.items():
        for k in range(1, len(s)):
            for sub in itertools.combinations(s, k):
                assert its[sub] >= f


def test_grouped_rules_equal_separate_mining(spark):
    from affinity.operators.grouped import grouped_rules
    rnd = random.Random(3)
    rows = []
    for g, size in (("big", 300), ("small", 20), (None, 35)):
        for k in range(size):
            rows.append((g, f"{g}{k}", sorted(set(rnd.sample("abcdef", rnd.randint(2, 4))))))
    df = spark.createDataFrame(rows, "grp string, hash_watcher_id string, items array<string>")
    got = {(r["grp"], tuple(r["antecedent"]), r["consequent"][0]): (r["confidence"], r["lift"], r["support_count"])
           for r in grouped_rules(df, "grp", 0.05, 0.3).collect()}
    want = {}
    for g in ("big", "small", None):
        sub = df.filter(df.grp.isNull() if g is None else df.grp == g)
        n = sub.count()
        for r in M.rules_from_itemsets(M.frequent_itemsets(sub, 0.05), n, 0.3).collect():
            want[(g, tuple(r["antecedent"]), r["consequent"][0])] = (r["confidence"], r["lift"], r["support_count"])
    assert got == want


def test_ladder_stops_at_first_step_with_rules(spark):
    its, rules, report = M.mine_with_fallback(baskets(spark, GOLDEN), ladder=((0.9, 0.9), (0.25, 0.5)))
    assert [tuple(r) for r in report.collect()] == [(1, 0.9, 0.9, 0, 0, False), (2, 0.25, 0.5, 9, 8, True)]
    assert rules.count() == 8 and {r["attempt"] for r in rules.collect()} == {2}


def test_ladder_without_rules_keeps_last_step(spark):
    its, rules, report = M.mine_with_fallback(baskets(spark, ["a", "b"]), ladder=((0.9, 0.9), (0.5, 0.5)))
    assert [r["used"] for r in report.collect()] == [False, True]
    assert rules.count() == 0
