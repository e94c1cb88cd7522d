"""Confirmed rules against exact counts and fractions, on made-up baskets."""

import random
from fractions import Fraction
from math import comb

import pytest
from affinity.operators.significance import chance_of_overlap, confirmed_rules


def exact(n, a, b, least):
    return Fraction(sum(comb(b, k) * comb(n - b, a - k) for k in range(least, min(a, b) + 1)), comb(n, a))


def test_chance_equals_fractions():
    draw = random.Random(0)
    for _ in range(1_000):
        n = draw.choice([1, 5, 30, 200])
        a, b = draw.randint(0, n), draw.randint(0, n)
        least = draw.randint(0, min(a, b))
        assert chance_of_overlap(n, a, b, least) == pytest.approx(float(exact(n, a, b, least)), rel=1e-8, abs=1e-300)
    # Many terms on either side of the most likely number.
    for least in (1_460, 1_500, 1_560):
        assert chance_of_overlap(6_000, 3_000, 3_000, least) == pytest.approx(float(exact(6_000, 3_000, 3_000, least)), rel=1e-8)


def test_rules_equal_plain_calculation(spark):
    draw = random.Random(1)
    baskets = []
    for i in range(300):
        items = set(draw.sample("abcdefgh", draw.randint(1, 4)))
        if "a" in items and draw.random() < 0.6:
            items.add("b")
        baskets.append((f"w{i}", sorted(items)))
    rules = [(sorted(x), [c], 0.5, 1.0) for x in ["a", "b", "c", "d", "ac", "ad", "ef", "zz", "g"] for x in [set(x)] for c in "abcdefgz" if c not in x]
    p = {}
    for ante, (c,), *_ in rules:
        has = [set(ante) <= set(b) for _, b in baskets]
        k = sum(h and c in b for h, (_, b) in zip(has, baskets))
        p[tuple(ante), c] = k, float(exact(300, sum(has), sum(c in b for _, b in baskets), k))
    every = sorted(x for _, x in p.values())
    q = {r: min(len(rules) * t / sum(x <= t * (1 + 1e-12) for x in every) for t in every if t >= x) for r, (_, x) in p.items()}
    wanted = {r: (p[r][0], p[r][1], v) for r, v in q.items() if v <= 0.05}
    table = spark.createDataFrame(rules, "antecedent array<string>, consequent array<string>, confidence double, lift double")
    log = spark.createDataFrame(baskets, "hash_watcher_id string, items array<string>")
    for freq in (None, dict.fromkeys("abcdefghz", 1)):
        got = {(tuple(r["antecedent"]), r["consequent"][0]): (r["test_count"], r["p_value"], r["q_value"])
               for r in confirmed_rules(table, log, freq).collect()}
        assert 2 <= len(got) < len(rules) / 2 and got.keys() == wanted.keys()
        assert all(got[r] == pytest.approx(wanted[r], rel=1e-8) for r in wanted)
    assert confirmed_rules(table, log.limit(0)).count() == 0
