import random
from itertools import combinations

from affinity.operators.redundancy import shortest_rules

SCHEMA = "antecedent array<string>, consequent array<string>, confidence double"


def test_fewer_rules_recommend_the_same(spark):
    draw = random.Random(7)
    rules = {(a, c) for c in "abcdef" for k in (1, 2, 3, 4) for a in combinations("abcdefgh", k) if c not in a and draw.random() < (0.1, 0.15, 0.3, 0.4)[k - 1]}
    table = spark.createDataFrame([(list(a), [c], draw.random()) for a, c in rules], SCHEMA)
    kept = {(tuple(r["antecedent"]), r["consequent"][0]) for r in shortest_rules(table).collect()}
    assert kept == {(a, c) for a, c in rules if not any(c == d and set(b) < set(a) for b, d in rules)}
    assert len(kept) < len(rules) / 2 and {len(a) for a, _ in kept} >= {1, 2, 3}
    for k in range(9):
        for items in combinations("abcdefgh", k):
            given = lambda some: {c for a, c in some if set(a) <= set(items)}
            assert given(kept) == given(rules)


def test_no_rules_and_no_short_ones(spark):
    assert shortest_rules(spark.createDataFrame([], SCHEMA)).count() == 0
    assert shortest_rules(spark.createDataFrame([(["a", "b"], ["c"], 0.5), (["a", "b", "d"], ["c"], 0.5)], SCHEMA)).count() == 1
