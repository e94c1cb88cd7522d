import random

import pytest

from affinity.operators.recommend import top_recommendations
from affinity.operators.significance import confirmed_rules


@pytest.fixture(scope="module")
def made_up(spark):
    """Baskets with some empty or unknown items and rules of one to three items, drawn at random."""
    draw = random.Random(5)
    items = [f"i{n}" for n in range(12)]
    baskets = [(f"w{u}", sorted(draw.sample([*items, "unknown"], draw.randrange(9)))) for u in range(300)]
    keys = {(tuple(sorted(draw.sample(items[:9], draw.randrange(1, 4)))), draw.choice(items)) for _ in range(150)}
    rules = [(list(a), [c], draw.randrange(1, 9) / 10, draw.randrange(1, 5) / 2) for a, c in sorted(keys) if c not in a]
    return (spark.createDataFrame(baskets, "hash_watcher_id string, items array<string>"),
            spark.createDataFrame(rules, "antecedent array<string>, consequent array<string>, confidence double, lift double"))


def test_top_items_of_few_rules_equal_those_of_many(spark, made_up):
    baskets, rules = made_up
    few = top_recommendations(baskets, rules, n_rules=rules.count())
    many = top_recommendations(baskets, rules, n_rules=rules.count(), max_broadcast_rules=0)
    assert few.schema.simpleString() == many.schema.simpleString()
    assert sorted(few.collect()) == sorted(many.collect()) and few.count() > 300
    assert "Join" not in few._jdf.queryExecution().toString()  # no row for each rule that a basket holds


def test_few_confirmed_rules_equal_many(spark, made_up):
    baskets, rules = made_up
    few, many = (confirmed_rules(rules, baskets, most_false=1.0, max_broadcast_rules=n).collect() for n in (500_000, 0))
    assert sorted(few) == sorted(many) and len(few) > 50
