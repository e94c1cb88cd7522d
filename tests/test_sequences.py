"""Discovery paths against a plain calculation over all orders."""

import datetime as dt
import random
from itertools import combinations

import pytest

from affinity.operators.sequences import discoveries, frequent_paths

SCHEMA = "hash_watcher_id string, category_name string, watched_at timestamp"


def at(minute):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def brute_force(views, baskets, least):
    followed = {}
    for user, items in baskets.items():
        first = {i: min(t for u, j, t in views if u == user and j == i) for i in items}
        for k in range(1, len(items) + 1):
            for path in combinations(sorted(items, key=lambda i: (first[i], i)), k):
                if all(first[a] < first[b] for a, b in zip(path, path[1:])):
                    followed[path] = followed.get(path, 0) + 1
    return {p: (n, n / len(baskets), n / followed[p[:-1]]) for p, n in followed.items() if len(p) > 1 and n >= least}


@pytest.mark.parametrize("least", [3, 12, 500])
def test_equals_brute_force(spark, least):
    draw = random.Random(3)
    # Made-up views; few distinct minutes, so that many discoveries have the same time.
    views = [(f"w{u}", i, draw.randrange(6)) for u in range(80) for i in draw.sample("abcdefg", draw.randint(2, 7)) for _ in range(2)]
    baskets = {}
    for user, item, _ in views:
        if item != "g":  # seen, but in no basket
            baskets.setdefault(user, set()).add(item)
    log = spark.createDataFrame([(u, i, at(t)) for u, i, t in views], SCHEMA).repartition(4)
    table = spark.createDataFrame([(u, sorted(b)) for u, b in baskets.items()], "hash_watcher_id string, items array<string>")
    got = frequent_paths(discoveries(log, table), len(baskets), least).collect()
    wanted = brute_force(views, baskets, least)
    assert len(got) == len(wanted) and {tuple(r["path"]): tuple(r)[1:] for r in got} == wanted
    assert least > 3 or any(len(p) >= 3 for p in wanted)


def test_no_baskets(spark):
    log, table = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "hash_watcher_id string, items array<string>")
    assert frequent_paths(discoveries(log, table), 0, 1).count() == 0
