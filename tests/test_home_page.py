"""Unseen videos and the backtest against plain calculations on made-up views."""

import random
from collections import Counter

from affinity.plans.backtest import backtest
from affinity.plans.home_page import videos_to_watch
from affinity.plans.store import publish, published


def test_videos_to_watch(spark):
    draw = random.Random(9)
    category = {v: draw.choice(["Film ", "film", "sport", None]) for v in range(1, 120)}
    rows = [(f" w{u}", draw.randint(1, 130)) for u in range(40) for _ in range(draw.randint(1, 25))]
    # One watcher has seen nearly everything, another exactly the most watched ones.
    rows += [("all", v) for v in range(1, 118)] + [(None, 3), ("  ", 3), ("w1", None)]
    seen = {(u.strip(), v) for u, v in rows if u and u.strip() and v}
    n = Counter(v for _, v in seen)
    order = {c: [v for v in sorted(n, key=lambda v: (-n[v], v)) if (category.get(v) or "").strip().lower() == c] for c in ("film", "sport")}
    rows += [("top", v) for v in order["film"][:7]]
    seen |= {("top", v) for v in order["film"][:7]}
    n = Counter(v for _, v in seen)
    recommended = [(u, k, c) for u in ("all", "top", "new", "w1", "w2", "w3") for k, c in ((1, "film"), (2, "sport"), (3, "none"))]
    wanted = set()
    for u, k, c in recommended:
        own = [v for v in sorted(n, key=lambda v: (-n[v], v)) if (category.get(v) or "").strip().lower() == c and (u, v) not in seen]
        wanted |= {(u, k, i + 1, c, v, f"t{v}", n[v]) for i, v in enumerate(own[:5])}
    got = videos_to_watch(spark.createDataFrame(recommended, "hash_watcher_id string, rank int, category_name string"),
                          spark.createDataFrame(rows, "hash_watcher_id string, video_id bigint").repartition(5),
                          spark.createDataFrame([(v, f"t{v}", c) for v, c in category.items()], "video_id bigint, title string, category_name string"))
    got = list(map(tuple, got.collect()))
    assert len(got) == len(set(got)) and set(got) == wanted


def test_recommended_categories_are_computed_once(spark):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch

    # Made-up watchers who are all recommended films.
    kind = "hash_watcher_id string, rank int, category_name string"
    recommended = spark.createDataFrame([(f"w{i}", 1, "film") for i in range(20)], kind).mapInPandas(count, kind)
    log = spark.createDataFrame([(f"w{i}", i % 4) for i in range(20)], "hash_watcher_id string, video_id bigint")
    videos = spark.createDataFrame([(v, f"t{v}", "film") for v in range(4)], "video_id bigint, title string, category_name string")
    assert videos_to_watch(recommended, log, videos).count() == 20 * 3 and made.value == 20


def test_published_table_is_replaced(spark):
    publish(spark, "numbers", spark.range(3))
    publish(spark, "numbers", spark.range(5, 7))
    assert sorted(r[0] for r in published(spark, "numbers").collect()) == [5, 6]


def test_backtest_by_hand(spark):
    # 40 watchers of a and b, 40 of c and d, 25 of e and f. Rules: a <-> b, c <-> d (25 baskets aren't enough for e and f).
    baskets = [(f"ab{i}", ["a", "b"]) for i in range(40)] + [(f"cd{i}", ["c", "d"]) for i in range(40)] + [(f"ef{i}", ["e", "f"]) for i in range(25)]
    baskets += [("x", ["a", "e"]), ("y", ["c", "f"]), ("z", ["e", "f", "z"])]
    # x turns to b: the rule a -> b hits, and so does popularity (a 41, c 41, b 40, d 40 ...: c, b, d for x).
    # y turns to e: rules give d, popularity a, b, d; both miss. z gets nothing from rules. ab0 turns to nothing new.
    later = [("x", "b"), ("y", "e"), ("z", "a"), ("ab0", "a"), ("cd0", "unheard"), ("stranger", "a")]
    got = {r["method"]: tuple(r)[1:] for r in backtest(
        spark.createDataFrame(baskets, "hash_watcher_id string, items array<string>"),
        spark.createDataFrame(later, "hash_watcher_id string, category_name string")).collect()}
    assert got == {"rules": (3, 2, 1, 2 / 3, 1 / 3), "popular": (3, 3, 2, 1.0, 2 / 3)}
    none = backtest(spark.createDataFrame([], "hash_watcher_id string, items array<string>"), spark.createDataFrame(later, "hash_watcher_id string, category_name string"))
    assert sorted(map(tuple, none.collect())) == [("popular", 0, 0, 0, 0.0, 0.0), ("rules", 0, 0, 0, 0.0, 0.0)]
