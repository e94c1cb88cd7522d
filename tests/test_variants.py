"""Mining variants on rows built here: videos and retail orders."""

import random
from collections import Counter

from affinity.operators import mining as M
from affinity.operators.grouped import grouped_rules
from affinity.operators.pairs import pair_lift
from affinity.plans import jobs
from affinity.plans.variants import mine_pairs, order_brand_rules, video_pair_rules

from test_mining import brute_rules


def test_video_pairs_keep_every_watcher(spark):
    rnd = random.Random(4)
    # Made-up views: 60 watchers of a few videos, a kiosk that plays all of them, a video
    # missing from the catalogue, blank and NULL watcher ids, repeated views.
    rows = [(f"w{k}", v) for k in range(60) for v in rnd.sample(range(1, 300), rnd.randint(1, 9))]
    rows += [("kiosk", v) for v in range(1, 300)] + rows[:50] + [("w1", 999), ("  ", 1), (None, 2), (" w2", None), (" w3 ", 5)]
    log = spark.createDataFrame(rows, "hash_watcher_id string, video_id bigint")
    videos = spark.createDataFrame([(v,) for v in range(1, 300)], "video_id bigint")
    baskets = {}
    for u, v in rows:
        if u and u.strip() and v and v < 300:
            baskets.setdefault(u.strip(), set()).add(v)
    baskets = [b for b in baskets.values() if len(b) >= 2]
    n, one, two = len(baskets), Counter(), Counter()
    for b in baskets:
        one.update(b)
        two.update((x, y) for x in b for y in b if x != y)
    want = {k: (c / one[k[0]], c / one[k[0]] / (one[k[1]] / n), c / n, c) for k, c in two.items() if c / one[k[0]] >= 0.1}
    got = {(r["video_id"], r["recommended_video_id"]): tuple(r)[2:] for r in video_pair_rules(log, videos).collect()}
    assert got == want


def test_pair_lift_of_thousands_of_items(spark):
    rnd = random.Random(5)
    baskets = [[f"c{i}" for i in range(k, 5000, 97)] for k in range(97)] + [[f"c{rnd.randrange(5000)}" for _ in range(5)]]
    got = {(r[0], r[1]): r["n_ab"] for r in pair_lift(spark.createDataFrame([(b,) for b in baskets], "items array<string>")).collect()}
    assert got == Counter((x, y) for b in baskets for x in set(b) for y in set(b) if x < y)


def test_groups_mined_at_the_wanted_count_give_the_same_rules(spark):
    rnd = random.Random(6)
    rows = [(g, [c for c in "abcdefgh" if rnd.random() < 0.4]) for g, n in (("x", 200), (None, 90), ("tiny", 12)) for _ in range(n)]
    baskets = spark.createDataFrame(rows, "g string, items array<string>")
    low, high = (grouped_rules(baskets, "g", 0.001, 0.1, c).where("support_count >= 20") for c in (1, 20))
    assert low.count() > 20 and low.exceptAll(high).count() == 0 and high.exceptAll(low).count() == 0


def test_replaced_input_is_read_afresh(spark, tmp_path):
    path = f"{tmp_path}/watch_log.parquet"
    for n in (3, 5):
        rows = [(None, "film")] * n + [("w", "film")]
        spark.createDataFrame(rows, "hash_watcher_id string, category_name string").coalesce(1).toPandas().to_parquet(path)
        assert jobs.invalid_row_audit(spark, str(tmp_path)).first()["null_watcher"] == n


def test_order_brand_rules(spark):
    lineitem = spark.createDataFrame(
        [(1, 10), (1, 11), (1, 10), (2, 11), (2, 12), (3, 10), (3, 12), (3, 13), (4, 13), (5, 10), (5, 11)],
        "l_orderkey bigint, l_partkey bigint")
    part = spark.createDataFrame([(10, "Brand#1"), (11, " brand#2"), (12, "BRAND#3"), (13, None)],
                                 "p_partkey bigint, p_brand string")
    got = {(tuple(r["antecedent"]), r["consequent"][0]): r["support_count"] for r in order_brand_rules(lineitem, part).collect()}
    baskets = [["brand#1", "brand#2"], ["brand#2", "brand#3"], ["brand#1", "brand#3"], ["brand#1", "brand#2"]]
    want = {(a, c[0]): v[3] for (a, c), v in brute_rules(baskets, 0.001, 0.10).items()}
    assert got == want


def test_mine_pairs_prunes_rare_items_without_changing_rules(spark):
    rnd = random.Random(8)
    rows = [(f"u{k}", rnd.choice("abcdefghijklmnop")) for k in range(300) for _ in range(3)]
    pairs = spark.createDataFrame(rows, "u string, item string").distinct()
    got = {(tuple(r["antecedent"]), r["consequent"][0]): r["support_count"]
           for r in mine_pairs(pairs, "u", "item", 0.05, 0.1).collect()}
    baskets = {}
    for u, i in set(rows):
        baskets.setdefault(u, set()).add(i)
    kept = [sorted(b) for b in baskets.values() if len(b) >= 2]
    want = {(a, c[0]): v[3] for (a, c), v in brute_rules(kept, 0.05, 0.1).items()}
    assert got == want
