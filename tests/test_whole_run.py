"""Whole runs over a made-up log that keeps baskets, unlike the smallest tables."""

import random

import pytest

from affinity.plans import jobs

TOPICS = ["film", "sport", "cooking", "travel", "music", "garden"]


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    draw = random.Random(11)
    rows = []
    for u in range(400):
        own = {"news"} if draw.random() < 0.9 else set()
        first = draw.randrange(3) * 2
        own |= {TOPICS[first], TOPICS[first + 1]} if draw.random() < 0.7 else set(draw.sample(TOPICS, 2))
        rows += [(f"w{u}", c) for c in own] * 2
    rows += [("crawler", c) for c in ["news", *TOPICS]] * 5 + [(None, "film"), ("w1", "n/a")]
    folder = str(tmp_path_factory.mktemp("log"))
    spark.createDataFrame(rows, "hash_watcher_id string, category_name string").write.parquet(f"{folder}/watch_log.parquet")
    return folder


def test_run_and_resumed_run_agree(spark, log_dir):
    first = jobs.watch_log_affinity_run(spark, log_dir).first()
    assert first["n_baskets"] > 300 and first["n_quality_rules"] >= 6 and 0 < first["hit_rate"] <= first["coverage"] <= 1
    jobs._RUNS.clear()
    assert jobs.affinity_run_resume(spark, log_dir).first() == first


def test_original_choices(spark, log_dir):
    r = jobs.original_choices_affinity_run(spark, log_dir).first()
    counts = [n for _, n in jobs.watcher_category_counts(spark, log_dir).collect()]
    assert r["cutoff"] in (3.0, 4.0, 7.0) and r["n_baskets_all"] == sum(n <= r["cutoff"] for n in counts)
    assert r["n_train"] + r["n_test"] == r["n_baskets"] <= r["n_baskets_all"]
    assert abs(r["n_test"] - 0.2 * r["n_baskets"]) <= 3 * (0.16 * r["n_baskets"]) ** 0.5 + 1
    assert r["n_quality_rules"] <= r["n_raw_rules"] and 0 <= r["hit_rate"] <= r["coverage"] <= 1


def test_original_choices_drop_the_most_active_watcher(spark, log_dir):
    most = max(n for _, n in jobs.watcher_category_counts(spark, log_dir).collect())
    assert jobs.original_choices_affinity_run(spark, log_dir).first()["cutoff"] < most


def test_daily_table_goes_on_when_files_change(spark, tmp_path):
    path, schema = f"{tmp_path}/watch_log.parquet", "hash_watcher_id string, category_name string, ingested_at timestamp, view_id long"
    day = lambda d, rows: spark.createDataFrame([(u, c, i) for i, (u, c) in enumerate(rows)], "hash_watcher_id string, category_name string, view_id long").selectExpr(
        "hash_watcher_id", "category_name", f"timestamp '2026-03-0{d} 10:00:00+00' as ingested_at", "view_id").to(spark.createDataFrame([], schema).schema)
    day(1, [("a", "film"), ("b", "sport")]).write.parquet(path)
    assert jobs.basket_table_daily_upsert(spark, str(tmp_path)).count() == 2
    day(2, [("a", "music"), ("c", "film")]).write.mode("append").parquet(path)
    got = {r[0]: (r["items"], r["first_day"].day, r["last_changed_day"].day) for r in jobs.basket_table_daily_upsert(spark, str(tmp_path)).collect()}
    assert got == {"a": (["film", "music"], 1, 2), "b": (["sport"], 1, 1), "c": (["film"], 2, 2)}
