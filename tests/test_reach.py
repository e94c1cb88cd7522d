"""Estimates at every level against exact counts, and upkeep as rows arrive."""

import datetime as dt
import random
from itertools import product

from affinity.plans.reach import add_new_rows, reach, reach_sketches


def at(hours):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def test_levels_and_new_rows(spark, tmp_path):
    draw = random.Random(2)
    # Made-up views in order of arrival.
    rows = [(draw.choice([f" w{draw.randrange(3000)}", None, "  "] if draw.random() < 0.1 else [f"w{draw.randrange(3000)}"]),
             draw.choice(["web", "Web", "", None]), draw.choice(["fr", None]), at(draw.randrange(100)), at(200 + i / 60)) for i in range(20_000)]
    log = spark.createDataFrame(rows, "hash_watcher_id string, platform string, country string, watched_at timestamp, ingested_at timestamp")
    exact = {}
    for u, p, c, t, _ in rows:
        if u and u.strip():
            for keep in product((True, False), repeat=3):
                key = tuple(v if k else None for k, v in zip(keep, (t.date(), "Unknown" if p is None else p, "Unknown" if c is None else c)))
                exact.setdefault(key, set()).add(u.strip())
    early = log.where("ingested_at < timestamp '2026-03-12 00:00:00+00'")
    first = add_new_rows(spark, early, f"{tmp_path}/r").count()
    both = add_new_rows(spark, log, f"{tmp_path}/r")
    assert both.count() > first and add_new_rows(spark, log, f"{tmp_path}/r").count() == both.count()
    got = {tuple(r)[:3]: r["n_watchers_approx"] for r in reach(both).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(own)) <= max(2, 0.1 * len(own)) for k, own in exact.items())
    assert reach(reach_sketches(log.limit(0))).count() == 0
