"""Day-by-day maintenance of the basket and pair tables on rows built here."""

import datetime as dt
import glob
import random
import tempfile

from affinity.plans.incremental import daily_basket_upsert, daily_pair_append

SCHEMA = "view_id bigint, hash_watcher_id string, category_name string, ingested_at timestamp"


def ts(day, hour=12):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


# Made-up views over three ingest days, with a repeat, a late duplicate and bad rows.
ROWS = [
    (1, "u1", "Movies", ts(1)), (2, "u1", "Sports", ts(1, 13)), (3, " u1", "movies ", ts(2)),
    (4, "u2", "Kids", ts(2)), (5, "u1", "News", ts(3)), (6, "u1", "News", ts(3)),
    (7, None, "Kids", ts(3)), (8, "u3", "N/A", ts(3)), (9, "u2", "kids", ts(3, 1)),
]


def log(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_upsert_table_and_idempotent_rerun(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    got = {r[0]: (r[1], r[2], r[3]) for r in daily_basket_upsert(spark, log(spark), root).collect()}
    d = lambda k: dt.date(2026, 3, k)
    assert got == {"u1": (["movies", "news", "sports"], d(1), d(3)), "u2": (["kids"], d(2), d(2))}
    again = {r[0]: (r[1], r[2], r[3]) for r in daily_basket_upsert(spark, log(spark), root).collect()}
    assert again == got


def test_upsert_resumes_after_a_stop(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    days = [dt.date(2026, 3, k) for k in (1, 2, 3)]
    daily_basket_upsert(spark, log(spark), root, days=days[:2])
    resumed = sorted(map(tuple, daily_basket_upsert(spark, log(spark), root).collect()), key=repr)
    fresh = sorted(map(tuple, daily_basket_upsert(spark, log(spark), tempfile.mkdtemp(prefix="upsert-")).collect()), key=repr)
    assert resumed == fresh


def test_pair_append(spark):
    root = tempfile.mkdtemp(prefix="pairs-")
    got = sorted(map(tuple, daily_pair_append(spark, log(spark), root).collect()))
    d = lambda k: dt.date(2026, 3, k)
    assert got == [("u1", "movies", d(1), 1), ("u1", "news", d(3), 5), ("u1", "sports", d(1), 2), ("u2", "kids", d(2), 4)]
    assert sorted(map(tuple, daily_pair_append(spark, log(spark), root).collect())) == got


def many_days(spark):
    draw = random.Random(4)
    # Made-up views of a few watchers over twelve days.
    return spark.createDataFrame([(n, f"u{draw.randint(1, 9)}", draw.choice(["Kids", "news", "Sports", "film", "music"]),
                                   ts(draw.randint(1, 12), draw.randint(0, 23))) for n in range(120)], SCHEMA)


def alone_and_together(spark, update):
    """The table after merging each day in a run of its own, and after one run for all days, with the latter's folder."""
    alone, together = tempfile.mkdtemp(prefix="alone-"), tempfile.mkdtemp(prefix="together-")
    for day in range(1, 13):
        one = update(spark, many_days(spark), alone, days=[dt.date(2026, 3, day)])
    return sorted(map(tuple, one.collect())), sorted(map(tuple, update(spark, many_days(spark), together).collect())), together


def test_pairs_of_days_due_together_are_appended_at_once(spark):
    one, all_days, root = alone_and_together(spark, daily_pair_append)
    assert one == all_days and len({r[2] for r in one}) > 3
    assert len(glob.glob(f"{root}/pairs/*")) == 1


def test_baskets_of_days_due_together_are_merged_at_once(spark):
    one, all_days, root = alone_and_together(spark, daily_basket_upsert)
    assert one == all_days and len({r[3] for r in one}) > 3
    assert len(glob.glob(f"{root}/baskets/attempt-*")) == 1
