"""Streaming jobs on a small stream built here: final results equal batch results,
and a restart neither loses nor double-counts rows."""

import datetime as dt
import os
import tempfile

from affinity.operators import cleaning as C
from affinity.streaming import jobs as S

SCHEMA = ("view_id bigint, hash_watcher_id string, category_name string, watched_at timestamp, "
          "ingested_at timestamp")


def ts(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


# Made-up views in three arrival files; the third repeats a view and holds a late row.
FILES = [
    [(1, "u1", "Movies", ts(1), ts(1)), (2, "u2", "Kids", ts(1, 1), ts(1, 1)), (3, None, "Kids", ts(1, 2), ts(1, 2))],
    [(4, "u1", "sports", ts(2), ts(2)), (5, " u2", "KIDS ", ts(2, 1), ts(2, 1)), (6, "u3", "N/A", ts(2, 2), ts(2, 2))],
    [(7, "u3", "News", ts(3), ts(3)), (7, "u3", "News", ts(3), ts(3)), (8, "u1", "News", ts(1, 5), ts(3, 1))],
]


def source(spark, files):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_basket_stream_equals_batch_and_survives_restart(spark):
    src = source(spark, FILES[:2])
    root = tempfile.mkdtemp(prefix="stream-")
    table = S.VersionedTable(spark, root, "baskets")
    run(S.basket_build_stream(stream(spark, src), os.path.join(root, "_ck"), table))
    # more data arrives after a stop; the restarted query continues from its checkpoint
    spark.createDataFrame(FILES[2], SCHEMA).coalesce(1).write.mode("append").parquet(src)
    run(S.basket_build_stream(stream(spark, src), os.path.join(root, "_ck"), S.VersionedTable(spark, root, "baskets")))
    got = {r[0]: (r[1], r[2]) for r in S.VersionedTable(spark, root, "baskets").current().collect()}
    assert got == {"u1": (["movies", "news", "sports"], 3), "u2": (["kids"], 2), "u3": (["news"], 2)}


def test_each_batch_of_baskets_is_computed_once(spark):
    src, root = source(spark, FILES), tempfile.mkdtemp(prefix="stream-")
    query = S.basket_build_stream(stream(spark, src), os.path.join(root, "_ck"), S.VersionedTable(spark, root, "baskets"))
    run(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 9


def test_recommendations_stream_computes_each_batch_once(spark):
    src, root = source(spark, FILES), tempfile.mkdtemp(prefix="stream-")
    table = S.VersionedTable(spark, root, "recommendations")
    rules = spark.createDataFrame([(["kids"], ["film"]), (["movies", "sports"], ["kids"]), (["news"], ["sports"])],
                                  "antecedent array<string>, consequent array<string>")
    query = S.recommendations_stream(stream(spark, src), rules, os.path.join(root, "_ck"), table)
    run(query)
    assert {r[0]: r["recommendations"] for r in table.current().collect()} == {"u1": ["kids"], "u2": ["film"], "u3": ["sports"]}
    assert sum(p["numInputRows"] for p in query.recentProgress) == 9


def test_audit_and_counts_streams(spark):
    src = source(spark, FILES)
    root = tempfile.mkdtemp(prefix="stream-")
    audit = S.VersionedTable(spark, root, "audit")
    run(S.invalid_row_audit_stream(stream(spark, src), os.path.join(root, "_a"), audit))
    batch = spark.read.parquet(src)
    assert audit.current().collect() == C.invalid_row_audit(batch).collect()
    counts = S.VersionedTable(spark, root, "counts")
    run(S.category_user_counts_stream(stream(spark, src), os.path.join(root, "_c"), counts))
    assert sorted(map(tuple, counts.current().collect())) == [("kids", 1), ("movies", 1), ("news", 2), ("sports", 1)]


def test_dedupe_stream_emits_each_view_once(spark):
    src = source(spark, FILES)
    root = tempfile.mkdtemp(prefix="stream-")
    out = os.path.join(root, "views")
    run(S.view_dedupe_stream(stream(spark, src), os.path.join(root, "_d"), out))
    run(S.view_dedupe_stream(stream(spark, src), os.path.join(root, "_d"), out))
    ids = sorted(r[0] for r in spark.read.parquet(out).select("view_id").collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8]


def test_sessions_stream_joins_views_before_they_are_sent_to_one_task(spark, capsys):
    # Made-up views of one watcher, a minute apart.
    views = [(i, "u1", "Movies", ts(1) + dt.timedelta(minutes=i), ts(1) + dt.timedelta(minutes=i)) for i in range(400)]
    later = [(1000, "u2", "Kids", ts(28), ts(28))]
    src, root = source(spark, [views, later]), tempfile.mkdtemp(prefix="stream-")
    setting = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(setting)
    query = S.sessions_stream(stream(spark, src), os.path.join(root, "_ck"), os.path.join(root, "out"))
    run(query)
    assert spark.conf.get(setting) == before
    got = [tuple(r) for r in spark.read.parquet(os.path.join(root, "out")).select("hash_watcher_id", "n_views", "categories").collect()]
    assert got == [("u1", 400, ["movies"])]
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    sent = plan.index("Exchange hashpartitioning(hash_watcher_id")
    assert "MergingSessions" in plan[:sent] and "MergingSessions" in plan[sent:]


def test_hourly_stream_keeps_its_small_state_in_few_partitions(spark):
    src, root = source(spark, FILES), tempfile.mkdtemp(prefix="stream-")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = S.hourly_category_views_stream(stream(spark, src), os.path.join(root, "_ck"), os.path.join(root, "out"))
    run(query)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before == "8"
    assert {o["numShufflePartitions"] for p in query.recentProgress for o in p["stateOperators"]} == {4}
    got = spark.read.parquet(os.path.join(root, "out")).select("window_start", "category_name", "n_views").collect()
    assert {(r[1], r[2]) for r in got} == {("movies", 1), ("kids", 1), ("sports", 1), ("news", 1)}


def test_counts_stream_keeps_only_pairs_as_state_and_survives_a_restart(spark):
    src, root = source(spark, FILES[:2]), tempfile.mkdtemp(prefix="stream-")
    for more in (FILES[2], FILES[0], []):
        query = S.category_user_counts_stream(stream(spark, src), os.path.join(root, "_c"), S.VersionedTable(spark, root, "counts"))
        run(query)
        assert {len(p["stateOperators"]) for p in query.recentProgress if p["numInputRows"]} == {1}
        spark.createDataFrame(more, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    counts = S.VersionedTable(spark, root, "counts").current()
    assert sorted(map(tuple, counts.collect())) == [("kids", 1), ("movies", 1), ("news", 2), ("sports", 1)]
