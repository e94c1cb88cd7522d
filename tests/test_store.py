"""Stored stages: commits, reuse, partial writes and resumed runs."""

import os
import tempfile


from affinity.plans.store import StageStore


def test_commit_and_reuse(spark):
    root = tempfile.mkdtemp(prefix="store-")
    s = StageStore(spark, root)
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    assert s.table("t", build).count() == 5
    assert StageStore(spark, root).table("t", build).count() == 5
    assert len(calls) == 1


def test_uncommitted_attempt_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="store-")
    spark.range(3).write.parquet(os.path.join(root, "t", "attempt-partial"))
    s = StageStore(spark, root)
    assert not s.done("t")
    assert s.table("t", lambda: spark.range(7)).count() == 7


def test_latest_commit_wins(spark):
    root = tempfile.mkdtemp(prefix="store-")
    s = StageStore(spark, root)
    s.write("t", spark.range(2))
    s.write("t", spark.range(4))
    assert StageStore(spark, root).read("t").count() == 4
    s.commit("v", None, {"x": 1})
    assert StageStore(spark, root).meta("v") == {"x": 1}


def test_resumed_run_equals_fresh_run(spark, sf001):
    from affinity.plans.staged_run import AffinityRun
    from affinity.plans.jobs import watch_log
    log = watch_log(spark, sf001)
    root = tempfile.mkdtemp(prefix="run-")
    first = AffinityRun(spark, log, root=root)
    first.clean_pairs
    first.baskets
    resumed = AffinityRun(spark, log, root=root).run().collect()
    fresh = AffinityRun(spark, log, root=tempfile.mkdtemp(prefix="run-")).run().collect()
    assert resumed == fresh
    again = AffinityRun(spark, log, root=root)
    assert again.run().collect() == fresh
    assert again.store.done("clean_pairs")
