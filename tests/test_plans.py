"""Plan checks: no Python in the hot path, no cartesian products, filters reach the scan."""

import pytest

from affinity.plans import jobs


def plan_text(df):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["valid_rows", "distinct_pairs", "category_normalization_map", "late_row_report",
                                  "catalog_category_baskets", "approx_category_reach", "invalid_rows_quarantine"])
def test_no_python_udf_or_cartesian(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_scan_reads_only_key_columns(spark, sf001):
    df = jobs.watch_log(spark, sf001)
    from affinity.operators import cleaning as C
    text = plan_text(C.distinct_pairs(C.valid_rows(df)))
    assert "ReadSchema: struct<hash_watcher_id:string,category_name:string>" in text
    assert "PushedFilters: [IsNotNull(hash_watcher_id), IsNotNull(category_name)" in text


def test_day_batch_pushes_range_into_scan(spark, sf001):
    import datetime as dt
    from affinity.plans.incremental import day_batch
    text = plan_text(day_batch(jobs.watch_log(spark, sf001), dt.date(2026, 3, 5)))
    assert "GreaterThanOrEqual(ingested_at" in text and "LessThan(ingested_at" in text
