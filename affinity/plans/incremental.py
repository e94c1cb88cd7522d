"""Daily incremental maintenance of stored tables.

The log is taken in batches by UTC date of ``ingested_at``. A batch reads only its
own days (a range filter Spark pushes into the Parquet scan), is merged into the stored
table, and the merge is committed together with the days it covers. Normally one day is
due; after a longer break up to a month is merged at once, with the same result as day by
day, as the whole table would otherwise be read again for each day. A rerun skips
committed days, and merging a day twice changes nothing, so a stopped job resumes at
the first uncommitted day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.keys import utc_date
from affinity.operators.cleaning import valid_rows
from affinity.plans.store import StageStore

USER, ITEM = "hash_watcher_id", "category_name"
BASKETS = f"{USER} string, items array<string>, first_day date, last_changed_day date"
PAIRS = f"{USER} string, {ITEM} string, first_day date, first_view_id bigint"
DAYS_AT_ONCE = 31


def ingest_days(log: DataFrame, arrival_col: str = "ingested_at") -> list[dt.date]:
    """The distinct UTC arrival dates, in order; one value per calendar day."""
    return [r[0] for r in log.select(utc_date(arrival_col).alias("d")).distinct().orderBy("d").collect()]


def day_batch(log: DataFrame, day: dt.date, arrival_col: str = "ingested_at", last: dt.date | None = None) -> DataFrame:
    """The rows that arrived on ``day`` (UTC), or from ``day`` to ``last``."""
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(last or day, dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    return log.filter((F.col(arrival_col) >= F.lit(start)) & (F.col(arrival_col) < F.lit(end)))


def days_batch(log: DataFrame, days: list[dt.date], arrival_col: str = "ingested_at") -> DataFrame:
    """The rows that arrived on any of ``days``, with their ``day``."""
    rows = day_batch(log, min(days), arrival_col, max(days))
    return rows.withColumn("day", utc_date(arrival_col)).filter(F.col("day").isin(days))


def due_together(days: list[dt.date], done) -> list[list[dt.date]]:
    """The days not in ``done``, in groups of at most ``DAYS_AT_ONCE`` that are merged and committed together."""
    due = [d for d in days if d.isoformat() not in done]
    return [due[k:k + DAYS_AT_ONCE] for k in range(0, len(due), DAYS_AT_ONCE)]


# ---- basket table, merged day by day --------------------------------------------------
def merge_basket_days(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge the valid rows of one or more days into the basket table, with the result of merging one day after the
    other: new users are inserted, known users get the union of their items, and ``last_changed_day`` moves to the last
    day that brings an item the user did not have before."""
    new = (valid_rows(batch).groupBy(USER, ITEM).agg(F.min("day").alias("day"))
           .groupBy(USER).agg(F.collect_list(F.struct("day", F.col(ITEM).alias("item"))).alias("_new")))
    if stored is None:
        stored = batch.sparkSession.createDataFrame([], BASKETS)
    items = F.coalesce("items", F.array().cast("array<string>"))
    added = F.filter(F.coalesce("_new", F.array().cast("array<struct<day:date,item:string>>")),
                     lambda x: ~F.array_contains(F.col("_had"), x["item"]))
    return (stored.join(new, USER, "full_outer").withColumn("_had", items).withColumn("_added", added)
            .select(USER, F.sort_array(F.concat("_had", "_added.item")).alias("items"),
                    F.least("first_day", F.array_min("_new.day")).alias("first_day"),
                    F.greatest("last_changed_day", F.array_max("_added.day")).alias("last_changed_day")))


def daily_basket_upsert(spark: SparkSession, log: DataFrame, root: str,
                        days: list[dt.date] | None = None) -> DataFrame:
    """Merge every ingest day, in date order, into the basket table stored under
    ``root``; returns the table after the last merged day. Each merged version is
    committed together with the list of days it covers."""
    store = StageStore(spark, root)
    stage = "baskets"
    done = store.meta(stage)["days"] if store.done(stage) else []
    current = store.read(stage) if store.done(stage) else None
    for group in due_together(days if days is not None else ingest_days(log), done):
        done = done + [day.isoformat() for day in group]
        current = store.write(stage, merge_basket_days(current, days_batch(log, group)), {"days": done})
    if current is None:
        return spark.createDataFrame([], BASKETS)
    return current


# ---- pair table, appended day by day --------------------------------------------------
def new_pairs(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The valid pairs of one or more days that the stored table does not hold yet, with the first day of each and
    the smallest view id of the pair on that day."""
    first = F.min(F.struct("day", F.col("view_id").isNull(), "view_id")).alias("_first")
    pairs = (valid_rows(batch).groupBy(USER, ITEM).agg(first)
             .select(USER, ITEM, F.col("_first.day").alias("first_day"), F.col("_first.view_id").alias("first_view_id")))
    return pairs if stored is None else pairs.join(stored.select(USER, ITEM), [USER, ITEM], "left_anti")


def daily_pair_append(spark: SparkSession, log: DataFrame, root: str,
                      days: list[dt.date] | None = None) -> DataFrame:
    """Append each ingest day's unseen pairs to the pair table stored under ``root``;
    returns the whole table. Days that are due together make one part, committed with
    them, so stored pairs are compared once for all of them and never written again;
    a rerun of a committed day appends nothing."""
    store = StageStore(spark, root)
    parts = dict(store.meta("pairs_progress")["parts"]) if store.done("pairs_progress") else {}

    def table():
        if not parts:
            return None
        return spark.read.schema(PAIRS).parquet(*sorted(set(parts.values())))

    for group in due_together(days if days is not None else ingest_days(log), parts):
        path = f"{store.root}/pairs/{group[0].isoformat()}-{uuid.uuid4().hex}"
        new_pairs(days_batch(log, group), table()).write.parquet(path)
        parts |= {day.isoformat(): path for day in group}
        store.commit("pairs_progress", None, {"parts": sorted(parts.items())})
    out = table()
    return out if out is not None else spark.createDataFrame([], PAIRS)
