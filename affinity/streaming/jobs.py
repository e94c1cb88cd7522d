"""Structured Streaming jobs over the viewing log.

Every job takes a streaming DataFrame with the log's columns (for example
``spark.readStream.schema(s).parquet(folder)``) and a checkpoint location, and returns
the started ``StreamingQuery``. Stateful results are kept in Spark's state store and
recovered from the checkpoint; tables written through ``foreachBatch`` are committed
with the batch id, so a batch replayed after a restart is recognised and skipped.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from affinity.config import PLACEHOLDERS
from affinity.functions.keys import blank_user, norm_item
from affinity.operators.cleaning import valid_rows
from affinity.operators.ordered import in_time, sessions
from affinity.operators.recommend import recommender
from affinity.plans.store import StageStore
from affinity.storage import stored

USER, ITEM = "hash_watcher_id", "category_name"


def _start(df_writer, checkpoint: str, trigger: dict | None):
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


@contextmanager
def _started_with(spark, name: str, value: str):
    """Queries started inside keep this setting; the session gets its own back."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class VersionedTable:
    """A table replaced by each micro-batch: every version is a new folder committed
    with its batch id, readers take the latest commit, replays are no-ops."""

    def __init__(self, spark, root: str, name: str):
        self.store = StageStore(spark, root)
        self.name = name

    def last_batch(self) -> int:
        return self.store.meta(self.name).get("batch", -1) if self.store.done(self.name) else -1

    def current(self) -> DataFrame | None:
        return self.store.read(self.name) if self.store.done(self.name) else None

    def replace(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.store.root}/{self.name}/batch-{batch_id}-{__import__('uuid').uuid4().hex}"
        df.write.parquet(path)
        self.store.commit(self.name, path, {"batch": batch_id})


def invalid_row_audit_stream(stream: DataFrame, checkpoint: str, table: VersionedTable,
                             trigger: dict | None = None) -> StreamingQuery:
    """Running totals of the five invalid-row counts; each batch replaces the table
    with the totals so far."""
    ni = norm_item(ITEM)
    counts = stream.agg(
        F.count_if(F.col(USER).isNull()).alias("null_watcher"),
        F.count_if(F.col(ITEM).isNull()).alias("null_category"),
        F.count_if(blank_user(USER)).alias("blank_watcher"),
        F.count_if(ni.isin(list(PLACEHOLDERS))).alias("placeholder_category"),
        F.count_if(ni.isNotNull() & ~ni.rlike("^[a-z]")).alias("not_letter_category"),
    )

    def sink(batch: DataFrame, batch_id: int):
        if batch_id > table.last_batch():
            table.replace(batch, batch_id)
    return _start(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, trigger)


def category_user_counts_stream(stream: DataFrame, checkpoint: str, table: VersionedTable,
                                trigger: dict | None = None) -> StreamingQuery:
    """Distinct valid watchers per category. The first sight of each (watcher,
    category) pair is kept by stateful deduplication, so repeats and late rows count
    once whenever they arrive; no row is dropped for lateness. Each batch adds its new
    pairs to the counts in the table."""
    pairs = valid_rows(stream).select(USER, ITEM).dropDuplicates([USER, ITEM])

    def sink(batch: DataFrame, batch_id: int):
        if batch_id > table.last_batch():
            new, old = batch.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n_user")), table.current()
            table.replace(new if old is None else old.unionByName(new).groupBy(ITEM).agg(F.sum("n_user").alias("n_user")), batch_id)
    return _start(pairs.writeStream.outputMode("append").foreachBatch(sink), checkpoint, trigger)


def _basket_state(stream: DataFrame) -> DataFrame:
    return (valid_rows(stream).groupBy(USER)
            .agg(F.sort_array(F.collect_set(ITEM)).alias("items"), F.count(F.lit(1)).alias("n_views")))


def _upsert(table: VersionedTable, changed: DataFrame, batch_id: int) -> None:
    """Replace the rows of the watchers in ``changed``, which is written down first: the merge reads it twice, and each
    time the whole batch with its state would be computed again."""
    old = table.current()
    changed = changed if old is None else stored(changed, "changed-rows")
    merged = changed if old is None else old.join(changed.select(USER), USER, "left_anti").unionByName(changed)
    table.replace(merged, batch_id)


def basket_build_stream(stream: DataFrame, checkpoint: str, table: VersionedTable,
                        trigger: dict | None = None) -> StreamingQuery:
    """Each watcher's sorted distinct valid categories and its number of valid views.
    The aggregation state lives in the state store; each batch upserts only the
    watchers whose basket changed into the table."""
    def sink(batch: DataFrame, batch_id: int):
        if batch_id > table.last_batch():
            _upsert(table, batch, batch_id)
    return _start(_basket_state(stream).writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def recommendations_stream(stream: DataFrame, rules: DataFrame, checkpoint: str, table: VersionedTable,
                           trigger: dict | None = None, n_rules: int | None = None,
                           item_freq: dict | None = None) -> StreamingQuery:
    """Recommendations from a fixed rule table, refreshed for the watchers whose basket
    changed in each batch."""
    add = recommender(rules, rules.count() if n_rules is None else n_rules, item_freq=item_freq)

    def sink(batch: DataFrame, batch_id: int):
        if batch_id > table.last_batch():
            _upsert(table, add(batch.select(USER, "items"), out_col="recommendations"), batch_id)
    return _start(_basket_state(stream).writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def view_dedupe_stream(stream: DataFrame, checkpoint: str, out_path: str, arrival_col: str = "ingested_at",
                       allowance: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Each view once. Re-deliveries are identical rows, arrival time included, so a
    watermark on arrival bounds the deduplication state; the file sink with its
    checkpoint never emits a view twice across restarts."""
    dedup = (stream.withWatermark(arrival_col, allowance)
             .dropDuplicatesWithinWatermark(["view_id"]))
    return _start(dedup.writeStream.format("parquet").option("path", out_path).outputMode("append"),
                  checkpoint, trigger)


def hourly_category_views_stream(stream: DataFrame, checkpoint: str, out_path: str,
                                 event_col: str = "watched_at", allowance: str = "6 hours",
                                 trigger: dict | None = None) -> StreamingQuery:
    """Valid views per normalised category and hour of event time. A window is closed
    and written once the watermark (latest event time minus ``allowance``) passes its
    end; rows arriving after that are dropped."""
    hourly = (valid_rows(stream).withWatermark(event_col, allowance)
              .groupBy(F.window(event_col, "1 hour"), ITEM)
              .agg(F.count(F.lit(1)).alias("n_views"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      ITEM, "n_views"))
    # The state is one row for each category and open hour, however long the log: more partitions than cores only add files.
    spark, name = stream.sparkSession, "spark.sql.shuffle.partitions"
    few = min(int(spark.conf.get(name)), spark.sparkContext.defaultParallelism)
    with _started_with(spark, name, str(few)):
        return _start(hourly.writeStream.format("parquet").option("path", out_path).outputMode("append"),
                      checkpoint, trigger)


def sessions_stream(stream: DataFrame, checkpoint: str, out_path: str, allowance: str = "10 days",
                    trigger: dict | None = None) -> StreamingQuery:
    """Finished sittings of every watcher, as ``sessions`` finds them in the stored log. One is finished, and its state
    dropped, once no view that arrives in time can change it. A restart neither loses nor repeats any."""
    views = (valid_rows(stream.withWatermark("watched_at", allowance)).where(in_time())
             .dropDuplicatesWithinWatermark(["view_id"]))
    found = sessions(views).select(USER, "session_start", "last_view_at", "n_views", "categories")
    # Each task first joins the views it holds into sittings, so a watcher with a large share of all views sends few rows
    # to the one task that finishes them.
    with _started_with(stream.sparkSession, "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true"):
        return _start(found.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint, trigger)
