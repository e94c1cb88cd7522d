"""Distinct watchers per day, platform and country, kept as summaries that can be merged.

A dashboard needs distinct counts at every level of detail, and those of days or countries don't add up. So each
new part of the log leaves one small sketch per day, platform and country; wider levels merge sketches and never
read the log again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.keys import norm_user, utc_date
from affinity.plans.store import StageStore

USER, LEVELS = "hash_watcher_id", ["day", "platform", "country"]


def reach_sketches(log: DataFrame, precision: int = 12) -> DataFrame:
    """One sketch of the distinct watchers per day, platform and country. Its error is about 1.04 / sqrt(2^precision)."""
    return (log.where(F.col(USER).isNotNull() & (norm_user(USER) != ""))
            .groupBy(utc_date("watched_at").alias("day"), *[F.coalesce(c, F.lit("Unknown")).alias(c) for c in LEVELS[1:]])
            .agg(F.hll_sketch_agg(norm_user(USER), precision).alias("sketch")))


def add_new_rows(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Add the sketches of all rows that arrived after those already covered, and return the whole table of ``root``.

    The log must be stored in order of arrival. What is covered is committed with the sketches, so a rerun adds nothing.
    """
    store = StageStore(spark, root)
    done = store.meta("sketches") if store.done("sketches") else {"until": None, "parts": []}
    arrived = F.unix_micros("ingested_at")
    new = log if done["until"] is None else log.where(F.col("ingested_at") > F.timestamp_micros(F.lit(done["until"])))
    until = new.agg(F.max(arrived)).first()[0]
    if until is not None:
        path = f"{root}/sketches/{uuid.uuid4().hex}"
        reach_sketches(new.where(arrived <= until)).write.parquet(path)
        done = {"until": until, "parts": [*done["parts"], path]}
        store.commit("sketches", path, done)
    if not done["parts"]:
        return reach_sketches(log)
    return spark.read.parquet(*done["parts"])


def reach(sketches: DataFrame) -> DataFrame:
    """Estimated distinct watchers for each choice of levels to keep; levels not kept are null."""
    found = sketches.cube(*LEVELS).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_watchers_approx"), F.count("*").alias("_n"))
    return found.where("_n > 0").select(*LEVELS, "n_watchers_approx")
