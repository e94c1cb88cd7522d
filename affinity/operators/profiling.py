"""Profiles of the raw log: shape, types and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.keys import utc_date


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column in table order: position from 1, name, Spark's simple type
    name, and the table's row and column counts. The schema travels as literals; the
    only job is one count."""
    meta = F.array(*[
        F.struct(F.lit(k).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for k, f in enumerate(df.schema.fields, start=1)])
    return (df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.inline(meta), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")))


def late_row_report(df: DataFrame, event_col: str = "watched_at", arrival_col: str = "ingested_at",
                    late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of the event time: rows, rows arriving more than the allowance after
    the event, the largest delay in whole seconds (rounded down) and the late share."""
    lag_us = F.unix_micros(F.col(arrival_col)) - F.unix_micros(F.col(event_col))
    return (df.select(utc_date(event_col).alias("watch_day"), lag_us.alias("_lag"))
            .groupBy("watch_day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("_lag") > F.lit(late_after_seconds * 1_000_000)).alias("n_late"),
                 F.max("_lag").alias("_max"))
            .select("watch_day", "n_rows", "n_late",
                    F.floor(F.col("_max") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
                    (F.col("n_late") / F.col("n_rows")).alias("late_share")))
