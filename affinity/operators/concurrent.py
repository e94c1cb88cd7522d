"""What runs at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.ordered import running


def streams_at_once(views: DataFrame, user_col: str, start_col: str, seconds_col: str) -> DataFrame:
    """Users with two or more views running at once: ``peak_streams``, the most at one moment, ``peak_at``, the earliest
    such moment, and ``overlap_seconds``, the time with two or more.

    ``views`` has each view once, with a start and a length above 0. A view that starts when another ends doesn't overlap
    it. Views aren't compared with each other: each start adds one to the number running and each end takes one away, so
    the work grows with the views alone, and those of one account may be spread over many tasks.
    """
    start = F.unix_micros(start_col)
    end = start + F.col(seconds_col).cast("long") * 1_000_000
    moments = (views.select(F.col(user_col), F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))).alias("m"))
        .groupBy(user_col, F.col("m.at").alias("at")).agg(F.sum("m.change").alias("change")).where("change != 0"))
    counted = running(moments, [user_col], ["at"], F.col("change"), "streams")
    # Time with two or more running: the moments at which it stops less those at which it begins.
    border = (F.col("streams") - F.col("change") >= 2).cast("int") - (F.col("streams") >= 2).cast("int")
    return (counted.groupBy(user_col)
            .agg(F.max(F.struct("streams", (-F.col("at")).alias("minus_at"))).alias("peak"),
                 F.sum((F.col("at") * border).cast("decimal(20,0)")).alias("overlap"))
            .where("peak.streams >= 2")
            .select(user_col, F.col("peak.streams").alias("peak_streams"), F.timestamp_micros(-F.col("peak.minus_at")).alias("peak_at"),
                    (F.col("overlap").cast("double") / 1e6).alias("overlap_seconds")))
