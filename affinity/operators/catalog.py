"""The best items of a catalogue that a user hasn't had yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.storage import stored


def ranked_within(df: DataFrame, group: str, order: list[Column], name: str = "place") -> DataFrame:
    """Number the rows of each ``group`` from 1 in a total ``order``.

    Rows are sorted into ranges first, so a large group is numbered by many tasks: within a range by a window,
    and across ranges by adding the sizes of those before.
    """
    ranges = stored(df.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranges.groupBy(group, "_range").agg(F.count("*").alias("_n")).select(
        group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    own = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return ranges.withColumn(name, own).join(bases, [group, "_range"]).withColumn(
        name, F.col(name) + F.col("_base")).drop("_range", "_base")


def first_unseen(wanted: DataFrame, seen: DataFrame, ranked: DataFrame, user: str, group: str, item: str, k: int = 5) -> DataFrame:
    """For each row of ``wanted`` the first ``k`` items of its group that its user hasn't seen.

    ``wanted`` has distinct ``user`` and ``group`` and any other columns, ``seen`` distinct ``user`` and ``item``, ``ranked``
    distinct ``item`` with their ``group``, their ``place`` in it from 1, and any other columns. Returns the columns of
    ``wanted`` and ``ranked`` with ``rank`` from 1.

    Only places are compared, never whole lists: the m-th unseen item stands at place m plus the number of seen
    ones before it, and those are the i-th seen ones whose place is below m + i.
    """
    passed = (seen.join(ranked.select(item, group, "place"), item).join(wanted.select(user, group), [user, group], "left_semi")
              .withColumn("_i", F.row_number().over(Window.partitionBy(user, group).orderBy("place")))
              .withColumn("_unseen", F.col("place") - F.col("_i")).where(F.col("_unseen") < k)
              .groupBy(user, group, "_unseen").agg(F.count("*").alias("_n"))
              .groupBy(user, group).agg(F.collect_list(F.struct("_unseen", "_n")).alias("_passed")))
    skipped = F.aggregate(F.coalesce("_passed", F.array().cast("array<struct<_unseen:bigint,_n:bigint>>")), F.lit(0).cast("bigint"),
                          lambda n, p: n + F.when(p["_unseen"] < F.col("rank"), p["_n"]).otherwise(0))
    places = (wanted.join(passed, [user, group], "left").withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k))))
              .withColumn("place", F.col("rank") + skipped).drop("_passed"))
    return places.join(ranked, [group, "place"]).drop("place")
