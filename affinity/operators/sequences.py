"""In which order users discover items: paths that enough users follow, grown item by item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.storage import stored

USER, ITEM = "hash_watcher_id", "category_name"


def discoveries(views: DataFrame, baskets: DataFrame, user_col: str = USER, item_col: str = ITEM,
                time_col: str = "watched_at") -> DataFrame:
    """The first time each user saw each item of its basket, as an array ``seen`` of ``(at, item)`` in order of
    time. Repeat views collapse inside each task; an array is as long as the basket."""
    first = views.groupBy(user_col, item_col).agg(F.min(time_col).alias("at"))
    own = baskets.select(user_col, F.explode("items").alias(item_col))
    return (first.join(own, [user_col, item_col], "left_semi")
            .groupBy(user_col).agg(F.array_sort(F.collect_list(F.struct("at", F.col(item_col).alias("item")))).alias("seen")))


def frequent_paths(seen: DataFrame, n: int, least: int) -> DataFrame:
    """Every path of two or more items that at least ``least`` of the ``n`` users follow: ``path``, ``n_watchers``,
    ``support`` and ``confidence`` (the share of those who follow the path without its last item).

    A user follows a path if it discovered the items in this order, at strictly ascending times; other
    discoveries may lie between. Each user has an item once, so a followed path ends at one moment, and only
    later discoveries can extend it. A path is extended only by items that also extend it without its first
    item often enough, as in Apriori; so almost all that is counted is frequent. Every round adds one item and
    writes the paths that users are on; the rounds end with the longest path.
    """
    seen = stored(seen, "discoveries")
    on = seen.select("seen", F.explode("seen").alias("_d")).select(
        "seen", F.array("_d.item").alias("path"), F.col("_d.at").alias("at"))
    counts = stored(on.groupBy("path").agg(F.count("*").alias("n_watchers")).where(F.col("n_watchers") >= least), "paths")
    found, extended = None, counts.select(F.array().cast("array<string>").alias("_rest"), F.col("path")[0].alias("_next"))
    while True:
        ahead = extended.groupBy("_rest").agg(F.collect_set("_next").alias("_allowed"))
        later = F.filter("seen", lambda d: (d["at"] > F.col("at")) & F.array_contains("_allowed", d["item"]))
        on = (on.join(counts.select("path"), "path", "left_semi")
              .withColumn("_rest", F.slice("path", 2, F.size("path"))).join(ahead, "_rest")
              .select("seen", "path", F.explode(later).alias("_d"))
              .select("seen", F.concat("path", F.array("_d.item")).alias("path"), F.col("_d.at").alias("at")))
        on = stored(on, "followed-paths")
        longer = on.groupBy("path").agg(F.count("*").alias("n_watchers")).where(F.col("n_watchers") >= least)
        before = counts.select(F.col("path").alias("_before"), F.col("n_watchers").alias("_n"))
        kept = stored(longer.withColumn("_before", F.slice("path", 1, F.size("path") - 1)).join(before, "_before").select(
            "path", "n_watchers", (F.col("n_watchers") / F.lit(float(max(n, 1)))).alias("support"),
            (F.col("n_watchers") / F.col("_n")).alias("confidence")), "paths")
        found = kept if found is None else found.unionByName(kept)
        if kept.isEmpty():
            return found
        counts = kept.select("path", "n_watchers")
        extended = kept.select(F.slice("path", 1, F.size("path") - 1).alias("_rest"), F.element_at("path", -1).alias("_next"))
