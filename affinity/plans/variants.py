"""The same mining applied to other baskets: periods, videos, retail orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.config import AffinityConfig
from affinity.functions.keys import norm_user
from affinity.operators import mining as M
from affinity.operators.grouped import grouped_rules
from affinity.operators.pairs import pair_rules
from affinity.plans.staged_run import AffinityRun
from affinity.storage import stored

USER, ITEM = "hash_watcher_id", "category_name"


def mine_pairs(pairs: DataFrame, user_col: str, item_col: str, min_support: float = 0.001,
               min_confidence: float = 0.10, min_items: int = 2) -> DataFrame:
    """Rules over the baskets of distinct (user, item) pairs with at least ``min_items``
    items, where an item may be anything from a category to a video id.

    Items too rare to be frequent are removed before baskets are gathered: a user with a
    huge number of distinct items then contributes only its frequent ones, which are at
    most (total basket size / minimum count). N still counts every kept basket."""
    # The pairs feed four jobs (sizes, item counts, baskets, the fit); a reliable
    # checkpoint computes them once and cuts their lineage.
    pairs = pairs.checkpoint()
    sizes = pairs.groupBy(user_col).agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") >= min_items)
    kept = pairs.join(sizes.select(user_col), user_col, "left_semi")
    n = sizes.count()
    m = M.min_count(min_support, n)
    frequent = kept.groupBy(item_col).agg(F.count(F.lit(1)).alias("_f")).filter(F.col("_f") >= m)
    pruned = kept.join(frequent.select(item_col), item_col, "left_semi")
    baskets = pruned.groupBy(user_col).agg(F.sort_array(F.collect_set(item_col)).alias("items"))
    # Rule derivation reads the itemsets several times.
    its = stored(M.frequent_itemsets_min_count(stored(baskets, "baskets"), m), "itemsets")
    return M.rules_from_itemsets(its, n, min_confidence)


def video_pair_rules(log: DataFrame, videos: DataFrame) -> DataFrame:
    """Videos that the watchers of a video also watch: valid watchers, videos of the catalogue,
    and no watcher left out, however many videos it has."""
    seen = (log.filter(F.col(USER).isNotNull() & (norm_user(USER) != "") & F.col("video_id").isNotNull())
            .select(norm_user(USER).alias(USER), "video_id").distinct())
    rules = pair_rules(seen.join(videos.select("video_id"), "video_id", "left_semi"), USER, "video_id")
    return rules.withColumnsRenamed({"item": "video_id", "recommended": "recommended_video_id"})


def order_brand_rules(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Rules between brands bought in one order."""
    pairs = (lineitem.select("l_orderkey", "l_partkey")
             .join(part.select(F.col("p_partkey").alias("l_partkey"), F.lower(F.trim("p_brand")).alias("brand")), "l_partkey")
             .filter(F.col("brand").isNotNull())
             .select("l_orderkey", "brand").distinct())
    return mine_pairs(pairs, "l_orderkey", "brand")


def rule_drift(spark, log: DataFrame, split_at: str, config: AffinityConfig | None = None,
               min_support: float = 0.001, min_confidence: float = 0.10) -> DataFrame:
    """Quality rules of the two halves of the viewing period, side by side.

    Each half is cleaned and turned into baskets on its own; both halves are then
    mined in one grouped fit, each at its own minimum count."""
    cfg = config or AffinityConfig()
    at = F.to_timestamp(F.lit(split_at + "Z"), "yyyy-MM-dd HH:mm:ssX")
    first = AffinityRun(spark, log.filter(F.col("watched_at") < at), cfg, kind="drift-first-" + split_at)
    second = AffinityRun(spark, log.filter(F.col("watched_at") >= at), cfg, kind="drift-second-" + split_at)
    baskets = (first.baskets.withColumn("half", F.lit("first"))
               .unionByName(second.baskets.withColumn("half", F.lit("second"))))
    rules = M.filter_quality_rules(grouped_rules(baskets, "half", min_support, min_confidence, cfg.min_count),
                                   cfg.min_lift, cfg.min_count)
    a = rules.filter(F.col("half") == "first").select("antecedent", "consequent",
                                                       F.col("lift").alias("lift_first"),
                                                       F.col("confidence").alias("confidence_first"))
    b = rules.filter(F.col("half") == "second").select("antecedent", "consequent",
                                                        F.col("lift").alias("lift_second"),
                                                        F.col("confidence").alias("confidence_second"))
    status = (F.when(F.col("lift_first").isNull(), "new").when(F.col("lift_second").isNull(), "gone")
              .otherwise("kept"))
    return (a.join(b, ["antecedent", "consequent"], "full_outer")
            .select("antecedent", "consequent", "lift_first", "lift_second", "confidence_first",
                    "confidence_second", status.alias("status")))
