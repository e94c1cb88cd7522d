"""Do rules from the past foretell what watchers turn to later, better than plain popularity?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.config import AffinityConfig
from affinity.operators import baskets as B
from affinity.operators import cleaning as C
from affinity.operators import mining as M
from affinity.operators.recommend import top_recommendations
from affinity.plans.staged_run import AffinityRun
from affinity.storage import stored

USER, ITEM = "hash_watcher_id", "category_name"


def most_popular(baskets: DataFrame, k: int = 3) -> DataFrame:
    """Per basket the ``k`` items of most baskets that it lacks (``chosen``); ties by name.

    Any basket lacks ``k`` of the first (largest basket + ``k``) items, so that many, sorted once, serve all.
    """
    longest = baskets.agg(F.max(F.size("items"))).first()[0] or 0
    order = [r[0] for r in B.item_basket_counts(baskets).orderBy(F.col("n_user").desc(), ITEM).limit(longest + k).collect()]
    best = F.lit(order) if order else F.array().cast("array<string>")
    return baskets.select(USER, F.slice(F.array_except(best, F.col("items")), 1, k).alias("chosen"))


def backtest(baskets: DataFrame, later: DataFrame, min_support: float = 0.001, min_confidence: float = 0.10,
             min_lift: float = 1.2, min_count: int = 30, k: int = 3) -> DataFrame:
    """One row for the method ``rules`` and one for ``popular``: ``n_test`` users who later turned to an item that is in
    some earlier basket but not in their own, ``n_covered`` of them who were given any of ``k`` items, ``n_hit`` who were
    given one they turned to, and both shares (0.0 without test users).

    ``baskets`` are the users' items of the past, all of which are mined; ``later`` has their (user, item) pairs
    after that, distinct.
    """
    n = baskets.count()
    itemsets = stored(M.frequent_itemsets(baskets, min_support) if n else M.empty_itemsets(baskets), "itemsets")
    rules = stored(M.filter_quality_rules(M.rules_from_itemsets(itemsets, n, min_confidence), min_lift, min_count), "rules")
    known = B.item_basket_counts(baskets).select(ITEM)
    turned_to = (later.join(known, ITEM, "left_semi").groupBy(USER).agg(F.collect_set(ITEM).alias("_later"))
                 .join(baskets, USER).select(USER, "items", F.array_except("_later", "items").alias("new")).where(F.size("new") > 0))
    test = stored(turned_to, "test-watchers")
    by_rules = top_recommendations(test.select(USER, "items"), rules, k, n_rules=rules.count()).groupBy(USER).agg(
        F.collect_list(ITEM).alias("chosen"))
    given = test.select(USER, "new").join(by_rules, USER, "left").withColumn("method", F.lit("rules")).unionByName(
        test.select(USER, "new").join(most_popular(baskets, k), USER, "left").withColumn("method", F.lit("popular")))
    scores = given.groupBy("method").agg(
        F.count("*").alias("n_test"), F.count_if(F.size("chosen") > 0).alias("n_covered"),
        F.count_if(F.coalesce(F.arrays_overlap("chosen", "new"), F.lit(False))).alias("n_hit"))
    both = baskets.sparkSession.createDataFrame([("rules",), ("popular",)], "method string").join(scores, "method", "left").fillna(0)
    share = lambda c: F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("n_test").cast("double")), F.lit(0.0))
    return both.select("method", "n_test", "n_covered", "n_hit", share("n_covered").alias("coverage"), share("n_hit").alias("hit_rate"))


def time_split_backtest(spark, log: DataFrame, split_at: str, config: AffinityConfig | None = None) -> DataFrame:
    """``backtest`` of the log's rows before ``split_at`` (UTC) against those after."""
    at = F.to_timestamp(F.lit(split_at + "Z"), "yyyy-MM-dd HH:mm:ssX")
    past = AffinityRun(spark, log.where(F.col("watched_at") < at), config, kind="backtest-" + split_at[:10])
    return backtest(past.baskets, C.distinct_pairs(C.valid_rows(log.where(F.col("watched_at") >= at))))
