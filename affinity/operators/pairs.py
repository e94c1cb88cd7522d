"""How often two items share a basket."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.storage import stored


def pair_counts(pairs: DataFrame, user_col: str, item_col: str) -> DataFrame:
    """``a, b, n_ab, n_a, n_b`` for every two items ``a < b`` that a user has both.

    ``pairs`` holds distinct (user, item) rows. It is stored and joined with itself by user:
    Spark splits the rows of a user with a very large basket over many tasks, and each task
    adds up its pairs before they are shuffled, so no basket is ever gathered in one place.
    """
    pairs = stored(pairs.select(F.col(user_col).alias("user"), F.col(item_col).alias("item")), "pairs")
    left, right = pairs.withColumnRenamed("item", "a"), pairs.withColumnRenamed("item", "b")
    both = left.join(right, "user").where("a < b").groupBy("a", "b").agg(F.count("*").alias("n_ab"))
    single = stored(pairs.groupBy("item").agg(F.count("*").alias("n")), "item-counts")
    return both.join(single.toDF("a", "n_a"), "a").join(single.toDF("b", "n_b"), "b").select("a", "b", "n_ab", "n_a", "n_b")


def pair_lift(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """Every unordered pair a < b seen together in a basket, with both counts, the
    support, confidence both ways and lift. Any number of items may occur."""
    kept = stored(baskets.select(F.monotonically_increasing_id().alias("basket"), F.array_distinct(items_col).alias("items")),
                  "baskets")
    nd = F.lit(float(kept.count()))
    return pair_counts(kept.select("basket", F.explode("items").alias("item")), "basket", "item").select(
        F.col("a").alias("category_a"), F.col("b").alias("category_b"), "n_ab", "n_a", "n_b",
        (F.col("n_ab") / nd).alias("support"),
        (F.col("n_ab") / F.col("n_a")).alias("confidence_ab"),
        (F.col("n_ab") / F.col("n_b")).alias("confidence_ba"),
        (F.col("n_ab").cast("double") * nd / (F.col("n_a").cast("double") * F.col("n_b").cast("double"))).alias("lift"))


def pair_rules(pairs: DataFrame, user_col: str, item_col: str, min_support: float = 0.001,
               min_confidence: float = 0.10) -> DataFrame:
    """Rules from one item to another: ``item, recommended, confidence, lift, support, support_count``.

    ``pairs`` holds distinct (user, item) rows. Users with two or more items count, however
    many they have. Items too rare for any rule are removed before pairs are formed, which
    bounds the largest basket by the number of frequent items."""
    pairs = stored(pairs.select(user_col, item_col), "pairs")
    users = stored(pairs.groupBy(user_col).count().where("count >= 2").select(user_col), "users")
    n = users.count()
    least = math.ceil(float(min_support) * float(n))
    kept = pairs.join(users, user_col, "left_semi")
    frequent = stored(kept.groupBy(item_col).count().where(F.col("count") >= least).select(item_col), "frequent-items")
    counts = pair_counts(kept.join(frequent, item_col, "left_semi"), user_col, item_col).where(F.col("n_ab") >= least)
    ways = F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("recommended"), "n_a", "n_b"),
                             F.struct(F.col("b").alias("item"), F.col("a").alias("recommended"),
                                      F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b"))))
    confidence = F.col("n_ab") / F.col("r.n_a")
    return counts.select("n_ab", ways.alias("r")).where(confidence >= min_confidence).select(
        "r.item", "r.recommended", confidence.alias("confidence"),
        (confidence / (F.col("r.n_b") / F.lit(float(n)))).alias("lift"),
        (F.col("n_ab") / F.lit(float(n))).alias("support"), F.col("n_ab").alias("support_count"))
