"""Baskets: one set of items per user, stop-word removal, size filter, split and
hold-out preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.keys import split_bucket

USER = "hash_watcher_id"
ITEM = "category_name"


def build_baskets(pairs: DataFrame, user_col: str = USER, item_col: str = ITEM) -> DataFrame:
    """The sorted, duplicate-free set of items of every user.

    A basket is bounded by the number of distinct items (the category catalogue after
    cleaning), not by the user's number of views, because pairs are already distinct.
    """
    return pairs.groupBy(user_col).agg(F.sort_array(F.collect_set(item_col)).alias("items"))


def explode_baskets(baskets: DataFrame, user_col: str = USER, item_col: str = ITEM) -> DataFrame:
    """Back from baskets to (user, item) pairs."""
    return baskets.select(user_col, F.explode("items").alias(item_col))


def item_basket_counts(baskets: DataFrame, item_col: str = ITEM) -> DataFrame:
    """Baskets holding each item (``n_user``)."""
    return (baskets.select(F.explode("items").alias(item_col))
            .groupBy(item_col).agg(F.count(F.lit(1)).alias("n_user")))


def dominant_items(item_counts: DataFrame, n_baskets: int, max_share: float = 0.70,
                   item_col: str = ITEM) -> DataFrame:
    """Stop-word items: held by strictly more than ``max_share`` of ``n_baskets``.
    No rows when there are no baskets."""
    if not n_baskets:
        return item_counts.filter(F.lit(False)).select(item_col, "n_user", F.lit(0.0).alias("share"))
    share = F.col("n_user") / F.lit(float(n_baskets))
    return (item_counts.withColumn("share", share)
            .filter(F.col("share") > F.lit(max_share))
            .select(item_col, F.col("n_user").cast("bigint").alias("n_user"), "share"))


def remove_items(baskets: DataFrame, items: list[str]) -> DataFrame:
    """Take ``items`` out of every basket, keeping the order; unchanged when empty.

    The list is the dominant-item set: every member is in more than ``max_share`` of
    all baskets, so it can never hold more than (mean basket size / max_share) items
    and is safe to inline as a literal."""
    if not items:
        return baskets
    drop = F.array(*[F.lit(i) for i in items])
    return baskets.withColumn("items", F.array_except("items", drop))


def filter_min_size(baskets: DataFrame, min_items: int = 2) -> DataFrame:
    """Baskets with at least ``min_items`` items."""
    return baskets.filter(F.size("items") >= F.lit(min_items))


def split_baskets(baskets: DataFrame, train_fraction: float = 0.8, seed: int = 42,
                  method: str = "hash", user_col: str = USER) -> DataFrame:
    """Label every basket 'train' or 'test'.

    ``hash`` (default) puts a user in train when ``split_bucket`` is below
    ``train_fraction * 10000``: reproducible and independent of partitioning.
    ``random`` is the seeded ``randomSplit`` of the original analysis, whose membership
    depends on how the input is partitioned.
    """
    if method == "hash":
        threshold = int(round(train_fraction * 10000))
        label = F.when(split_bucket(user_col, seed) < F.lit(threshold), "train").otherwise("test")
        return baskets.withColumn("split", label)
    if method == "random":
        train, test = baskets.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
        return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    raise ValueError(f"unknown split method {method!r}")


def basket_stats(n_baskets_all: int, kept: DataFrame) -> DataFrame:
    """Baskets before the dominant and size filters (``n_baskets_all``), after them,
    removed, and the mean size of kept baskets (NULL when none), as one row."""
    return kept.agg(
        F.lit(int(n_baskets_all)).cast("bigint").alias("n_baskets_all"),
        F.count(F.lit(1)).alias("n_baskets"),
        (F.lit(int(n_baskets_all)) - F.count(F.lit(1))).cast("bigint").alias("n_removed"),
        F.avg(F.size("items")).alias("mean_basket_size"),
    )


def size_distribution(baskets: DataFrame) -> DataFrame:
    """Kept baskets per size."""
    return baskets.groupBy(F.size("items").alias("basket_size")).agg(F.count(F.lit(1)).alias("n_baskets"))


def leave_last_out(test: DataFrame, user_col: str = USER) -> DataFrame:
    """Hide the alphabetically last item of each basket as ``held_out``; the rest, in
    order, is ``history``. Native array functions replace a row-at-a-time Python UDF."""
    sorted_items = test.select(user_col, F.sort_array("items").alias("_s"))
    return sorted_items.select(
        user_col,
        F.slice("_s", 1, F.size("_s") - 1).alias("history"),
        F.try_element_at("_s", F.lit(-1)).alias("held_out"),
    )
