"""Iterated pruning until every item and every user meets its bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

USER, ITEM = "hash_watcher_id", "category_name"


def prune_to_fixpoint(spark: SparkSession, pairs: DataFrame, store=None, min_users: int = 50,
                      min_items: int = 2, user_col: str = USER, item_col: str = ITEM) -> DataFrame:
    """Repeat until nothing changes: drop pairs of items with fewer than ``min_users``
    users, then pairs of users with fewer than ``min_items`` items.

    Removals only shrink the table, so the loop ends, and the result is the largest
    subset meeting both bounds whatever the order of removals. Each round is written
    as a reliable checkpoint, so lineage stays one round long and a lost executor only
    recomputes the current round.
    """
    cur = pairs.select(user_col, item_col)
    n = cur.count()
    while True:
        items = cur.groupBy(item_col).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_users)
        nxt = cur.join(items.select(item_col), item_col, "left_semi")
        users = nxt.groupBy(user_col).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_items)
        nxt = nxt.join(users.select(user_col), user_col, "left_semi").checkpoint(eager=True)
        m = nxt.count()
        if m == n:
            return nxt.select(user_col, item_col)
        cur, n = nxt, m
