"""Users whose sets of items are alike."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.operators.ordered import running
from affinity.storage import stored

#: 64-bit words of a signature, in which each item of a set turns on one bit.
WORDS = 16


def _signature(item: str) -> list[Column]:
    """Aggregates for the signature of a group's items, a column for every word."""
    place = F.pmod(F.xxhash64(item), F.lit(64 * WORDS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64)
    return [F.bit_or(F.when(F.floor(place / 64) == w, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"sign{w}") for w in range(WORDS)]


def _most_common(one: str, other: str) -> Column:
    """The most items that ``one`` can share with ``other``: each bit that only ``one`` has stands for an item of its own."""
    own = [F.bit_count(F.col(f"{one}.sign{w}").bitwiseAND(F.bitwise_not(F.col(f"{other}.sign{w}")))) for w in range(WORDS)]
    return F.col(f"{one}.size") - reduce(add, own)


def similar_sets(pairs: DataFrame, user_col: str, item_col: str, least: float = 0.3, min_items: int = 3) -> DataFrame:
    """All pairs of users with ``n_common / (n_a + n_b - n_common) >= least``: ``a, b, n_common, similarity``, with a < b.

    ``pairs`` holds distinct (user, item) rows without nulls; users with fewer than ``min_items`` items are left out.

    Two sets that are alike enough must share one of their rarest items: of n items, all but the ``ceil(least * n) - 1``
    most frequent can be the rarest one in common. Only users that share one of those are compared, and only if their
    sizes, and what can still follow that item in both, allow the similarity. Popular items thus bring few users together,
    and an account with very many items meets only accounts of its size. Most users that meet have little else in common;
    their signatures show that at once, so that few pairs are written down and counted item by item.
    """
    sizes = pairs.groupBy(user_col).agg(F.count("*").alias("size")).where(F.col("size") >= min_items)
    holders = pairs.groupBy(item_col).agg(F.count("*").alias("holders"))
    sized = pairs.join(sizes, user_col).join(holders, item_col).select(
        F.col(user_col).alias("user"), F.col(item_col).alias("item"), "size", "holders")
    placed = stored(running(sized, ["user"], ["holders", "item"], F.lit(1), "place"), "set-items")
    # A little less than the product, as 0.3 * 10 may come out just above 3.
    rare = placed.where(F.col("place") <= F.col("size") - F.ceil(least * F.col("size") - 1e-9) + 1).join(
        placed.groupBy("user").agg(*_signature("item")), "user")
    needed = least / (1 + least) * (F.col("a.size") + F.col("b.size")) - 1e-9
    possible = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) + 1
    # From the smaller set to the larger, so that fewer items are looked up afterwards. The first item in common, by the
    # order of all items, has everything else in common behind it, so the bound loses no pair.
    smaller = (F.col("a.size") < F.col("b.size")) | (F.col("a.size") == F.col("b.size")) & (F.col("a.user") < F.col("b.user"))
    alike = F.least(_most_common("a", "b"), _most_common("b", "a")) >= needed
    met = (rare.alias("a").join(rare.alias("b"), F.expr("a.item = b.item") & smaller & (F.col("a.size") >= least * F.col("b.size") - 1e-9)
                                & (possible >= needed) & alike)
           .select(F.col("a.user").alias("user"), F.col("b.user").alias("other"), F.col("a.size").alias("size"),
                   F.col("b.size").alias("other_size")).distinct())
    met = stored(met, "alike-users")
    items = placed.select("user", "item")
    common = (met.join(items, "user").join(items.withColumnRenamed("user", "other"), ["other", "item"])
              .groupBy("user", "other", "size", "other_size").agg(F.count("*").alias("n_common")))
    similarity = F.col("n_common") / (F.col("size") + F.col("other_size") - F.col("n_common"))
    return common.where(similarity >= least).select(
        F.least("user", "other").alias("a"), F.greatest("user", "other").alias("b"), "n_common", similarity.alias("similarity"))
