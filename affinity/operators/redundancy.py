"""The few rules that recommend as much as all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.storage import stored


def shortest_rules(rules: DataFrame) -> DataFrame:
    """Rules without those that have a shorter one: the same consequent and part of the antecedent.

    Wherever the longer rule applies, the shorter one recommends the same, so any set of items gets the same
    recommendations. Rules are taken by length of antecedent: those of the shortest length left are all
    needed, and every longer rule that holds one of them goes at once. Most go in the first round, where single
    items are looked up in one array for each consequent. In later rounds a longer rule meets only the
    shorter ones whose first item it has. Columns stay as they are; each rule must occur once.
    """
    rest = rules.withColumn("_c", F.col("consequent")[0])
    lengths = [r[0] for r in rest.select(F.size("antecedent")).distinct().orderBy(F.size("antecedent")).collect()]
    kept = None
    for k in lengths:
        short = rest.where(F.size("antecedent") == k)
        rest = rest.where(F.size("antecedent") > k)
        if k == 1:
            singles = short.groupBy("_c").agg(F.collect_set(F.col("antecedent")[0]).alias("_singles"))
            rest = rest.join(singles, "_c", "left").where(
                F.col("_singles").isNull() | ~F.arrays_overlap("antecedent", "_singles")).drop("_singles")
        else:
            keys = short.select("_c", F.array_min("antecedent").alias("_i"), F.col("antecedent").alias("_short"))
            held = (rest.select("_c", "antecedent", F.explode("antecedent").alias("_i")).join(keys, ["_c", "_i"])
                    .where(F.size(F.array_except("_short", "antecedent")) == 0).select("_c", "antecedent"))
            rest = rest.join(held, ["_c", "antecedent"], "left_anti")
        rest = stored(rest, "longer-rules")
        kept = short if kept is None else kept.unionByName(short)
        if rest.isEmpty():
            break
    return (rules if kept is None else kept.drop("_c"))
