"""Ranking and describing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.mining import rule_order


def top_rules(rules: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rules in the total rule order, ranked from 1.

    ``orderBy().limit()`` plans as a per-task top-k (TakeOrderedAndProject), so only
    ``k`` rows per task reach the final merge; the rank window runs over those k rows.
    """
    top = rules.orderBy(*rule_order()).limit(k)
    w = Window.orderBy(*rule_order())
    return top.select(F.row_number().over(w).alias("rank"), "antecedent", "consequent",
                      "confidence", "lift", "support_count")


def best_rule(rules: DataFrame) -> DataFrame:
    """The first rule in the same order as ``top_rules``, with all six metrics."""
    return (rules.orderBy(*rule_order()).limit(1)
            .select("antecedent", "consequent", "confidence", "lift", "support", "support_count"))


def describe_rules(top: DataFrame) -> DataFrame:
    """Readable recommendations: each side joined with ', '."""
    return top.select("rank",
                      F.array_join(F.sort_array("antecedent"), ", ").alias("antecedent_text"),
                      F.array_join("consequent", ", ").alias("consequent_text"),
                      "confidence", "lift", "support_count")


def cross_group_rules(rules: DataFrame, catalog: DataFrame, name_col: str = "category_name",
                      group_col: str = "group_name") -> DataFrame:
    """Rules whose consequent's group differs from the group of every antecedent item.

    Items are matched to the catalogue by its name trimmed and lower-cased; a rule with
    an unmatched item is left out. The catalogue is a dimension table whose size Spark
    knows from its files, so the joins broadcast it only when it is small.
    """
    cat = (catalog.select(F.lower(F.trim(F.col(name_col))).alias("_item"), F.col(group_col).alias("_group"))
           .groupBy("_item").agg(F.min("_group").alias("_group")))
    keyed = rules.withColumn("_rid", F.xxhash64("antecedent", "consequent"))
    cons = (keyed.select("_rid", F.col("consequent")[0].alias("_item"))
            .join(cat, "_item").select("_rid", F.col("_group").alias("consequent_group")))
    ante = (keyed.select("_rid", "antecedent", F.explode("antecedent").alias("_item"))
            .join(cat, "_item", "left")
            .join(cons, "_rid")
            .groupBy("_rid", "antecedent")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.count("_group").alias("_matched"),
                 F.count_if(F.col("_group") == F.col("consequent_group")).alias("_same"),
                 F.first("consequent_group").alias("consequent_group")))
    ok = ante.filter((F.col("_matched") == F.col("_n")) & (F.col("_same") == 0)).select("_rid", "antecedent", "consequent_group")
    return (keyed.join(ok, ["_rid", "antecedent"])
            .select("antecedent", "consequent", "confidence", "lift", "support", "support_count", "consequent_group"))
