"""Which rules hold beyond chance among users they weren't mined from."""

from __future__ import annotations

from math import exp, lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from affinity.operators.matching import rule_counts
from affinity.operators.ordered import running
from affinity.operators.recommend import USER, matching_rules
from affinity.storage import stored


def chance_of_overlap(n: int, a: int, b: int, least: int) -> float:
    """The probability that at least ``least`` of ``b`` marked baskets are among ``a`` drawn from ``n`` without replacement."""
    a, b = sorted((a, b))  # the same either way, and so to the last digit
    if least <= max(0, a + b - n):
        return 1.0
    if least > a:
        return 0.0
    # Sum the side on which the terms fall, from the term beside the border outwards.
    upper = least > (a + 1) * (b + 1) / (n + 2)
    k = least if upper else least - 1
    choose = lambda x, y: lgamma(x + 1) - lgamma(y + 1) - lgamma(x - y + 1)
    term = total = exp(choose(b, k) + choose(n - b, a - k) - choose(n, a))
    while term > total * 1e-17:
        i = k + np.arange(1024.0) if upper else k - np.arange(1024.0)
        if upper:
            ratios = np.maximum(a - i, 0) * np.maximum(b - i, 0) / ((i + 1) * np.maximum(n - a - b + i + 1, 1))
        else:
            ratios = np.maximum(i, 0) * np.maximum(n - a - b + i, 0) / ((a - i + 1) * (b - i + 1))
        terms = term * np.cumprod(ratios)
        total, term, k = total + float(terms.sum()), float(terms[-1]), k + (1024 if upper else -1024)
    return min(1.0, total) if upper else max(0.0, 1.0 - total)


@F.pandas_udf(DoubleType())
def _chance(n: pd.Series, a: pd.Series, b: pd.Series, least: pd.Series) -> pd.Series:
    return pd.Series([chance_of_overlap(*map(int, row)) for row in zip(n, a, b, least, strict=True)], dtype="float64")


def _counts_of_many(baskets: DataFrame, rules: DataFrame, item_freq: dict | None) -> DataFrame:
    """What ``rule_counts`` returns, for rules too many to be sent to every task."""
    # Every antecedent is looked up once, whatever it recommends.
    antecedents = rules.select("antecedent").distinct().withColumn("consequent", F.array(F.lit(None).cast("string")))
    held = stored(matching_rules(baskets, antecedents, user_col=USER, item_freq=item_freq)
                  .select(F.col("_ante").alias("antecedent"), F.array_except("_items", "_ante").alias("others")), "held-antecedents")
    n_a = held.groupBy("antecedent").agg(F.count("*").alias("a"))
    n_both = held.select("antecedent", F.explode("others").alias("item")).groupBy("antecedent", "item").agg(F.count("*").alias("test_count"))
    return n_both.join(n_a, "antecedent")


def confirmed_rules(rules: DataFrame, baskets: DataFrame, item_freq: dict | None = None, most_false: float = 0.05,
                    max_broadcast_rules: int = 500_000) -> DataFrame:
    """The rules that also hold in ``baskets``: ``antecedent, consequent, confidence, lift, test_count, p_value, q_value``.

    ``p_value`` is the chance that baskets with the antecedent hold the consequent at least so often if the two have nothing to do
    with each other. Of the rules returned, a share of ``most_false`` at most is expected to be there by chance
    (Benjamini and Hochberg). ``item_freq`` speeds up the search, as in :func:`matching_rules`.
    """
    n_baskets, n_rules = baskets.count(), rules.count()
    counts = (rule_counts(baskets, rules.select("antecedent", "consequent").distinct()) if n_rules <= max_broadcast_rules
              else _counts_of_many(baskets, rules, item_freq))
    n_b = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("b"))
    # A rule that no basket confirms has a p-value of 1; it only counts in the number of rules tested.
    counted = stored(rules.select("antecedent", "consequent", "confidence", "lift", F.col("consequent")[0].alias("item"))
                     .join(counts, ["antecedent", "item"]).join(n_b, "item"), "counted-rules")
    chances = stored(counted.select("a", "b", "test_count").distinct().withColumn(
        "p_value", _chance(F.lit(n_baskets), "a", "b", "test_count")), "chances")
    levels = (counted.join(chances, ["a", "b", "test_count"]).where(F.col("p_value") <= most_false)
              .groupBy("p_value").agg(F.count("*").alias("n")).withColumn("all", F.lit(0)))
    up_to = running(levels, ["all"], ["p_value"], F.col("n"), "n_up_to")
    bound = running(up_to, ["all"], [F.col("p_value").desc()], n_rules * F.col("p_value") / F.col("n_up_to"), "q_value", F.min)
    passed = bound.where(F.col("q_value") <= most_false).select("p_value", "q_value")
    return counted.join(chances.join(passed, "p_value"), ["a", "b", "test_count"]).select(
        "antecedent", "consequent", "confidence", "lift", "test_count", "p_value", "q_value")
