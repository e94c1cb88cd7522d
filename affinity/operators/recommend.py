"""Recommending from rules and scoring the recommendations."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.matching import best_new_items, new_items
from affinity.operators.redundancy import shortest_rules
from affinity.storage import stored

USER = "hash_watcher_id"
MANY_RULES = 5_000


def _antecedent_key(ante: DataFrame, item_freq: dict | None) -> DataFrame:
    """Key every antecedent by one of its items: the rarest one when item frequencies
    are given, else the first. A basket can only hold an antecedent if it holds its
    key, and keying by the rarest item keeps the candidate list of common items short.

    ``item_freq`` maps each frequent item to its basket count. Frequent items number
    at most (total basket size / minimum count), so the map is bounded by the mining
    parameters and travels as one literal."""
    if not item_freq:
        return ante.withColumn("_key", F.col("_ante")[0])
    keys = sorted(item_freq)
    fmap = F.map_from_arrays(F.lit(keys), F.lit([int(item_freq[k]) for k in keys]))
    ranked = F.transform("_ante", lambda x: F.struct(F.coalesce(F.element_at(fmap, x), F.lit(0)).alias("f"), x.alias("x")))
    return ante.withColumn("_key", F.array_min(ranked)["x"])


def _spread(rules: DataFrame, n_rules: int | None) -> DataFrame:
    """Hash the rules by antecedent into enough partitions for their counted size, so
    the grouping that follows needs no further shuffle and no task gets too many."""
    if n_rules is None:
        return rules
    from affinity.operators.mining import partitions_for
    return rules.repartition(partitions_for(rules.sparkSession, n_rules), F.sort_array("antecedent"))


def _maybe_broadcast(df: DataFrame, n_rows: int | None, max_rows: int) -> DataFrame:
    return F.broadcast(df) if n_rows is not None and n_rows <= max_rows else df


def _probe(baskets: DataFrame, index: DataFrame, items_col: str, user_col: str) -> DataFrame:
    probe = baskets.select(user_col, F.col(items_col).alias("_items"), F.explode(items_col).alias("_key"))
    return probe.join(index, "_key").filter(F.size(F.array_except("_ante", "_items")) == 0)


def matching_rules(baskets: DataFrame, rules: DataFrame, items_col: str = "items", user_col: str = USER,
                   n_rules: int | None = None, max_broadcast_rules: int = 500_000,
                   item_freq: dict | None = None) -> DataFrame:
    """Every (user, rule) pair whose antecedent is a subset of the user's items, with
    the rule's consequent ``_cons`` and metrics.

    The rule table is broadcast only when the caller has counted it and it is within
    ``max_broadcast_rules``; otherwise the join shuffles on the key item and adaptive
    execution splits hot keys."""
    index = rules.select(F.sort_array("antecedent").alias("_ante"), F.col("consequent")[0].alias("_cons"),
                         *[c for c in ("confidence", "lift") if c in rules.columns])
    if item_freq:
        names, posmap = _positions(item_freq)
        index = _maybe_broadcast(_antecedent_key(index, item_freq).select("*", *_masks(F.col("_ante"), posmap, names, "_amask")),
                                 n_rules, max_broadcast_rules)
        probe = baskets.select(user_col, F.col(items_col).alias("_items"), *_masks(F.col(items_col), posmap, names, "_bmask"),
                               F.explode(items_col).alias("_key"))
        return probe.join(index, "_key").filter(_held(names))
    index = _maybe_broadcast(_antecedent_key(index, item_freq), n_rules, max_broadcast_rules)
    return _probe(baskets, index, items_col, user_col)


def _positions(item_freq: dict):
    names = sorted(item_freq)
    return names, F.map_from_arrays(F.lit(names), F.lit(list(range(len(names)))))


def _words(names: list) -> range:
    """The 64-bit words that hold a bit for each name."""
    return range((len(names) + 63) // 64)


def _masks(col: Column, posmap: Column, names: list, prefix: str) -> list[Column]:
    """Bit set of the array's items that have a position, a column for every 64 names; other
    items are ignored."""
    def mask(word: int) -> Column:
        return F.aggregate(col, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseOR(_bit(F.try_element_at(posmap, x), word)))

    return [mask(w).alias(f"{prefix}{w}") for w in _words(names)]


def _bit(pos: Column, word: int) -> Column:
    """The 64-bit word with only bit ``pos`` set, 0 if that bit lies in another word."""
    own = (pos >= 64 * word) & (pos < 64 * (word + 1))
    return F.when(own, F.call_function("shiftleft", F.lit(1).cast("bigint"), pos - 64 * word)).otherwise(F.lit(0).cast("bigint"))


def _held(names: list) -> Column:
    """Whether the basket has every item of the antecedent."""
    return reduce(Column.__and__, [F.col(f"_amask{w}").bitwiseAND(F.bitwise_not(f"_bmask{w}")) == 0 for w in _words(names)])


def recommender(rules: DataFrame, n_rules: int | None = None, max_broadcast_rules: int = 500_000,
                item_freq: dict | None = None) -> Callable[..., DataFrame]:
    """``recommend`` for a rule table that serves several tables of baskets: the rules are prepared once.

    Counted rules are first reduced to the few that recommend as much as all of them. If these number at most
    ``max_broadcast_rules``, they are sent to every task and looked up for many baskets at once, without a shuffle."""
    if n_rules is not None and n_rules > MANY_RULES:
        rules = stored(shortest_rules(rules), "shortest-rules")
        n_rules = rules.count()
    found = new_items(rules) if n_rules is not None and n_rules <= max_broadcast_rules else None

    def add(baskets: DataFrame, items_col: str = "items", user_col: str = USER, out_col: str = "prediction") -> DataFrame:
        if found is not None:
            return baskets.withColumn(out_col, found(F.col(items_col)))
        return _joined(baskets, rules, items_col, user_col, out_col, n_rules, max_broadcast_rules, item_freq)
    return add


def recommend(baskets: DataFrame, rules: DataFrame, items_col: str = "items", user_col: str = USER,
              out_col: str = "prediction", n_rules: int | None = None,
              max_broadcast_rules: int = 500_000, item_freq: dict | None = None) -> DataFrame:
    """Add ``out_col``: the sorted distinct consequents of every rule whose antecedent is
    a subset of the basket, less items already in it; ``[]`` when nothing matches."""
    return recommender(rules, n_rules, max_broadcast_rules, item_freq)(baskets, items_col, user_col, out_col)


def _joined(baskets: DataFrame, rules: DataFrame, items_col: str, user_col: str, out_col: str, n_rules: int | None,
            max_broadcast_rules: int, item_freq: dict | None) -> DataFrame:
    """``recommend`` for rules that weren't counted or are too many to send to every task.

    Rules are first grouped by antecedent, so each distinct antecedent is tested once
    per candidate basket whatever the number of consequents it has. When the frequent
    items are given, antecedents, baskets and consequent sets are bit masks: the
    subset test is one bitwise operation for every 64 items and a user's prediction is the OR of the
    consequent masks of the antecedents it holds, aggregated map-side."""
    empty = F.array().cast("array<string>")
    if item_freq:
        names, posmap = _positions(item_freq)
        grouped = (_spread(rules, n_rules).groupBy(F.sort_array("antecedent").alias("_ante"))
                   .agg(*[F.bit_or(_bit(F.try_element_at(posmap, F.col("consequent")[0]), w)).alias(f"_cmask{w}")
                          for w in _words(names)])
                   .select("*", *_masks(F.col("_ante"), posmap, names, "_amask")))
        index = _maybe_broadcast(_antecedent_key(grouped, item_freq).drop("_ante"), n_rules, max_broadcast_rules)
        probe = baskets.select(user_col, *_masks(F.col(items_col), posmap, names, "_bmask"),
                               F.explode(items_col).alias("_key"))
        new = [F.col(f"_p{w}").bitwiseAND(F.bitwise_not(f"_bmask{w}")) for w in _words(names)]
        per_user = (probe.join(index, "_key").filter(_held(names))
                    .groupBy(user_col, *[f"_bmask{w}" for w in _words(names)])
                    .agg(*[F.bit_or(f"_cmask{w}").alias(f"_p{w}") for w in _words(names)])
                    .select(user_col, F.array(*new).alias("_p")))
        decoded = F.filter(F.lit(names), lambda x, i: F.call_function(
            "getbit", F.get("_p", F.floor(i / 64).cast("int")), i % 64) == 1)
        return (baskets.join(per_user, user_col, "left")
                .withColumn(out_col, F.when(F.col("_p").isNull(), empty).otherwise(decoded))
                .drop("_p"))
    grouped = (_spread(rules, n_rules).groupBy(F.sort_array("antecedent").alias("_ante"))
               .agg(F.collect_set(F.col("consequent")[0]).alias("_conss")))
    index = _maybe_broadcast(_antecedent_key(grouped, item_freq), n_rules, max_broadcast_rules)
    matched = _probe(baskets, index, items_col, user_col)
    per_user = (matched.select(user_col, F.explode("_conss").alias("_cons"))
                .groupBy(user_col).agg(F.collect_set("_cons").alias("_pred")))
    return (baskets.join(per_user, user_col, "left")
            .withColumn(out_col, F.sort_array(F.array_except(F.coalesce("_pred", empty), F.col(items_col))))
            .drop("_pred"))


def evaluate(predictions: DataFrame, pred_col: str = "prediction", held_col: str = "held_out") -> DataFrame:
    """Test users, users with a non-empty prediction, users whose prediction holds the
    hidden item, and the two rates over all test users (0.0 when there are none)."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.size(pred_col) > 0).alias("n_covered"),
        F.count_if(F.array_contains(pred_col, F.col(held_col))).alias("n_hit"),
    )
    rate = lambda c: F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("n_test").cast("double")), F.lit(0.0))
    return agg.select("n_test", "n_covered", "n_hit", rate("n_covered").alias("coverage"), rate("n_hit").alias("hit_rate"))


def top_recommendations(baskets: DataFrame, rules: DataFrame, k: int = 3, items_col: str = "items",
                        user_col: str = USER, n_rules: int | None = None,
                        max_broadcast_rules: int = 500_000, item_freq: dict | None = None) -> DataFrame:
    """Per user, the ``k`` best new items: score is the highest confidence of a
    matching rule recommending the item, ties broken by the highest lift, then the
    item. A user has at most one candidate per item, so the window is bounded.

    Rules that were counted and number at most ``max_broadcast_rules`` are sent to every task and looked up for many
    baskets at once: a large basket holds thousands of antecedents, so no row is made for each."""
    if n_rules is not None and n_rules <= max_broadcast_rules:
        return best_new_items(baskets, rules, k, items_col, user_col)
    matched = matching_rules(baskets, rules, items_col, user_col, n_rules, max_broadcast_rules, item_freq)
    cand = (matched.filter(~F.array_contains("_items", F.col("_cons")))
            .groupBy(user_col, F.col("_cons").alias("category_name"))
            .agg(F.max("confidence").alias("score"), F.max("lift").alias("best_lift")))
    w = Window.partitionBy(user_col).orderBy(F.col("score").desc(), F.col("best_lift").desc(), F.col("category_name").asc())
    return (cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(k))
            .select(user_col, "rank", "category_name", "score", "best_lift"))
