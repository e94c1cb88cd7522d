"""Frequent itemsets and association rules.

Itemsets come from MLlib's parallel FP-Growth (Han et al., 2000; Li et al., 2008),
which never enumerates the subsets of a basket: it ships conditional transactions
to item-keyed partitions and grows FP-trees there. Rules are derived from the
itemsets with DataFrame joins, so every metric is exact and computed in one order:

    support = f(A+c) / N    confidence = f(A+c) / f(A)    lift = confidence / (f({c}) / N)
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "lift", "support", "support_count"]


def partitions_for(spark, rows: int, rows_per_partition: int = 50_000) -> int:
    """A shuffle partition count that keeps about ``rows_per_partition`` rows per task,
    never below the session's own setting: heavy shuffles grow with their input instead
    of a fixed count that only suits small data."""
    base = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(base, -(-int(rows) // rows_per_partition))


def min_count(min_support: float, n: int) -> int:
    """The smallest basket count a frequent itemset needs, as FP-Growth computes it:
    the product in double precision, rounded up (support 0.07 of 100 baskets needs 8)."""
    import math
    return int(math.ceil(float(min_support) * float(n)))


def frequent_itemsets(baskets: DataFrame, min_support: float, items_col: str = "items",
                      num_partitions: int | None = None) -> DataFrame:
    """Every itemset held by at least ``ceil(min_support * N)`` baskets, sorted, with
    its count ``freq``. N counts every non-NULL basket. Fitting runs Spark jobs at once.
    """
    src = baskets.select(F.array_distinct(F.col(items_col)).alias("items")).filter(F.col("items").isNotNull())
    parts = int(num_partitions or max(2 * src.sparkSession.sparkContext.defaultParallelism, src.rdd.getNumPartitions()))
    fp = FPGrowth(itemsCol="items", minSupport=float(min_support), minConfidence=1.0, numPartitions=parts)
    # Building the trees is slow for the few bytes that baskets have, so they are dealt out evenly.
    model = fp.fit(src.repartition(parts))
    # FP-Growth leaves its output where the conditional trees were mined, which is
    # uneven; spreading it evenly keeps every later stage over itemsets balanced.
    return (model.freqItemsets.repartition(parts)
            .select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint").alias("freq")))


def frequent_itemsets_min_count(baskets: DataFrame, count: int, items_col: str = "items",
                                num_partitions: int | None = None) -> DataFrame:
    """Itemsets held by at least ``count`` of the given baskets, whatever their number.

    Used when baskets were pruned to frequent items beforehand and the basket count
    that defines support differs from the number of rows."""
    rows = baskets.count()
    if rows == 0 or count > rows:
        return empty_itemsets(baskets, items_col)
    return frequent_itemsets(baskets, max(count - 0.5, 0.5) / rows, items_col, num_partitions)


def empty_itemsets(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """A typed empty itemset table, for inputs without baskets."""
    t = baskets.schema[items_col].dataType.simpleString()
    return baskets.sparkSession.createDataFrame([], f"items {t}, freq bigint")


def rules_from_itemsets(itemsets: DataFrame, n: int | None, min_confidence: float,
                        by: list[str] | None = None) -> DataFrame:
    """One-consequent rules ``A -> c`` for every frequent itemset ``S = A + c`` with
    ``|S| >= 2`` and ``f(S)/f(A) >= min_confidence``.

    Frequent itemsets are closed under subsets, so ``A`` and ``{c}`` are always found.
    The single-item table is bounded by the number of frequent items. With ``by``, the
    itemsets of several groups are handled at once: ``by`` columns are join keys and the
    basket count of each group is read from the itemsets' ``_n`` column.
    """
    by = list(by or [])
    if not by and not n:
        return _empty_rules(itemsets)
    nd = F.col("_n").cast("double") if by else F.lit(float(n))
    keep = by + (["_n"] if by else [])
    # Each itemset is joined to its antecedent on the sorted array itself. Both sides
    # are hash partitioned on exactly the join keys, into enough partitions for the
    # counted candidate rows, so the sort-merge join adds no shuffle and no task holds
    # more than a bounded slice whatever the session's default partition count.
    n_cand = itemsets.agg(F.sum(F.when(F.size("items") >= 2, F.size("items")))).first()[0] or 0
    parts = partitions_for(itemsets.sparkSession, n_cand)
    keys = by + ["_a"]
    cand = (itemsets.filter(F.size("items") >= 2)
            .select(*keep, F.col("items").alias("_s"), F.col("freq").alias("_fs"), F.explode("items").alias("_c"))
            .withColumn("_a", F.array_remove("_s", F.col("_c")))
            .repartition(parts, *keys))
    ante = (itemsets.select(*by, F.col("items").alias("_a"), F.col("freq").alias("_fa"))
            .repartition(parts, *keys))
    # Single items number at most (total basket size / minimum count): a bounded table,
    # broadcast so the large candidate side is never shuffled on its few item keys.
    single = F.broadcast(itemsets.filter(F.size("items") == 1)
                         .select(*by, F.col("items")[0].alias("_c"), F.col("freq").alias("_fc")))
    conf = F.col("_fs") / F.col("_fa")
    return (cand.join(ante, keys)
            .join(single, by + ["_c"])
            .withColumn("confidence", conf)
            .filter(F.col("confidence") >= F.lit(float(min_confidence)))
            .select(*by,
                    F.col("_a").alias("antecedent"),
                    F.array(F.col("_c")).alias("consequent"),
                    "confidence",
                    (F.col("confidence") / (F.col("_fc") / nd)).alias("lift"),
                    (F.col("_fs") / nd).alias("support"),
                    F.col("_fs").cast("bigint").alias("support_count")))


def _empty_rules(itemsets: DataFrame) -> DataFrame:
    t = itemsets.schema["items"].dataType
    return itemsets.sparkSession.createDataFrame(
        [], f"antecedent {t.simpleString()}, consequent {t.simpleString()}, confidence double, "
            "lift double, support double, support_count bigint")


def association_rules(baskets: DataFrame, min_support: float = 0.001, min_confidence: float = 0.10,
                      items_col: str = "items", n: int | None = None,
                      num_partitions: int | None = None) -> DataFrame:
    """Mine and derive rules in one call; ``n`` is counted when not given."""
    n = baskets.filter(F.col(items_col).isNotNull()).count() if n is None else n
    its = frequent_itemsets(baskets, min_support, items_col, num_partitions)
    return rules_from_itemsets(its, n, min_confidence)


def with_support_count(rules: DataFrame, n: int) -> DataFrame:
    """The number of baskets behind each rule from its support, rounded (a truncated
    product can lose one)."""
    return rules.withColumn("support_count", F.round(F.col("support") * F.lit(float(n))).cast("bigint"))


def filter_quality_rules(rules: DataFrame, min_lift: float = 1.2, min_count: int = 30) -> DataFrame:
    """Rules with a clear positive association (``lift >= min_lift``) backed by at
    least ``min_count`` baskets."""
    return rules.filter((F.col("lift") >= F.lit(float(min_lift))) & (F.col("support_count") >= F.lit(int(min_count))))


def rule_order(antecedent: str = "antecedent", consequent: str = "consequent") -> list:
    """Total order: lift, confidence, count descending, then the sides as text."""
    return [F.col("lift").desc(), F.col("confidence").desc(), F.col("support_count").desc(),
            F.array_join(antecedent, ", ").asc(), F.array_join(consequent, ", ").asc()]


def mine_with_fallback(train: DataFrame, ladder=((0.001, 0.10), (0.0005, 0.05), (0.0001, 0.05)),
                       items_col: str = "items"):
    """Try (min_support, min_confidence) steps in order and stop at the first step that
    yields any rule; if none does, the last step is kept. Returns the itemsets and
    rules of that step and one report row per step tried. Each step is one
    distributed fit; nothing but counts returns to the driver."""
    n = train.filter(F.col(items_col).isNotNull()).count()
    tried = []
    its = rules = None
    for k, (s, c) in enumerate(ladder, start=1):
        its = (frequent_itemsets(train, s, items_col) if n else empty_itemsets(train, items_col)).checkpoint()
        rules = rules_from_itemsets(its, n, c).checkpoint()
        n_rules = rules.count()
        tried.append((k, float(s), float(c), its.count(), n_rules))
        if n_rules > 0:
            break
    report = train.sparkSession.createDataFrame(
        [(k, s, c, i, r, k == len(tried)) for k, s, c, i, r in tried],
        "attempt int, min_support double, min_confidence double, n_itemsets bigint, n_rules bigint, used boolean")
    return its, rules.withColumn("attempt", F.lit(len(tried)).cast("int")), report
