"""Mining many groups (platforms, countries, periods) with few FP-Growth fits.

Each group g has its own basket count N_g and so its own minimum count
m_g = ceil(min_support * N_g), or the count that rules must reach if that is larger. Groups are put in classes by floor(log2(m_g)); one fit
per class mines every group of the class together, with each item tagged by its
group so no itemset mixes groups, at the smallest minimum count of the class. Each
group's itemsets are then cut back to its own m_g. The number of fits grows with
log N, not with the number of groups, and no fit mines below half of any of its
groups' own thresholds.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.mining import min_count, rules_from_itemsets
from affinity.storage import stored

_SEP = "\u0001"


def _itemsets_by_id(baskets: DataFrame, group_col: str, min_support: float,
                    least_count: int = 1, items_col: str = "items", num_partitions: int | None = None):
    """Itemsets keyed by a non-NULL group number ``_gid``, and the expression that turns
    ``_gid`` back into the group value (NULL groups included)."""
    stats = baskets.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least_count).collect()
    if not stats:
        gtype = baskets.schema[group_col].dataType
        empty = baskets.sparkSession.createDataFrame([], "_gid int, items array<string>, freq bigint, _n bigint")
        return empty, F.lit(None).cast(gtype)
    # One row per group: the group table is a dimension (platforms, countries, periods).
    groups = [(r[0], int(r[1]), max(least_count, min_count(min_support, int(r[1])))) for r in stats]
    gid = {g: k for k, (g, _, _) in enumerate(groups)}
    classes: dict[int, list[int]] = {}
    for g, _, m in groups:
        classes.setdefault(int(math.floor(math.log2(max(m, 1)))), []).append(gid[g])
    g_col = F.col(group_col)
    non_null = [g for g, _, _ in groups if g is not None]
    null_id = F.lit(gid[None]) if None in gid else F.lit(None).cast("int")
    to_id = F.map_from_arrays(F.lit(non_null), F.lit([gid[g] for g in non_null])) if non_null else None
    id_of = F.when(g_col.isNull(), null_id).otherwise(
        F.element_at(to_id, g_col) if to_id is not None else F.lit(None).cast("int"))
    # One fit per class reads the baskets again; a reliable checkpoint computes them once.
    tagged = baskets.select(id_of.alias("_gid"), F.array_distinct(items_col).alias("_items")).checkpoint()
    minc = {gid[g]: m for g, _, m in groups}
    sizes = {gid[g]: n for g, n, _ in groups}
    out = None
    for _, members in sorted(classes.items()):
        part = tagged.filter(F.col("_gid").isin(members))
        n_class = sum(sizes[m] for m in members)
        m_low = min(minc[m] for m in members)
        enc = part.select(F.transform("_items", lambda x: F.concat(F.col("_gid").cast("string"), F.lit(_SEP), x)).alias("items"))
        fp = FPGrowth(itemsCol="items", minSupport=(m_low - 0.5) / n_class, minConfidence=1.0)
        if num_partitions:
            fp = fp.setNumPartitions(int(num_partitions))
        its = fp.fit(enc).freqItemsets
        dec = its.select(
            F.substring_index(F.col("items")[0], _SEP, 1).cast("int").alias("_gid"),
            F.sort_array(F.transform("items", lambda x: F.substring_index(x, _SEP, -1))).alias("items"),
            F.col("freq").cast("bigint").alias("freq"))
        out = dec if out is None else out.unionByName(dec)
    thr = F.map_from_arrays(F.lit(list(minc)), F.lit([minc[k] for k in minc]))
    nmap = F.map_from_arrays(F.lit(list(sizes)), F.lit([sizes[k] for k in sizes]))
    gtype = baskets.schema[group_col].dataType
    from_id = (F.map_from_arrays(F.lit([gid[g] for g in non_null]), F.lit(non_null)) if non_null else None)
    gval = (F.element_at(from_id, F.col("_gid")) if from_id is not None else F.lit(None)).cast(gtype)
    its = (out.filter(F.col("freq") >= F.element_at(thr, F.col("_gid")))
           .select("_gid", "items", "freq", F.element_at(nmap, F.col("_gid")).cast("bigint").alias("_n")))
    # Rule derivation reads the itemsets several times.
    return stored(its, "itemsets"), gval


def grouped_rules(baskets: DataFrame, group_col: str, min_support: float, min_confidence: float,
                  least_count: int = 1, items_col: str = "items") -> DataFrame:
    """Association rules mined separately per group, with the group column first.

    Only rules backed by ``least_count`` baskets or more are wanted; as every part of such a
    rule's itemset is as frequent, small groups needn't be mined below that count."""
    its, gval = _itemsets_by_id(baskets, group_col, min_support, least_count, items_col)
    rules = rules_from_itemsets(its, None, min_confidence, by=["_gid"])
    return rules.select(gval.alias(group_col), *[c for c in rules.columns if c != "_gid"])
