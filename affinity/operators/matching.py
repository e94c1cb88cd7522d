"""Looking up which rules hold in a batch of baskets, with a rule table small enough to send to every task."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 2000


class RuleIndex:
    """Rules by the item of their antecedent that occurs in the fewest antecedents: only baskets with that item are compared
    with them. ``names`` are all items, in the order of their UTF-8 bytes."""

    def __init__(self, rules: list):
        self.names = sorted({x for r in rules for x in (*r[0], r[1])}, key=str.encode)
        self.place = {x: i for i, x in enumerate(self.names)}
        common = Counter(x for r in rules for x in r[0])
        by_key = defaultdict(list)
        for n, r in enumerate(rules):
            by_key[min(r[0], key=lambda x: (common[x], x))].append((self.place[r[1]], n))
        self.groups = []
        for key, found in by_key.items():
            found.sort()
            items = sorted({self.place[x] for _, n in found for x in rules[n][0]})
            column = {x: i for i, x in enumerate(items)}
            needed = np.zeros((len(items), len(found)), "float32")
            for at, (_, n) in enumerate(found):
                needed[[column[self.place[x]] for x in rules[n][0]], at] = 1
            self.groups.append((self.place[key], np.array(items), needed, np.array([c for c, _ in found]), np.array([n for _, n in found])))

    def baskets(self, items) -> np.ndarray:
        """A row for each basket and a column for each item of the rules: 1 if the basket has it."""
        has = np.zeros((len(items), len(self.names)), "float32")
        for row, basket in enumerate(items):
            has[row, [self.place[x] for x in (() if basket is None else basket) if x in self.place]] = 1
        return has

    def held(self, has: np.ndarray) -> Iterator[tuple]:
        """For each group of rules: the baskets looked at, the rules' consequents and numbers, and whether each basket holds
        each antecedent. The rules of a group are in the order of their consequents."""
        for key, items, needed, consequents, numbers in self.groups:
            rows = np.flatnonzero(has[:, key])
            if len(rows):
                yield rows, consequents, numbers, has[np.ix_(rows, items)] @ needed == needed.sum(0)


def new_items(rules: DataFrame) -> Callable[[Column], Column]:
    """A function of an array of items: the sorted items that any of ``rules`` recommends for it and that it lacks."""
    table = rules.select("antecedent", F.col("consequent")[0]).collect()
    sent = rules.sparkSession.sparkContext.broadcast(RuleIndex(table))

    def choose(baskets: pd.Series) -> pd.Series:
        index, found = sent.value, []
        for start in range(0, len(baskets), ROWS):
            has = index.baskets(baskets.iloc[start:start + ROWS])
            new = np.zeros(has.shape, bool)
            for rows, consequents, _, held in index.held(has):
                first = np.flatnonzero(np.diff(consequents, prepend=-1))
                new[np.ix_(rows, consequents[first])] |= np.logical_or.reduceat(held, first, axis=1)
            found += [[index.names[i] for i in np.flatnonzero(row)] for row in new & (has == 0)]
        return pd.Series(found, dtype=object)

    return F.pandas_udf(choose, "array<string>")


def best_new_items(baskets: DataFrame, rules: DataFrame, k: int, items_col: str, user_col: str) -> DataFrame:
    """Per user the ``k`` best items that a rule recommends and the basket lacks, as ``top_recommendations`` defines them.

    Baskets are small but costly to look up, so they are dealt out to many more tasks than their bytes would get."""
    table = rules.select("antecedent", F.col("consequent")[0], "confidence", "lift").collect()
    measures = np.array([(r[2], r[3]) for r in table], "float64").reshape(-1, 2).T
    sent = baskets.sparkSession.sparkContext.broadcast((RuleIndex(table), measures))

    def choose(batches):
        index, (confidence, lift) = sent.value
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.iloc[start:start + ROWS]
                has = index.baskets(part["items"])
                best = np.full((2, *has.shape), -1.0)
                for rows, consequents, numbers, held in index.held(has):
                    first = np.flatnonzero(np.diff(consequents, prepend=-1))
                    where = np.ix_(rows, consequents[first])
                    for one, measure in zip(best, (confidence, lift), strict=True):
                        one[where] = np.maximum(one[where], np.maximum.reduceat(np.where(held, measure[numbers], -1.0), first, axis=1))
                row, item = np.nonzero((best[0] >= 0) & (has == 0))
                score, best_lift = best[:, row, item]
                order = np.lexsort((item, -best_lift, -score, row))
                row, item, score, best_lift = row[order], item[order], score[order], best_lift[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
                top = rank <= k
                if not top.any():  # Spark can't convert the text columns of an empty frame
                    continue
                yield pd.DataFrame({"user": part["user"].to_numpy()[row[top]], "rank": rank[top].astype("int32"),
                                    "category_name": [index.names[i] for i in item[top]], "score": score[top], "best_lift": best_lift[top]})

    kind = baskets.schema[user_col].dataType.simpleString()
    dealt = baskets.repartition(4 * baskets.sparkSession.sparkContext.defaultParallelism)
    return dealt.select(F.col(user_col).alias("user"), F.col(items_col).alias("items")).mapInPandas(
        choose, f"user {kind}, rank int, category_name string, score double, best_lift double").withColumnRenamed("user", user_col)


def rule_counts(baskets: DataFrame, rules: DataFrame, items_col: str = "items") -> DataFrame:
    """``antecedent, item, a, test_count`` for each rule that a basket confirms: the baskets with its antecedent and those
    that also have its consequent ``item``."""
    table = rules.select("antecedent", F.col("consequent")[0]).collect()
    sent = baskets.sparkSession.sparkContext.broadcast((RuleIndex(table), table))

    def count(batches):
        index, known = sent.value
        totals = np.zeros((2, len(known)), "int64")
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                has = index.baskets(batch["items"].iloc[start:start + ROWS])
                for rows, consequents, numbers, held in index.held(has):
                    totals[0, numbers] += held.sum(0)
                    totals[1, numbers] += (held & (has[np.ix_(rows, consequents)] > 0)).sum(0)
        seen = np.flatnonzero(totals[0])
        yield pd.DataFrame({"antecedent": [list(known[n][0]) for n in seen], "item": [known[n][1] for n in seen],
                            "a": totals[0, seen], "test_count": totals[1, seen]})

    return (baskets.select(F.col(items_col).alias("items")).mapInPandas(count, "antecedent array<string>, item string, a long, test_count long")
            .groupBy("antecedent", "item").agg(F.sum("a").alias("a"), F.sum("test_count").alias("test_count")).where("test_count > 0"))
