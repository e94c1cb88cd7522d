"""Saving mined rules as a model and scoring baskets with it later, without mining."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators.recommend import recommend


@dataclass
class RuleModel:
    rules: DataFrame
    params: dict
    item_freq: dict


def save_rule_model(run, path: str | None = None) -> str:
    """Write the raw rules of the ladder step used, the step's thresholds, the number of
    training baskets and the frequent single items, under a new folder; returns it."""
    path = path or f"{run.store.root}/rule_model/model-{uuid.uuid4().hex}"
    u = run.used
    run.raw_rules.write.parquet(f"{path}/rules")
    run.itemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq") \
        .write.parquet(f"{path}/items")
    params = {"attempt": u["attempt"], "min_support": u["min_support"], "min_confidence": u["min_confidence"],
              "n_train": run.basket_counts["n_train"], "n_rules": u["n_rules"]}
    spark = run.spark
    spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "params string").coalesce(1) \
        .write.text(f"{path}/params")
    return path


def load_rule_model(spark: SparkSession, path: str) -> RuleModel:
    """Read a saved model back; rules and metrics are exactly those written."""
    params = json.loads(spark.read.text(f"{path}/params").first()[0])
    items = {r["item"]: r["freq"] for r in spark.read.parquet(f"{path}/items").collect()}
    return RuleModel(spark.read.parquet(f"{path}/rules"), params, items)


def score_with_model(model: RuleModel, baskets: DataFrame, items_col: str = "items",
                     out_col: str = "recommendations", user_col: str = "hash_watcher_id") -> DataFrame:
    """Recommendations of a saved model for any baskets."""
    return recommend(baskets, model.rules, items_col=items_col, user_col=user_col, out_col=out_col,
                     n_rules=model.params.get("n_rules"), item_freq=model.item_freq)
