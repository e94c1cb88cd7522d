"""The whole affinity run over a viewing log, stage by stage, with stored stages.

    log -> audit -> valid rows -> distinct pairs -> drop rare items -> baskets
        -> cutoff and outliers -> clean pairs -> dominant items -> kept baskets -> split
    train -> fallback ladder (itemsets, raw rules) -> quality rules -> top k, best rule
    test  -> leave last out -> recommend with raw rules -> coverage, hit rate

Every stage is written once to a ``StageStore`` and read back from there, which cuts
lineage, lets any later query reuse it, and lets a stopped run resume where it ended.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.config import AffinityConfig
from affinity.operators import baskets as B
from affinity.operators import cleaning as C
from affinity.operators import mining as M
from affinity.operators import recommend as E
from affinity.operators import rules as R
from affinity.plans.store import StageStore, input_identity, run_root

SUMMARY_SCHEMA = (
    "n_baskets_all bigint, n_baskets bigint, n_train bigint, n_test bigint, mean_basket_size double, "
    "n_itemsets bigint, n_raw_rules bigint, n_quality_rules bigint, coverage double, hit_rate double, "
    "min_support double, min_confidence double")


class AffinityRun:
    """Lazily computed, stored stages of one run. Attribute access runs a stage (and
    the stages it needs) only if it has not been committed yet."""

    def __init__(self, spark: SparkSession, log: DataFrame, config: AffinityConfig | None = None,
                 root: str | None = None, kind: str = "affinity"):
        self.spark = spark
        self.cfg = config or AffinityConfig()
        C.require_columns(log, self.cfg.user_col, self.cfg.item_col)
        self.log = log
        self.u, self.i = self.cfg.user_col, self.cfg.item_col
        root = root or run_root(spark, kind, input_identity(log), self.cfg.fingerprint(), tuple(log.columns))
        self.store = StageStore(spark, root)

    # ---- cleaning -------------------------------------------------------------
    def _valid_kwargs(self):
        c = self.cfg
        return dict(placeholders=c.placeholders, pattern=c.pattern, min_length=c.min_length)

    @cached_property
    def audit(self) -> DataFrame:
        return self.store.table("invalid_row_audit", lambda: C.invalid_row_audit(
            self.log, self.u, self.i, self.cfg.placeholders, self.cfg.pattern))

    @property
    def valid(self) -> DataFrame:
        return C.valid_rows(self.log, self.u, self.i, **self._valid_kwargs())

    @property
    def filled(self) -> DataFrame:
        return C.fill_attributes(self.valid, value=self.cfg.fill_value)

    @cached_property
    def pairs(self) -> DataFrame:
        """Distinct pairs of the valid rows with their attributes filled, as the original
        job did; the fill only touches columns the pairs drop, so Spark prunes it."""
        return self.store.table("distinct_pairs", lambda: C.distinct_pairs(self.filled, self.u, self.i))

    @cached_property
    def category_counts(self) -> DataFrame:
        return self.store.table("category_user_counts", lambda: C.category_user_counts(self.pairs, self.u, self.i))

    @property
    def rare_dropped(self) -> DataFrame:
        return C.drop_rare_items(self.pairs, self.category_counts, self.cfg.min_users, self.i)

    @cached_property
    def user_baskets(self) -> DataFrame:
        """Baskets after the rare-item filter and before the outlier filter; their size
        is each user's distinct item count."""
        return self.store.table("baskets_before_outliers", lambda: B.build_baskets(self.rare_dropped, self.u, self.i))

    @property
    def user_counts(self) -> DataFrame:
        return self.user_baskets.select(self.u, F.size("items").cast("bigint").alias("n_item"))

    @cached_property
    def cutoff(self):
        def build():
            if self.cfg.relative_error > 0:
                # An error as large as the share above the cutoff would allow the largest count, and so drop no outlier;
                # their huge baskets then make nearly every set of items frequent.
                error = min(self.cfg.relative_error, (1 - self.cfg.quantile) / 100) or self.cfg.relative_error
                v = C.scalar(C.activity_cutoff_approx(self.user_counts, self.cfg.quantile, error))
            else:
                v = C.scalar(C.activity_cutoff(self.user_counts, self.cfg.quantile))
            return {"cutoff": v}
        return self.store.value("cutoff", build)["cutoff"]

    @property
    def outliers(self) -> DataFrame:
        return C.outlier_users(self.user_counts, self.cutoff, self.u)

    @cached_property
    def watcher_baskets(self) -> DataFrame:
        def build():
            if self.cutoff is None:
                return self.user_baskets
            return self.user_baskets.filter(F.size("items") <= F.lit(self.cutoff))
        return self.store.table("watcher_baskets", build)

    @cached_property
    def clean_pairs(self) -> DataFrame:
        return self.store.table("clean_pairs", lambda: B.explode_baskets(self.watcher_baskets, self.u, self.i))

    @cached_property
    def counts(self) -> dict:
        """Scalars of the cleaning report, counted once."""
        def build():
            n_rows = self.log.count()
            before = self.category_counts.count()
            after = self.category_counts.filter(F.col("n_user") >= F.lit(self.cfg.min_users)).count()
            n_out = self.outliers.count()
            n_clean = self.clean_pairs.count()
            n_baskets_all = self.watcher_baskets.count()
            return {"n_rows_raw": n_rows, "n_categories_before": before, "n_categories_after": after,
                    "n_outlier_watchers": n_out, "n_pairs_clean": n_clean, "n_baskets_all": n_baskets_all}
        return self.store.value("cleaning_counts", build)

    @property
    def cleaning_report(self) -> DataFrame:
        c = self.counts
        frac = None if not c["n_rows_raw"] else c["n_pairs_clean"] / c["n_rows_raw"]
        return self.spark.createDataFrame(
            [(c["n_rows_raw"], c["n_categories_before"], c["n_categories_after"], None if self.cutoff is None else int(self.cutoff),
              c["n_outlier_watchers"], c["n_pairs_clean"], frac)],
            "n_rows_raw bigint, n_categories_before bigint, n_categories_after bigint, cutoff bigint, "
            "n_outlier_watchers bigint, n_pairs_clean bigint, retained_fraction double")

    # ---- baskets --------------------------------------------------------------
    @cached_property
    def dominant(self) -> DataFrame:
        def build():
            counts = (self.category_counts if self.cfg.dominant_by == "all_watchers"
                      else B.item_basket_counts(self.watcher_baskets, self.i))
            return B.dominant_items(counts, self.counts["n_baskets_all"], self.cfg.max_share, self.i)
        return self.store.table("dominant_categories", build)

    @cached_property
    def dominant_list(self) -> list[str]:
        return self.store.value("dominant_list", lambda: {"items": sorted(
            r[0] for r in self.dominant.select(self.i).collect())})["items"]

    @property
    def without_dominant(self) -> DataFrame:
        return B.remove_items(self.watcher_baskets, self.dominant_list)

    @cached_property
    def baskets(self) -> DataFrame:
        return self.store.table("baskets", lambda: B.filter_min_size(self.without_dominant, self.cfg.min_items))

    @cached_property
    def split(self) -> DataFrame:
        c = self.cfg
        return self.store.table("basket_split", lambda: B.split_baskets(
            self.baskets, c.train_fraction, c.seed, c.split_method, self.u))

    @cached_property
    def train(self) -> DataFrame:
        return self.store.table("train", lambda: self.split.filter(F.col("split") == "train").select(self.u, "items"))

    @cached_property
    def test(self) -> DataFrame:
        return self.store.table("test", lambda: self.split.filter(F.col("split") == "test").select(self.u, "items"))

    @cached_property
    def basket_counts(self) -> dict:
        def build():
            row = self.baskets.agg(F.count(F.lit(1)), F.avg(F.size("items"))).first()
            return {"n_baskets": row[0], "mean_basket_size": row[1],
                    "n_train": self.train.count(), "n_test": self.test.count()}
        return self.store.value("basket_counts", build)

    @property
    def basket_stats(self) -> DataFrame:
        return B.basket_stats(self.counts["n_baskets_all"], self.baskets)

    # ---- mining ---------------------------------------------------------------
    def _min_count(self, min_support: float) -> int:
        return M.min_count(min_support, self.basket_counts["n_train"])

    def itemsets_at(self, min_support: float) -> DataFrame:
        """Frequent itemsets of the training baskets. Stored by minimum count, so
        supports that need the same count share one fit."""
        m = self._min_count(min_support)

        def build():
            if not self.basket_counts["n_train"]:
                return M.empty_itemsets(self.train)
            return M.frequent_itemsets(self.train, min_support, num_partitions=self.cfg.fpgrowth_partitions)
        return self.store.table(f"itemsets_m{m}", build)

    def rules_at(self, min_support: float, min_confidence: float) -> DataFrame:
        n = self.basket_counts["n_train"]
        m = self._min_count(min_support)
        return self.store.table(f"rules_m{m}_c{min_confidence!r}", lambda: M.rules_from_itemsets(
            self.itemsets_at(min_support), n, min_confidence))

    def support_sweep(self, supports, min_confidence: float = 0.10) -> DataFrame:
        """Itemset count, rule count and longest itemset at each support. Itemsets and
        rules at a higher support are those at the lowest one whose count reaches the
        higher minimum, so one fit at the lowest support serves every level."""
        supports = sorted(supports, reverse=True)
        lowest = supports[-1]
        its = self.itemsets_at(lowest)
        rules = self.rules_at(lowest, min_confidence)
        ms = [self._min_count(s) for s in supports]
        a = its.agg(*[F.count_if(F.col("freq") >= m).alias(f"i{k}") for k, m in enumerate(ms)],
                    *[F.max(F.when(F.col("freq") >= m, F.size("items"))).alias(f"x{k}") for k, m in enumerate(ms)]).first()
        b = rules.agg(*[F.count_if(F.col("support_count") >= m).alias(f"r{k}") for k, m in enumerate(ms)]).first()
        rows = [(float(s), int(a[f"i{k}"] or 0), int(b[f"r{k}"] or 0), int(a[f"x{k}"] or 0)) for k, s in enumerate(supports)]
        return self.spark.createDataFrame(rows, "min_support double, n_itemsets bigint, n_rules bigint, max_itemset_size int")

    def _count(self, stage: str, df_fn) -> int:
        return self.store.value(f"count_{stage}", lambda: {"n": df_fn().count()})["n"]

    @cached_property
    def attempts(self) -> list[dict]:
        """Try the ladder in order; stop at the first step with any raw rule."""
        def build():
            tried = []
            for k, (s, c) in enumerate(self.cfg.ladder, start=1):
                m = self._min_count(s)
                n_its = self._count(f"itemsets_m{m}", lambda: self.itemsets_at(s))
                n_rules = self._count(f"rules_m{m}_c{c!r}", lambda: self.rules_at(s, c))
                tried.append({"attempt": k, "min_support": s, "min_confidence": c,
                              "n_itemsets": n_its, "n_rules": n_rules})
                if n_rules > 0:
                    break
            return {"attempts": tried}
        return self.store.value("ladder", build)["attempts"]

    @property
    def used(self) -> dict:
        return self.attempts[-1]

    @property
    def attempts_report(self) -> DataFrame:
        last = len(self.attempts)
        rows = [(a["attempt"], float(a["min_support"]), float(a["min_confidence"]), a["n_itemsets"],
                 a["n_rules"], a["attempt"] == last) for a in self.attempts]
        return self.spark.createDataFrame(rows, "attempt int, min_support double, min_confidence double, "
                                                "n_itemsets bigint, n_rules bigint, used boolean")

    @property
    def itemsets(self) -> DataFrame:
        return self.itemsets_at(self.used["min_support"])

    @property
    def raw_rules(self) -> DataFrame:
        u = self.used
        return self.rules_at(u["min_support"], u["min_confidence"]).withColumn(
            "attempt", F.lit(u["attempt"]).cast("int"))

    @cached_property
    def quality_rules(self) -> DataFrame:
        return self.store.table("quality_rules", lambda: M.filter_quality_rules(
            self.raw_rules, self.cfg.min_lift, self.cfg.min_count))

    @property
    def n_quality_rules(self) -> int:
        return self._count("quality_rules", lambda: self.quality_rules)

    @cached_property
    def top(self) -> DataFrame:
        return self.store.table("top_rules", lambda: R.top_rules(self.quality_rules, self.cfg.k))

    @cached_property
    def best(self) -> DataFrame:
        return self.store.table("best_rule", lambda: R.best_rule(self.quality_rules))

    # ---- evaluation -----------------------------------------------------------
    @property
    def held_out(self) -> DataFrame:
        return B.leave_last_out(self.test, self.u)

    @cached_property
    def item_freq(self) -> dict:
        """Basket counts of the frequent single items of the attempt used; bounded by
        (total basket size / minimum count)."""
        rows = self.itemsets.filter(F.size("items") == 1).select(F.col("items")[0], "freq").collect()
        return {r[0]: r[1] for r in rows}

    def predictions(self, rules: DataFrame, n_rules: int, baskets: DataFrame | None = None,
                    items_col: str = "history", out_col: str = "prediction") -> DataFrame:
        return E.recommend(self.held_out if baskets is None else baskets, rules, items_col=items_col,
                           user_col=self.u, out_col=out_col, n_rules=n_rules,
                           max_broadcast_rules=self.cfg.max_broadcast_rules, item_freq=self.item_freq)

    @cached_property
    def raw_predictions(self) -> DataFrame:
        return self.store.table("predictions_raw", lambda: self.predictions(self.raw_rules, self.used["n_rules"]))

    @cached_property
    def quality_predictions(self) -> DataFrame:
        return self.store.table("predictions_quality", lambda: self.predictions(self.quality_rules, self.n_quality_rules))

    @cached_property
    def scores(self) -> DataFrame:
        return self.store.table("holdout_scores", lambda: E.evaluate(self.raw_predictions))

    @property
    def holdout_evaluation(self) -> DataFrame:
        p = self.raw_predictions
        return p.select(self.u, "history", "held_out", "prediction",
                        (F.size("prediction") > 0).alias("covered"),
                        F.array_contains("prediction", F.col("held_out")).alias("hit"))

    @property
    def summary(self) -> DataFrame:
        """One row over the whole run; a log without a valid row gives zero counts,
        rates 0.0, a NULL mean and the last ladder step."""
        self.ensure("audit")
        bc = self.basket_counts
        sc = self.scores.first()
        u = self.used
        row = (self.counts["n_baskets_all"], bc["n_baskets"], bc["n_train"], bc["n_test"], bc["mean_basket_size"],
               u["n_itemsets"], u["n_rules"], self.n_quality_rules, float(sc["coverage"]), float(sc["hit_rate"]),
               float(u["min_support"]), float(u["min_confidence"]))
        return self.spark.createDataFrame([row], SUMMARY_SCHEMA)

    def ensure(self, *stages: str) -> None:
        """Compute and commit the named stages (attribute names) unless already stored."""
        for stage in stages:
            getattr(self, stage)

    def run(self) -> DataFrame:
        """Run every stage (audit, cleaning report, stored tables, ladder report, top
        list and best rule included) and return the summary row."""
        self.ensure("audit", "clean_pairs", "counts", "train", "test", "attempts", "top", "best")
        return self.summary
