"""One function per published result, each taking ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables (``watch_log``, ``videos``, ``watchers``,
``categories``, ``lineitem``, ``part`` ...). Results that share stages share one
stored ``AffinityRun``, so the expensive stages (cleaning, mining) are computed once
per input and configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.config import AffinityConfig
from affinity.functions.keys import is_valid, norm_item, norm_user
from affinity.operators import baskets as B
from affinity.operators import cleaning as C
from affinity.operators import mining as M
from affinity.operators import recommend as E
from affinity.operators import rules as R
from affinity.operators.concurrent import streams_at_once
from affinity.operators.grouped import grouped_rules
from affinity.operators.ordered import in_time, next_items, sessions
from affinity.operators.pairs import pair_lift
from affinity.operators.profiling import late_row_report as _late_rows
from affinity.operators.profiling import profile_table
from affinity.operators.redundancy import shortest_rules
from affinity.operators.sequences import discoveries, frequent_paths
from affinity.operators.significance import confirmed_rules
from affinity.operators.similar import similar_sets
from affinity.plans.staged_run import AffinityRun
from affinity.plans.store import StageStore, input_identity, publish, run_root, table_root
from affinity.sources.tables import read_table

USER, ITEM = "hash_watcher_id", "category_name"
_RUNS: dict = {}


def watch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_log")


def affinity_run(spark: SparkSession, data_dir: str, config: AffinityConfig | None = None,
                 log: DataFrame | None = None, kind: str = "affinity") -> AffinityRun:
    """The shared, stored run over ``watch_log`` of ``data_dir``."""
    cfg = config or AffinityConfig()
    log = log if log is not None else watch_log(spark, data_dir)
    key = (id(spark), input_identity(log), cfg.fingerprint(), kind)
    if key not in _RUNS:
        _RUNS[key] = AffinityRun(spark, log, cfg, kind=kind)
    return _RUNS[key]


def _valid(spark, data_dir):
    return C.valid_rows(watch_log(spark, data_dir))


# ---- profiling and keys -----------------------------------------------------------
def log_profile(spark, data_dir):
    return profile_table(watch_log(spark, data_dir))


def approx_distinct_watchers(spark, data_dir):
    return C.approx_distinct_users(watch_log(spark, data_dir))


def exact_distinct_watchers(spark, data_dir):
    return C.exact_distinct_users(watch_log(spark, data_dir))


def normalized_keys(spark, data_dir):
    return C.normalize_keys(watch_log(spark, data_dir))


def invalid_row_audit(spark, data_dir):
    return affinity_run(spark, data_dir).audit


def valid_rows(spark, data_dir):
    return _valid(spark, data_dir)


def invalid_rows_quarantine(spark, data_dir):
    """Write the quarantine table and the valid rows beside it, and return the former."""
    log = watch_log(spark, data_dir)
    store = StageStore(spark, run_root(spark, "quarantine", input_identity(log)))
    store.table("valid_rows", lambda: C.valid_rows(log))
    return store.table("quarantine", lambda: C.quarantine_rows(log))


def attributes_filled(spark, data_dir):
    return C.fill_attributes(_valid(spark, data_dir))


def distinct_pairs(spark, data_dir):
    return affinity_run(spark, data_dir).pairs


def distinct_pairs_with_attributes(spark, data_dir):
    return C.distinct_pairs_with_attributes(C.fill_attributes(_valid(spark, data_dir)))


def category_normalization_map(spark, data_dir):
    return C.normalization_map(watch_log(spark, data_dir))


def late_row_report(spark, data_dir):
    return _late_rows(watch_log(spark, data_dir))


def reach_by_platform_country_day(spark, data_dir):
    """Estimated distinct watchers per day, platform and country and at all wider levels, from stored summaries; only
    newly arrived rows of the log are read."""
    from affinity.plans.reach import add_new_rows, reach
    return reach(add_new_rows(spark, watch_log(spark, data_dir), table_root(spark, "reach", data_dir)))


def category_watched_next(spark, data_dir):
    """Which category watchers turn to right after each category, over the views of clean pairs."""
    clean = affinity_run(spark, data_dir).clean_pairs
    return next_items(_valid(spark, data_dir).join(clean, [USER, ITEM], "left_semi"))


def viewing_sessions(spark, data_dir):
    """Each watcher's sittings: a pause of more than 30 minutes begins a new one."""
    views = _valid(spark, data_dir).where(in_time()).select(USER, "view_id", "watched_at", ITEM).distinct()
    return sessions(views).select(USER, "session_start", "last_view_at", "n_views", "categories")


def shared_accounts(spark, data_dir):
    """Accounts that play several videos at the same time, so that several people may share them."""
    seconds = F.col("watch_seconds").between(1, 86_400)
    views = (watch_log(spark, data_dir).where(F.col(USER).isNotNull() & (norm_user(USER) != "") & seconds)
             .select(norm_user(USER).alias(USER), "view_id", "watched_at", "watch_seconds").distinct())
    return streams_at_once(views, USER, "watched_at", "watch_seconds")


def similar_watchers(spark, data_dir):
    """Pairs of watchers who saw largely the same videos: one person with two accounts, or neighbours in taste."""
    log = watch_log(spark, data_dir).where(F.col(USER).isNotNull() & (norm_user(USER) != "") & F.col("video_id").isNotNull())
    found = similar_sets(log.select(norm_user(USER).alias(USER), "video_id").distinct(), USER, "video_id")
    return found.withColumnsRenamed({"a": USER, "b": "similar_watcher_id"})


# ---- cleaning ---------------------------------------------------------------------
def category_user_counts(spark, data_dir):
    return affinity_run(spark, data_dir).category_counts


def approx_category_reach(spark, data_dir):
    return C.approx_item_reach(_valid(spark, data_dir))


def rare_categories_dropped(spark, data_dir):
    return affinity_run(spark, data_dir).rare_dropped


def watcher_category_counts(spark, data_dir):
    return affinity_run(spark, data_dir).user_counts


def watcher_activity_histogram(spark, data_dir):
    h = C.count_histogram(affinity_run(spark, data_dir).user_counts)
    return h.select(F.col("n_item").cast("bigint"), F.col("n_watchers").cast("bigint"), "cumulative_share")


def activity_cutoff(spark, data_dir):
    return C.activity_cutoff(affinity_run(spark, data_dir).user_counts)


def activity_cutoff_approx(spark, data_dir):
    return C.activity_cutoff_approx(affinity_run(spark, data_dir).user_counts, 0.99, 0.01)


def approx_activity_quantiles(spark, data_dir):
    return C.approx_quantiles(affinity_run(spark, data_dir).user_counts)


def outlier_watchers(spark, data_dir):
    return affinity_run(spark, data_dir).outliers


def clean_pairs_table(spark, data_dir):
    run = affinity_run(spark, data_dir)
    run.ensure("audit", "counts")
    return run.clean_pairs


def cleaning_report(spark, data_dir):
    return affinity_run(spark, data_dir).cleaning_report


def rare_pruning_to_fixpoint(spark, data_dir):
    from affinity.plans.fixpoint import prune_to_fixpoint
    run = affinity_run(spark, data_dir)
    return prune_to_fixpoint(spark, run.clean_pairs, run.store)


# ---- baskets ----------------------------------------------------------------------
def watcher_baskets(spark, data_dir):
    return affinity_run(spark, data_dir).watcher_baskets


def dominant_categories(spark, data_dir):
    return affinity_run(spark, data_dir).dominant


def dominant_categories_reference_share(spark, data_dir):
    run = affinity_run(spark, data_dir)
    return B.dominant_items(run.category_counts, run.counts["n_baskets_all"], 0.70)


def baskets_without_dominant(spark, data_dir):
    return affinity_run(spark, data_dir).without_dominant


def watch_log_to_baskets(spark, data_dir):
    return affinity_run(spark, data_dir).baskets


def basket_stats(spark, data_dir):
    return affinity_run(spark, data_dir).basket_stats


def basket_size_distribution(spark, data_dir):
    return B.size_distribution(affinity_run(spark, data_dir).baskets)


def basket_split(spark, data_dir):
    return affinity_run(spark, data_dir).split


def _random_run(spark, data_dir):
    return affinity_run(spark, data_dir, AffinityConfig(split_method="random"))


def basket_split_random(spark, data_dir):
    return _random_run(spark, data_dir).split


def leave_last_out(spark, data_dir):
    return affinity_run(spark, data_dir).held_out


def category_discovery_paths(spark, data_dir, min_support: float = 0.001, min_watchers: int = 30):
    """The orders in which watchers discover categories, of any length, with how many follow each."""
    baskets = affinity_run(spark, data_dir).baskets
    n = baskets.count()
    return frequent_paths(discoveries(_valid(spark, data_dir), baskets), n, max(min_watchers, M.min_count(min_support, n)))


def catalog_category_baskets(spark, data_dir):
    """Baskets of the catalogue category of each watched video, for valid watchers."""
    log = watch_log(spark, data_dir)
    videos = read_table(spark, data_dir, "videos").select("video_id", F.col(ITEM).alias("_cat"))
    rows = (log.filter(F.col(USER).isNotNull() & (norm_user(USER) != ""))
            .select(norm_user(USER).alias(USER), "video_id").distinct()
            .join(videos, "video_id")
            .filter(is_valid(F.lit("x"), "_cat"))
            .select(USER, norm_item("_cat").alias(ITEM)).distinct())
    return B.build_baskets(rows)


# ---- mining and rules ---------------------------------------------------------------
def frequent_itemsets(spark, data_dir):
    return affinity_run(spark, data_dir).itemsets_at(0.001)


def association_rules(spark, data_dir):
    return affinity_run(spark, data_dir).rules_at(0.001, 0.10)


def rules_with_fallback(spark, data_dir):
    return affinity_run(spark, data_dir).raw_rules


def fallback_attempts(spark, data_dir):
    return affinity_run(spark, data_dir).attempts_report


def rules_without_redundancy(spark, data_dir):
    """The raw rules less those whose recommendation a shorter rule makes as well."""
    return shortest_rules(affinity_run(spark, data_dir).raw_rules.drop("attempt"))


def rules_confirmed_on_test_baskets(spark, data_dir):
    """The raw rules that also hold among the watchers of the test baskets, with few chance findings among them."""
    run = affinity_run(spark, data_dir)
    return confirmed_rules(run.raw_rules, run.test, run.item_freq)


def quality_rules(spark, data_dir):
    return affinity_run(spark, data_dir).quality_rules


def top_rules(spark, data_dir):
    return affinity_run(spark, data_dir).top


def best_rule(spark, data_dir):
    return affinity_run(spark, data_dir).best


def support_sweep_counts(spark, data_dir):
    """Itemset and rule counts at supports from 0.05 down to 0.0001 (confidence 0.10)."""
    return affinity_run(spark, data_dir).support_sweep((0.05, 0.02, 0.01, 0.005, 0.002, 0.001, 0.0005, 0.0001))


def baskets_to_ranked_rules(spark, data_dir):
    run = affinity_run(spark, data_dir)
    run.ensure("train", "test", "attempts", "quality_rules")
    return R.describe_rules(run.top)


def category_pair_lift(spark, data_dir):
    return pair_lift(affinity_run(spark, data_dir).train)


def cross_group_rules(spark, data_dir):
    rules = affinity_run(spark, data_dir).quality_rules.drop("attempt")
    return R.cross_group_rules(rules, read_table(spark, data_dir, "categories"))


def _quality(rules: DataFrame) -> DataFrame:
    return M.filter_quality_rules(rules, 1.2, 30)


def rules_by_platform(spark, data_dir):
    """Quality rules per client platform, over clean pairs seen on that platform."""
    run = affinity_run(spark, data_dir)
    rows = run.filled.select(USER, ITEM, "platform").distinct().join(run.clean_pairs, [USER, ITEM], "left_semi")
    baskets = B.filter_min_size(rows.groupBy("platform", USER).agg(F.sort_array(F.collect_set(ITEM)).alias("items")), 2)
    rules = _quality(grouped_rules(baskets, "platform", 0.001, 0.10, 30))
    return rules.select("platform", "antecedent", "consequent", "confidence", "lift", "support_count")


def rules_by_country(spark, data_dir):
    """Quality rules per home country of the watcher profile (NULL: no profile or no country)."""
    run = affinity_run(spark, data_dir)
    profiles = read_table(spark, data_dir, "watchers").select(USER, "country")
    baskets = run.baskets.join(profiles, USER, "left")
    rules = _quality(grouped_rules(baskets, "country", 0.001, 0.10, 30))
    return rules.select("country", "antecedent", "consequent", "confidence", "lift", "support_count")


def rule_drift_between_halves(spark, data_dir, split_at: str = "2026-04-16 00:00:00"):
    """Quality rules of each half of the viewing period, compared."""
    from affinity.plans.variants import rule_drift
    return rule_drift(spark, watch_log(spark, data_dir), split_at)


def order_brand_rules(spark, data_dir):
    from affinity.plans.variants import order_brand_rules as obr
    return obr(read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part"))


def video_pair_rules(spark, data_dir):
    """For each video, the other videos that its watchers also watch."""
    from affinity.plans.variants import video_pair_rules as rules
    return rules(watch_log(spark, data_dir), read_table(spark, data_dir, "videos"))


def sampled_rule_mining(spark, data_dir, fraction: float = 0.5, seed: int = 42):
    """Rules mined on a seeded random sample of the training baskets: a quick,
    approximate preview of the rules on very large logs."""
    run = affinity_run(spark, data_dir)
    sample = run.train.sample(fraction=fraction, seed=seed)
    n = sample.count()
    its = M.frequent_itemsets(sample, 0.001)
    return M.rules_from_itemsets(its, n, 0.10)


# ---- evaluation ---------------------------------------------------------------------
def recommendations_raw_rules(spark, data_dir):
    return affinity_run(spark, data_dir).raw_predictions.select(USER, "history", "held_out", "prediction")


def recommendations_quality_rules(spark, data_dir):
    return affinity_run(spark, data_dir).quality_predictions.select(USER, "history", "held_out", "prediction")


def holdout_scores(spark, data_dir):
    return affinity_run(spark, data_dir).scores


def holdout_scores_quality_rules(spark, data_dir):
    return E.evaluate(affinity_run(spark, data_dir).quality_predictions)


def holdout_scores_random_split(spark, data_dir):
    return _random_run(spark, data_dir).scores


def holdout_evaluation(spark, data_dir):
    """Per test watcher: history, hidden category, prediction, covered and hit; the
    run's coverage and hit rate are stored alongside."""
    run = affinity_run(spark, data_dir)
    run.ensure("scores")
    return run.holdout_evaluation


def per_watcher_top_recommendations(spark, data_dir):
    run = affinity_run(spark, data_dir)
    return E.top_recommendations(run.baskets, run.quality_rules, 3, n_rules=run.n_quality_rules,
                                 item_freq=run.item_freq)


def recommendation_serving_table(spark, data_dir):
    """Recommendations of the raw rules for every kept basket, published in place of the previous ones."""
    run = affinity_run(spark, data_dir)
    return publish(spark, "recommendations", run.predictions(
        run.raw_rules, run.used["n_rules"], run.baskets, "items", "recommendations").select(USER, "items", "recommendations"))


def videos_to_watch_next(spark, data_dir):
    """For each watcher's recommended categories the five most watched videos that it hasn't seen, published as
    the list that a home page shows."""
    from affinity.plans.home_page import videos_to_watch
    return publish(spark, "videos-to-watch-next", videos_to_watch(
        per_watcher_top_recommendations(spark, data_dir), watch_log(spark, data_dir), read_table(spark, data_dir, "videos")))


def rule_model_save_and_reuse(spark, data_dir):
    from affinity.plans.serving import load_rule_model, save_rule_model, score_with_model
    run = affinity_run(spark, data_dir)
    path = save_rule_model(run)
    model = load_rule_model(spark, path)
    return score_with_model(model, run.baskets, "items", "recommendations").select(USER, "items", "recommendations")


def time_split_backtest(spark, data_dir, split_at: str = "2026-05-14 00:00:00"):
    """How well rules from before ``split_at`` foretell the categories that watchers turn to afterwards, beside
    recommending the most popular ones."""
    from affinity.plans.backtest import time_split_backtest as run
    return run(spark, watch_log(spark, data_dir), split_at)


# ---- whole runs ---------------------------------------------------------------------
def watch_log_affinity_run(spark, data_dir):
    return affinity_run(spark, data_dir).run()


def original_choices_affinity_run(spark, data_dir):
    """The whole run as it was first done: an approximate activity cutoff, dominant categories by watchers counted before
    outliers were dropped, and a random split. The summary row begins with the cutoff used."""
    run = affinity_run(spark, data_dir, AffinityConfig(relative_error=0.01, dominant_by="all_watchers", split_method="random"))
    run.ensure("dominant", "attempts_report")
    summary = run.run()
    return summary.select(F.lit(run.cutoff).cast("double").alias("cutoff"), *summary.columns)


def affinity_run_resume(spark, data_dir):
    """The whole run; stages already committed under the run's folder are reused."""
    return affinity_run(spark, data_dir).run()


# ---- incremental ---------------------------------------------------------------------
def basket_table_daily_upsert(spark, data_dir):
    """The basket table after merging every ingest day of the log, day by day."""
    from affinity.plans.incremental import daily_basket_upsert
    log = watch_log(spark, data_dir)
    return daily_basket_upsert(spark, log, table_root(spark, "daily-baskets", data_dir))


def clean_pairs_incremental_append(spark, data_dir):
    """The pair table after appending every ingest day's unseen pairs, day by day."""
    from affinity.plans.incremental import daily_pair_append
    log = watch_log(spark, data_dir)
    return daily_pair_append(spark, log, table_root(spark, "daily-pairs", data_dir))


# ---- further views of the same run ------------------------------------------------------
def holdout_hits_by_category(spark, data_dir):
    """Per hidden category: test watchers whose hidden category it is, how many got a
    prediction, how many were hit, and the hit rate. Shows which categories the raw
    rules serve and which they miss."""
    p = affinity_run(spark, data_dir).raw_predictions
    return (p.groupBy(F.col("held_out").alias(ITEM))
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.count_if(F.size("prediction") > 0).alias("n_covered"),
                 F.count_if(F.array_contains("prediction", F.col("held_out"))).alias("n_hit"))
            .withColumn("hit_rate", F.col("n_hit") / F.col("n_test")))


def rules_by_plan(spark, data_dir):
    """Quality rules per subscription plan of the watcher profile, the plan lower-cased
    (``Free`` and ``free`` are one plan); watchers without a profile or plan form the
    NULL group."""
    run = affinity_run(spark, data_dir)
    profiles = read_table(spark, data_dir, "watchers").select(USER, F.lower(F.trim("plan")).alias("plan"))
    rules = _quality(grouped_rules(run.baskets.join(profiles, USER, "left"), "plan", 0.001, 0.10, 30))
    return rules.select("plan", "antecedent", "consequent", "confidence", "lift", "support_count")
