"""Cleaning: normalise keys, audit and reject bad rows, deduplicate, drop rare
categories and bot-like watchers.

Every function takes and returns DataFrames; the only values brought to the Python
side are single scalars (a cutoff, a count), never a table that grows with the log.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.config import PLACEHOLDERS
from affinity.functions.keys import (
    blank_user,
    invalid_reason,
    is_valid,
    item_reason,
    norm_item,
    norm_user,
)

USER = "hash_watcher_id"
ITEM = "category_name"


def require_columns(df: DataFrame, *cols: str) -> None:
    """Fail early, before any job runs, when a key column is missing."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s) {missing}; the table has {df.columns}")


def normalize_keys(df: DataFrame, user_col: str = USER, item_col: str = ITEM) -> DataFrame:
    """Trim the user id (case kept) and trim and lower-case the item, in place."""
    require_columns(df, user_col, item_col)
    return df.withColumns({user_col: norm_user(user_col), item_col: norm_item(item_col)})


def invalid_row_audit(df: DataFrame, user_col: str = USER, item_col: str = ITEM,
                      placeholders=PLACEHOLDERS, pattern: str = "^[a-z]") -> DataFrame:
    """Five overlapping counts of invalid rows in one pass over the log.

    A NULL key adds only to its own NULL count; short categories have no count.
    """
    require_columns(df, user_col, item_col)
    ni = norm_item(item_col)
    return df.agg(
        F.count_if(F.col(user_col).isNull()).alias("null_watcher"),
        F.count_if(F.col(item_col).isNull()).alias("null_category"),
        F.count_if(blank_user(user_col)).alias("blank_watcher"),
        F.count_if(ni.isin(list(placeholders))).alias("placeholder_category"),
        F.count_if(ni.isNotNull() & ~ni.rlike(pattern)).alias("not_letter_category"),
    )


def valid_rows(df: DataFrame, user_col: str = USER, item_col: str = ITEM,
               placeholders=PLACEHOLDERS, pattern: str = "^[a-z]", min_length: int = 3) -> DataFrame:
    """Rows whose keys are usable, with both keys normalised; other columns unchanged."""
    require_columns(df, user_col, item_col)
    keep = is_valid(user_col, item_col, placeholders, pattern, min_length)
    return df.filter(keep).withColumns({user_col: norm_user(user_col), item_col: norm_item(item_col)})


def quarantine_rows(df: DataFrame, user_col: str = USER, item_col: str = ITEM,
                    placeholders=PLACEHOLDERS, pattern: str = "^[a-z]", min_length: int = 3) -> DataFrame:
    """Every invalid row, unchanged, with the first rule it breaks in ``reason``."""
    require_columns(df, user_col, item_col)
    reason = invalid_reason(user_col, item_col, placeholders, pattern, min_length)
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def attribute_columns(df: DataFrame) -> list[str]:
    """String attribute columns that get a fill value: ``platform`` (exact name) and
    ``os`` or ``operating_system`` in any case."""
    types = dict(df.dtypes)
    cols = [c for c in df.columns if c == "platform" or c.lower() in ("os", "operating_system")]
    return [c for c in cols if types[c] == "string"]


def fill_attributes(df: DataFrame, columns: list[str] | None = None, value: str = "Unknown") -> DataFrame:
    """Replace NULL platform and OS values with ``value``; empty strings stay."""
    cols = attribute_columns(df) if columns is None else columns
    return df.fillna({c: value for c in cols}) if cols else df


def distinct_pairs(valid: DataFrame, user_col: str = USER, item_col: str = ITEM) -> DataFrame:
    """One row per (user, item) of already normalised valid rows.

    Spark aggregates map-side first, so a watcher with millions of repeat views is
    collapsed inside each task before anything is shuffled.
    """
    return valid.select(user_col, item_col).distinct()


def distinct_pairs_with_attributes(filled: DataFrame, user_col: str = USER, item_col: str = ITEM,
                                   attrs: tuple[str, ...] = ("platform", "operating_system")) -> DataFrame:
    """Distinct pairs carrying the smallest attribute combination among their rows."""
    best = F.min(F.struct(*[F.col(a) for a in attrs])).alias("_best")
    # Repeat views collapse inside each task first; a minimum of texts alone would sort them all.
    return (filled.select(user_col, item_col, *attrs).distinct().groupBy(user_col, item_col).agg(best)
            .select(user_col, item_col, *[F.col(f"_best.{a}").alias(a) for a in attrs]))


def category_user_counts(pairs: DataFrame, user_col: str = USER, item_col: str = ITEM) -> DataFrame:
    """Distinct users per item. Pairs are already distinct, so a plain count is exact."""
    return pairs.groupBy(item_col).agg(F.count(F.lit(1)).alias("n_user"))


def drop_rare_items(pairs: DataFrame, counts: DataFrame, min_users: int = 50,
                    item_col: str = ITEM) -> DataFrame:
    """Keep pairs whose item has at least ``min_users`` users. The kept-item list is
    an aggregate; adaptive execution broadcasts it when its measured size is small
    and otherwise falls back to a shuffled semi join with skew splitting."""
    kept = counts.filter(F.col("n_user") >= F.lit(min_users)).select(item_col)
    return pairs.join(kept, item_col, "left_semi")


def user_item_counts(pairs: DataFrame, user_col: str = USER, item_col: str = ITEM) -> DataFrame:
    """Distinct items per user (``n_item``)."""
    return pairs.groupBy(user_col).agg(F.count(F.lit(1)).alias("n_item"))


def count_histogram(counts: DataFrame, value_col: str = "n_item") -> DataFrame:
    """Users per count value with the cumulative share. The histogram has one row per
    distinct count, so its window runs over a handful of rows, not over users."""
    hist = counts.groupBy(value_col).agg(F.count(F.lit(1)).alias("n_watchers"))
    w = Window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(F.lit(1))
    return (hist
            .withColumn("_cum", F.sum("n_watchers").over(w))
            .withColumn("_total", F.sum("n_watchers").over(total))
            .withColumn("cumulative_share", F.col("_cum") / F.col("_total")))


def activity_cutoff(counts: DataFrame, quantile: float = 0.99, value_col: str = "n_item") -> DataFrame:
    """Exact discrete quantile: the smallest count c with at least ``quantile`` of users
    at or below c. Computed on the count histogram; NULL with no users."""
    hist = count_histogram(counts, value_col)
    q = F.lit(Decimal(repr(quantile)))
    reached = hist.filter(F.col("_cum") >= q * F.col("_total"))
    return reached.agg(F.min(value_col).cast("bigint").alias("cutoff"))


def activity_cutoff_approx(counts: DataFrame, quantile: float = 0.99, relative_error: float = 0.01,
                           value_col: str = "n_item") -> DataFrame:
    """The quantile from Spark's Greenwald-Khanna sketch with the given relative error,
    as the original analysis computed it (``approxQuantile``). NULL with no users."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return counts.agg(F.percentile_approx(value_col, quantile, accuracy).cast("double").alias("cutoff"))


def approx_quantiles(counts: DataFrame, quantiles=(0.5, 0.9, 0.95, 0.99), relative_error: float = 0.01,
                     value_col: str = "n_item") -> DataFrame:
    """Approximate quantiles of the counts, one row per requested ``q``."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = counts.agg(F.percentile_approx(value_col, qs, accuracy).alias("_v"))
    return (sketch.filter(F.col("_v").isNotNull())
            .select(F.arrays_zip(qs.alias("q"), F.col("_v")).alias("_z"))
            .select(F.inline("_z"))
            .select(F.col("q").cast("double").alias("q"), F.col("_v").cast("double").alias("value")))


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (NULL as None)."""
    row = df.first()
    return None if row is None else row[0]


def outlier_users(counts: DataFrame, cutoff, user_col: str = USER, value_col: str = "n_item") -> DataFrame:
    """Users strictly above the cutoff; none when the cutoff is None (no users)."""
    if cutoff is None:
        return counts.filter(F.lit(False)).select(user_col, value_col)
    return counts.filter(F.col(value_col) > F.lit(cutoff)).select(user_col, value_col)


def drop_outlier_users(pairs: DataFrame, outliers: DataFrame, user_col: str = USER) -> DataFrame:
    """Remove every pair of the given users (a left anti join on the user)."""
    return pairs.join(outliers.select(user_col), user_col, "left_anti")


def approx_distinct_users(df: DataFrame, user_col: str = USER, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ids exactly as stored."""
    return df.agg(F.approx_count_distinct(user_col, rsd).alias("n_watchers_approx"))


def exact_distinct_users(df: DataFrame, user_col: str = USER) -> DataFrame:
    """Distinct ids as stored, after trimming spaces (blank ids left out), and also
    ignoring case."""
    trimmed = F.when(norm_user(user_col) != F.lit(""), norm_user(user_col))
    return df.agg(
        F.count_distinct(F.col(user_col)).alias("n_raw"),
        F.count_distinct(trimmed).alias("n_trimmed"),
        F.count_distinct(F.lower(trimmed)).alias("n_folded"),
    )


def approx_item_reach(valid: DataFrame, user_col: str = USER, item_col: str = ITEM,
                      rsd: float = 0.05) -> DataFrame:
    """Estimated distinct users per normalised valid item. Each task keeps one small
    sketch per item, so a hot item never gathers its users in one place."""
    return valid.groupBy(item_col).agg(F.approx_count_distinct(user_col, rsd).alias("n_user_approx"))


def normalization_map(df: DataFrame, user_col: str = USER, item_col: str = ITEM,
                      placeholders=PLACEHOLDERS, pattern: str = "^[a-z]", min_length: int = 3) -> DataFrame:
    """Each raw item spelling (NULL included) with its normal form, row count, distinct
    normalised non-blank users and the reason it would be rejected, if any."""
    user_ok = F.when(F.col(user_col).isNotNull() & (norm_user(user_col) != F.lit("")), norm_user(user_col))
    return (df.groupBy(F.col(item_col).alias("raw_category"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(user_ok).alias("n_watchers"))
            .select("raw_category",
                    norm_item("raw_category").alias("normalized"),
                    "n_rows", "n_watchers",
                    item_reason("raw_category", placeholders, pattern, min_length).alias("reason")))
