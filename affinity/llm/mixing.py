"""Mix documents of several sources to target weights by weighted sampling without replacement.

Each document draws the exponential key of Efraimidis and Spirakis, ``-ln(u) / quality``, and
the smallest keys of a source win, so better documents tend to come first. A source whose
target is larger than the source is taken whole as often as it fits; only the rest is sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.storage import stored


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                   most_epochs: float = 2.0) -> DataFrame:
    """How many words each source shall give.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Sources by code point, null
    last, take the ``weights`` in turn. They share ``share`` times all words by weight; none
    gives more than ``most_epochs`` times its size, and what is above goes to the others by
    weight. That is the level at which the sources fill up: those with the smallest size for
    their weight are full first, so two running sums over the sources find it.
    Returns ``source, source_size, target``.
    """
    if share > most_epochs:
        raise ValueError("the sources can't give more than most_epochs times their size")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    full = F.col("source_size") * most_epochs
    everything = Window.partitionBy()
    fuller = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    filled = (ranked.withColumn("total", F.sum("source_size").over(everything) * share)
              .withColumn("weights", F.sum("weight").over(everything))
              .withColumn("full_before", F.coalesce(F.sum(full).over(fuller), F.lit(0.0)))
              .withColumn("weight_before", F.coalesce(F.sum("weight").over(fuller), F.lit(0.0)))
              .withColumn("is_full", F.col("full_before") + full / F.col("weight")
                          * (F.col("weights") - F.col("weight_before")) <= F.col("total")))
    taken = F.sum(F.when(F.col("is_full"), full).otherwise(0.0)).over(everything)
    left = F.sum(F.when(F.col("is_full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return filled.select("source", "source_size", F.when(F.col("is_full"), full).otherwise(
        (F.col("total") - taken) * F.col("weight") / F.when(left > 0, left)).alias("target"))


def letter_share(text: Column) -> Column:
    """The part of the characters that are letters or white space: near 1 for prose, less for tables,
    code and strings of signs. 1 for null and empty texts."""
    others = F.length(F.regexp_replace(text, r"[\p{L}\p{M}\s]+", ""))
    return F.coalesce(1 - others / F.when(F.length(text) > 0, F.length(text)), F.lit(1.0))


def sampling_key(quality: Column, seed: int = 0) -> Column:
    """The exponential key of a row with ``doc_id`` and ``source``. The number it draws is a hash of
    both, so a rerun draws the same."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = quality.cast("double")
    return -F.log(uniform) / F.when(weight > 0, weight).otherwise(1.0)


def source_plan(sized: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                most_epochs: float = 2.0, buckets: int = 4_096) -> DataFrame:
    """What the mix takes of each source: ``source, source_size, target``, ``whole``, how often it is
    taken whole, and ``last_key``, up to which key it is taken once more (null: not at all).

    ``sized`` has ``source``, ``size`` and ``key`` of every document. The last document is taken if
    that brings the source nearer to its target. A source may hold most of the documents, so its
    order by key is never made in one task: keys are dealt into ``buckets``, each is sorted and
    summed alone, and the sums of the buckets before it are added.
    """
    # Follows the order of the keys and spreads them evenly for a quality of 1.
    sized = sized.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * buckets))
    by_bucket = stored(sized.groupBy("source", "bucket").agg(
        F.sum("size").alias("bucket_size"), F.max("key").alias("bucket_key")), "bucket-sizes")
    targets = stored(source_targets(by_bucket.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
                                    weights, share, most_epochs)
                     .withColumn("target", F.coalesce("target", F.lit(0.0)))
                     .withColumn("whole", F.coalesce(F.floor(F.col("target") / F.when(
                         F.col("source_size") > 0, F.col("source_size"))), F.lit(0))), "targets")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    # Only the bucket in which the rest runs out has to be sorted.
    last = stored(by_bucket.withColumn("words_before", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
                  .withColumn("key_before", F.max("bucket_key").over(before)).alias("b")
                  .join(targets.alias("t"), F.expr("b.source <=> t.source")).withColumn("rest", rest)
                  .where("words_before < rest and words_before + bucket_size >= rest")
                  .select("b.source", "bucket", "words_before", "key_before", "rest"), "last-buckets")
    order = Window.partitionBy("s.source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = (sized.where("size > 0").alias("s").join(last.alias("l"), F.expr("s.source <=> l.source and s.bucket = l.bucket"))
            .withColumn("middle", F.col("words_before") + F.sum("size").over(order) - F.col("size") / 2)
            .groupBy("s.source").agg(F.coalesce(F.max(F.when(F.col("middle") < F.col("rest"), F.col("key"))),
                                                      F.max("key_before")).alias("last_key")))
    return stored(targets.alias("t").join(keys.alias("k"), F.expr("t.source <=> k.source"), "left").select(
        "t.source", "source_size", "target", "whole", "last_key"), "source-plan")


def _epochs(key: Column) -> Column:
    return (F.col("whole") + F.coalesce((key <= F.col("last_key")).cast("long"), F.lit(0))).cast("long")


def _sized(docs: DataFrame, quality: Column | None, seed: int) -> DataFrame:
    key = sampling_key(F.lit(1.0) if quality is None else quality, seed)
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")), "sizes")


def mixed(docs: DataFrame, quality: Column | None = None, seed: int = 0, **settings) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``text``, ``source`` and what ``quality`` names: a positive weight, 1 if
    it is left out, null or not positive. Returns one row per input row: ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target``, ``epochs`` (times taken) and ``taken`` (words
    taken, repeats counted). Null texts have no words. A null source is a source of its own. Rows
    that repeat id and source draw the same key and are taken alike. ``settings`` are those of
    :func:`source_plan`.
    """
    sized = _sized(docs, quality, seed)
    plan = source_plan(sized, **settings)
    epochs = _epochs(F.col("key"))
    return sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select(
        "doc_id", "d.source", "size", "source_size", "target", epochs.alias("epochs"), (epochs * F.col("size")).alias("taken"))


def with_repeats(docs: DataFrame, quality: Column | None = None, seed: int = 0, **settings) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mixed` takes them. A row's own key tells whether it is
    taken, so texts stay where they are and only the plan, a row per source, is joined."""
    plan = source_plan(_sized(docs, quality, seed), **settings)
    key = sampling_key(F.lit(1.0) if quality is None else quality, seed)
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "source", key.alias("key"))
    times = keyed.alias("k").join(plan.alias("p"), F.expr("k.source <=> p.source")).select("row", _epochs(F.col("key")).alias("n"))
    return times.where("n > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n")))).select("row.*")
