"""Find benchmark passages in documents with a prefix-filtered set join.

An item is cut into windows of ``window_words`` consecutive words. A document holds a window
only if it holds every shingle of it, so for exact containment one shingle is enough to find
all candidates: the necessary prefix of the window's shingles, ordered by rarity, has length
one. The rarest in the documents themselves is taken, which leaves the fewest candidates. Its
place in the document and in the window fix where the window would have to start; if it fits
between the ends of the document, its words are compared there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of digits, letters and everything beyond ASCII. Java matches named classes several times
#: faster than the same characters given as negated ranges.
_WORD = r"[\p{Alnum}\P{ASCII}]+"


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    # Only in ASCII texts does the much faster lower() change no other letters.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def _shingle(tokens: Column, at: Column, length: int) -> Column:
    """The hash of ``length`` words from place ``at`` on."""
    return F.xxhash64(F.lit(length), *[F.get(tokens, at + i) for i in range(length)])


def benchmark_windows(benchmark: DataFrame, window_words: int = 13) -> DataFrame:
    """``item_id`` and ``win``, an array of words, for every window of every item. An item of
    fewer words is one window; an item without words, or a null text, has none."""
    tokens = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1))
    return tokens.select("item_id", F.explode(F.transform(
        starts, lambda i: F.slice("words", i, window_words))).alias("win")).distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, shingle_words: int = 3,
                  word_share: float = 0.05, block_mb: float = 8) -> DataFrame:
    """How much of each document is covered by benchmark passages.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``; other
    columns are ignored. Returns one row per distinct id and text: ``doc_id``, ``text_hash``
    (tells apart texts that share an id), ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``item_ids`` (the items with occurring windows, as strings, sorted) and
    ``contaminated``: some word is hit, and at least ``word_share`` of all words are. Null and
    empty texts have no words and are never contaminated. Items without an id count for
    ``n_hit`` but are not listed. Repeated items and windows are searched once.

    The windows are matched in blocks of at most ``block_mb`` MB, each broadcast to all tasks, so
    a document is read where it lies and never shuffled; a larger benchmark takes more blocks.
    """
    if not 1 <= shingle_words <= window_words:
        raise ValueError("a shingle has at least one word and fits into a window")
    items = stored(benchmark_windows(benchmark, window_words), "benchmark-windows")
    distinct = items.select("win").distinct()
    # Windows shorter than a shingle are a shingle themselves.
    length = F.least(F.size("win"), F.lit(shingle_words))
    sizes = distinct.agg(F.collect_set(length), F.sum(F.length(F.array_join("win", " ")) + 32 * F.size("win"))).first()
    lengths, total = sorted(sizes[0]), sizes[1] or 0
    blocks = max(1, math.ceil(total / (block_mb * 2**20)))

    key = ["doc_id", "text_hash"]
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    counted = hashed.select(*key, F.size(words(F.col("text"))).cast("long").alias("n_words")).distinct()
    if not lengths:
        nothing = counted.withColumns({"n_hit": F.lit(0).cast("long"), "item_ids": F.array().cast("array<string>")})
        return nothing.withColumn("contaminated", F.lit(False))

    # Each word stands for the shingles that begin there; those cut off by the end match nothing.
    # The outer form keeps Spark from splitting each text a second time to see if it has words.
    shingles = [_shingle(F.col("words"), F.col("at"), n) for n in lengths]
    tokens = hashed.select(*key, words(F.col("text")).alias("words")).select(
        "*", F.posexplode_outer("words").alias("at", "word")).select(
        *key, "words", "at", (shingles[0] if len(shingles) == 1 else F.explode(F.array(*shingles))).alias("token"))

    own = F.coalesce(*[F.when(F.col("length") == n, _shingle(F.col("win"), F.col("offset"), n)) for n in lengths])
    prefixes = stored(distinct.select("win", length.alias("length"), F.posexplode("win").alias("offset", "word")).where(
        F.col("offset") + F.col("length") <= F.size("win")).select(
        "win", "offset", own.alias("token"), F.pmod(F.xxhash64("win"), F.lit(blocks)).alias("block")), "benchmark-shingles")

    def each_block(match) -> DataFrame:
        result = match(0)
        for block in range(1, blocks):
            result = result.unionByName(match(block))
        return result

    def frequency(block: int) -> DataFrame:
        own = prefixes.where(F.col("block") == block).select("token").distinct()
        return tokens.select("token").join(F.broadcast(own), "token").groupBy("token").count()

    counts = stored(each_block(frequency).groupBy("token").agg(F.max("count").alias("count")), "rarity")
    # A shingle that no document has rules its window out.
    rarest = stored(prefixes.join(counts, "token", "left").groupBy("win", "block").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token", "offset")).alias("r"))
        .where("r.count > 0").select("win", "block", "r.token", "r.offset"), "rarest-shingles")

    def hits(block: int) -> DataFrame:
        own = F.broadcast(rarest.where(F.col("block") == block).drop("block"))
        start = F.col("at") - F.col("offset")
        return tokens.join(own, "token").where(
            (start >= 0) & (start + F.size("win") <= F.size("words"))
            & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("win")) == F.col("win"))
        ).select("doc_id", "text_hash", start.alias("start"), (start + F.size("win")).alias("end"), "win")

    spans = stored(each_block(hits), "benchmark-hits")
    # Sorted by start, each span adds what lies beyond the end of those before it.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda sofar, s: F.struct(F.greatest(sofar["end"], s["end"]).alias("end"), (sofar["n"] + F.greatest(
            F.lit(0), s["end"] - F.greatest(sofar["end"], s["start"]))).alias("n")), lambda sofar: sofar["n"])
    hit_words = spans.groupBy(*key).agg(covered.cast("long").alias("n_hit"))
    listed = spans.select(*key, "win").distinct().join(items, "win").groupBy(*key).agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    hit = stored(hit_words.alias("h").join(listed.alias("l"), F.expr(
        "h.doc_id <=> l.doc_id and h.text_hash = l.text_hash")).select("h.*", "item_ids"), "contaminated")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.alias("d").join(hit.alias("h"), F.expr("d.doc_id <=> h.doc_id and d.text_hash = h.text_hash"), "left").select(
        "d.doc_id", "d.text_hash", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= word_share * F.col("n_words"))).alias("contaminated"))
