"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size, and equal blocks get the same integer name. Then the
names of adjacent blocks are paired and equal pairs get the same name, again and again, until
each text has one name left. Two texts of as many blocks have the same last name exactly if
they are equal byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.storage import stored

#: Stands beside the last name of an odd number; no name is as small.
_NOTHING = -(1 << 63)


def _sorted_names(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Integer names of the distinct combinations of ``keys``, by their order in each partition.
    Equal keys lie in one partition and partitions have ranges of names of their own, so names
    are unique though nothing is sorted in one task."""
    return parts.select(*keys).distinct().sortWithinPartitions(*keys).withColumn(
        "name", F.monotonically_increasing_id())


def _block_names(blocks: DataFrame) -> DataFrame:
    """Replaces ``digest`` and ``block`` by ``name``.

    The contents are moved only once, to be sorted by digest and content, and equal blocks of a
    task are merged before. That shows which digests stand for a single block; those blocks take
    their names by digest. Different blocks with equal digests take them by content.
    """
    rest = [c for c in blocks.columns if c not in ("digest", "block")]
    names = stored(_sorted_names(blocks, ["digest", "block"]).select("digest", "name"), "block-names")
    shared = stored(names.groupBy("digest").count().where("count > 1").select("digest"), "shared-digests")
    if shared.isEmpty():
        return blocks.join(names, "digest").select(*rest, "name")
    doubtful = blocks.join(shared, "digest", "left_semi")
    by_content = stored(_sorted_names(doubtful, ["block"]), "shared-block-names")
    # Names by content are negative and so never meet those by digest.
    return blocks.join(names.join(shared, "digest", "left_anti"), "digest").select(*rest, "name").unionByName(
        doubtful.join(by_content, "block").select(*rest, (-1 - F.col("name")).alias("name")))


def text_names(docs: DataFrame, block_bytes: int = 4_096,
               digest: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_blocks`` and ``name`` of each distinct document: texts are equal
    exactly if both ``n_blocks`` and ``name`` are. Null texts count as empty. ``digest`` maps a
    block to an integer; a poor one costs time but changes no result."""
    text = F.coalesce("text", F.lit(""))
    size = F.greatest(F.lit(1), F.ceil(F.octet_length(text) / block_bytes)).cast("int")
    blocks = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), size.alias("n_blocks"),
                         text.cast("binary").alias("data"), F.explode(F.sequence(F.lit(0), size - 1)).alias("at"))
    block = F.substring("data", F.col("at") * block_bytes + 1, F.lit(block_bytes))
    blocks = blocks.select("doc_id", "text_hash", "n_blocks", "at", digest(block).alias("digest"), block.alias("block"))
    level, width, ready = stored(_block_names(blocks), "names-of-blocks"), 1, []
    while True:
        # After each round a name stands for twice as many blocks.
        ready.append(level.where(F.col("n_blocks") <= width).select("doc_id", "text_hash", "n_blocks", "name"))
        longer = level.where(F.col("n_blocks") > width)
        if longer.isEmpty():
            break
        left = F.max(F.when(F.col("at") % 2 == 0, F.col("name")))
        right = F.max(F.when(F.col("at") % 2 == 1, F.col("name")))
        pairs = stored(longer.groupBy("doc_id", "text_hash", "n_blocks", F.floor(F.col("at") / 2).alias("at")).agg(
            left.alias("left"), F.coalesce(right, F.lit(_NOTHING)).alias("right")), "pairs")
        names = stored(_sorted_names(pairs, ["left", "right"]), "pair-names")
        level, width = stored(pairs.join(names, ["left", "right"]).drop("left", "right"), "names-of-pairs"), width * 2
    names = ready[0]
    for more in ready[1:]:
        names = names.unionByName(more)
    return names.distinct()


def exact_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Which documents have the same text, and which of them stays.

    Reads ``doc_id`` and ``text``. Texts are compared as they are, whole; null counts as empty.
    Returns one row per distinct id and text, dropped ones too: ``doc_id``, ``text_hash``,
    ``keep_id`` (the largest id with that text), ``group_size`` and ``kept``. Rows that repeat
    both id and text are one document. Rows without an id stay only if no other row has their
    text. An empty table gives an empty result. ``settings`` are those of :func:`text_names`.
    """
    names = stored(text_names(docs, **settings), "text-names")
    groups = stored(names.groupBy("n_blocks", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "equal-texts")
    return names.join(groups, ["n_blocks", "name"]).select(
        "doc_id", "text_hash", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
