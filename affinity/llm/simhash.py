"""Near-duplicate documents by SimHash fingerprints, searched in vantage-point trees.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most
``max_bits`` of them. A vantage-point tree deals fingerprints by their Hamming distance to
chosen points. Over all 64 bits it can hardly prune: the distances of unrelated texts crowd
around 32, and most of them lie within ``max_bits`` of any boundary. So the bits are dealt
into ``bands`` and each band gets a tree: of two fingerprints that differ in at most
``max_bits`` bits, at least one band differs in at most ``max_bits // bands``. That is the
radius of the search in a band, and with it the triangle inequality prunes well. The leaves
compare all 64 bits, so the links found are exactly those asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.components import connected_components
from affinity.storage import stored

#: One bit in each byte of a 64-bit integer.
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text as an unsigned integer.

    A-Z are lower-cased; words are parted by ASCII white space. A bit is 1 if more than half
    of the XXH64 hashes (seed 42) of the shingles have it, repeated shingles included. A
    text shorter than a shingle is one shingle; a text without words, or null, gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_280):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), 42)
             for i in range(at, min(n, at + 65_280))), np.uint64)
        starts = np.arange(0, len(hashes), 255)
        for bit in range(8):
            # A byte counts to 255, so 255 hashes are added in all eight bytes at once.
            sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
            ones[bit::8] += sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits``, the fingerprint as a signed 64-bit integer, of every row."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), bits("text").alias("bits"))


def _vantage_points(bands: int, levels: int) -> list[tuple[np.uint64, list[tuple[np.uint64, int]]]]:
    """For each band its mask, and for each level of its tree a point and a distance.

    The points are the rows of a Hadamard matrix, laid over the band from a different bit
    each time they repeat: any two of them differ in about half of the bits, so each level
    parts what the levels above have left together.
    """
    trees = []
    for band in range(bands):
        places = np.arange(band, 64, bands)
        levels_of_band = []
        for level in range(levels):
            row = level % 31 + 1
            column = (np.arange(len(places)) + 7 * (level // 31)) % 32
            ones = np.array([bin(row & int(c)).count("1") % 2 for c in column], bool)
            point = sum(1 << int(p) for p in places[ones])
            levels_of_band.append((np.uint64(point), len(places) // 2))
        trees.append((np.uint64(sum(1 << int(p) for p in places)), levels_of_band))
    return trees


def _leaves(bits: np.ndarray, trees, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each band, the leaf of every fingerprint, with copies at the boundaries.

    A fingerprint goes to the near side of a level if its distance to the vantage point is
    within the level's; one that is within ``radius`` of the boundary goes to the far side
    too. By the triangle inequality no linked pair is parted.
    """
    for band, (mask, levels) in enumerate(trees):
        own, leaf = bits, np.zeros(len(bits), np.int64)
        for point, limit in levels:
            away = np.bitwise_count((own ^ point) & mask).astype(np.int64)
            both = (away <= limit) & (away > limit - radius)
            leaf = np.concatenate([leaf * 2 + (away > limit), leaf[both] * 2 + 1])
            own = np.concatenate([own, own[both]])
        yield band, own, leaf


def linked(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of some distinct fingerprints the place of the first one it is linked with,
    directly or through others; its own place if there is none."""
    n, root = len(bits), np.arange(len(bits))
    partner = np.zeros(n, bool)
    for at in range(0, n, 256):
        near = np.bitwise_count(bits[at:at + 256, None] ^ bits[None, at:]) <= max_bits
        near[np.arange(len(near)), np.arange(len(near))] = False
        partner[at:at + 256] |= near.any(axis=1)
        partner[at:] |= near.any(axis=0)
    rest = np.flatnonzero(partner)
    while len(rest):
        first, queue, rest = rest[0], rest[:1], rest[1:]
        while len(queue) and len(rest):
            near = (np.bitwise_count(bits[rest, None] ^ bits[None, queue[:64]]) <= max_bits).any(axis=1)
            found = rest[near]
            root[found] = first
            queue, rest = np.concatenate([queue[64:], found]), rest[~near]
    return root


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, bands: int = 3,
                          leaf_rows: int = 1_000, max_leaf_rows: int = 20_000) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates it belongs to.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``text_hash``, ``bits`` (the fingerprint, signed), ``root`` (a fingerprint that
    names the group) and ``component_id``, the smallest ``doc_id`` that can be reached over
    links; a document alone has its own. Null texts and
    texts without words have fingerprint 0 and are linked like any other. Rows without an id
    keep their place in a group but never name it; a group of only such rows has a null
    ``component_id``. Repeated rows are returned as often as they occur.

    Equal fingerprints are searched once, however many documents share them. Trees are so
    deep that a leaf holds about ``leaf_rows`` fingerprints. Larger leaves, as a large group
    of near copies makes them, are cut into slices and every two slices meet in a task of
    their own, so that no task holds more than ``max_leaf_rows``. A leaf returns one link
    per fingerprint at most, never all pairs.
    """
    if max_bits < 0 or bands < 1 or max_leaf_rows < 2:
        raise ValueError("max_bits can't be negative, bands is 1 or more, max_leaf_rows 2 or more")
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    n = distinct.count()
    levels = min(math.ceil(math.log(max(n, 1) / leaf_rows) / math.log(1.7)), 64 // bands) if n > leaf_rows else 0
    trees, radius = _vantage_points(bands, levels), max_bits // bands

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for band, own, leaf in _leaves(batch["bits"].to_numpy().view(np.uint64), trees, radius):
                yield pd.DataFrame({"band": band, "leaf": leaf, "bits": own.view(np.int64)})

    placed = distinct.select("bits").mapInPandas(place, "band int, leaf long, bits long")
    half = max_leaf_rows // 2
    large = (placed.groupBy("band", "leaf").count().where(F.col("count") > max_leaf_rows)
             .select("band", "leaf", F.ceil(F.col("count") / half).alias("slices")))
    own = F.pmod(F.xxhash64("bits"), F.col("slices"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1),
                        lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    dealt = (placed.join(stored(large, "large-leaves"), ["band", "leaf"], "left")
             .withColumn("slices", F.coalesce("slices", F.lit(1).cast("long")))
             .select("band", "leaf", "bits", F.explode(meets).alias("meet")))

    def link(leaf: pd.DataFrame) -> pd.DataFrame:
        bits = leaf["bits"].to_numpy()
        root = linked(bits.view(np.uint64), max_bits)
        found = root != np.arange(len(root))
        return pd.DataFrame({"a": bits[found], "b": bits[root[found]]})

    links = dealt.groupBy("band", "leaf", "meet").applyInPandas(link, "a long, b long")
    roots = connected_components(links).withColumnsRenamed({"node": "bits"})
    groups = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    names = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(groups.join(names, "root").select("bits", "root", "component_id"), "groups")
    return prints.join(named, "bits").select("doc_id", "text_hash", "bits", "root", "component_id")


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near duplicates keeps one.

    The row with the smallest ``doc_id`` stays, and of several texts under that id the one with
    the smallest hash; rows without an id stay only in groups that have no other. Of rows that
    repeat both id and text, one stays. ``settings`` are those of :func:`near_duplicate_groups`.
    """
    groups = near_duplicate_groups(docs, **settings)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("first")
    kept = stored(groups.groupBy("root").agg(first).select("first.doc_id", "first.text_hash"), "kept-documents")
    repeated = stored(groups.groupBy("doc_id", "text_hash").count().where("count > 1"), "repeated-rows")

    def matching(keys: DataFrame) -> DataFrame:
        return docs.join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
            F.xxhash64(docs["text"]) == keys["text_hash"]), "left_semi")

    if repeated.isEmpty():
        return matching(kept)
    same = kept["doc_id"].eqNullSafe(repeated["doc_id"]) & (kept["text_hash"] == repeated["text_hash"])
    return matching(kept.join(repeated, same, "left_anti")).unionByName(
        matching(kept.join(repeated, same, "left_semi")).dropDuplicates(["doc_id", "text"]))
