"""The corpus operators applied to the whole tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document or page, mostly
ids, counts and checksums, so that two runs can be compared without moving texts.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm.centroids import clustered
from affinity.llm.decontamination import contamination
from affinity.llm.exact_dedup import exact_duplicates
from affinity.llm.language_id import fit_languages, language_of
from affinity.llm.line_dedup import without_repeated_passages
from affinity.llm.mixing import letter_share, mixed
from affinity.llm.packing import packed_sequences
from affinity.llm.secrets import KINDS, fit_tagger, secrets_in
from affinity.llm.simhash import near_duplicate_groups
from affinity.llm.token_counts import section_token_counts
from affinity.llm.token_files import read_token_files, write_token_files
from affinity.llm.url_filter import judged_pages
from affinity.sources.tables import read_table
from affinity.storage import new_path

#: Which hosts and paths of the crawl are wanted.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of ``benchmark``: words, words inside 13-word windows of
    items, the items (their number and the SHA-256 of their comma-joined ids), and whether at
    least a twentieth of the document is covered."""
    found = contamination(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def mix_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2 and 1 in turn
    and share one and a half times all words, none giving more than twice its size. Prose is more
    likely to come first than tables, code and strings of signs."""
    return mixed(_documents(spark, data_dir), F.pow(letter_share(F.col("text")), 4)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its whole text. A third of the documents,
    picked by a checksum of their id, is held out from learning to measure the accuracy."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    docs = _documents(spark, data_dir)
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score", "p.ambiguous")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and tell for each document where its ids
    start, how many there are and their checksum. ``TOKENIZER_DIR`` names the folder of the
    vocabulary."""
    folder = new_path(spark, "token-files")
    write_token_files(_documents(spark, data_dir), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, folder)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest ``doc_id`` that is reached over
    pairs whose fingerprints differ in at most four bits."""
    return near_duplicate_groups(_documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the largest ``doc_id`` with the same text, how many have it, whether this
    one stays, and the SHA-256 of the text."""
    docs = _documents(spark, data_dir)
    text = F.coalesce("text", F.lit(""))
    sums = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.sha2(text, 256).alias("text_sha256"))
    found = exact_duplicates(docs)
    return found.alias("f").join(sums.alias("s"), F.expr("f.doc_id <=> s.doc_id and f.text_hash = s.text_hash")).select(
        "f.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses when passages that occurred before are removed, and length
    and SHA-256 of what is left."""
    return without_repeated_passages(_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", F.length("text").alias("n_chars_left"), F.sha2("text", 256).alias("text_sha256"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: how many of each fixed form, a checksum of their places, and
    the places of all that were found, ``kind:start:end`` joined by commas."""
    docs = _documents(spark, data_dir)
    found = docs.select("doc_id", secrets_in(F.col("text"), fit_tagger(docs)).alias("found"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != "crf")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS], F.sha2(line(base), 256).alias("base_sha256"),
                        line(F.col("found")).alias("spans"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page of the crawl is wanted, by ``URL_RULES`` or else by the links of its host."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judged_pages(read_table(spark, data_dir, "pages"), rules)


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens of the whole document each of its lines has. ``TOKENIZER_DIR`` names the
    folder of the vocabulary."""
    return section_token_counts(_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 1,024, with a checksum of the ids
    of each piece. ``TOKENIZER_DIR`` names the folder of the vocabulary."""
    placed = packed_sequences(_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    @F.pandas_udf("long")
    def checksum(ids: pd.Series, width: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.frombuffer(i, f"<u{w}").astype("<u4").tobytes()) for i, w in zip(ids, width, strict=True)], dtype="int64")

    return placed.select("doc_id", "start", F.col("length").cast("long").alias("length"), checksum("ids", "width").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every vector of ``embeddings``, and how close clusters are. The centroids
    start at vectors picked by a checksum of their id and move three times."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found = clustered(read_table(spark, data_dir, "embeddings"), order)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
