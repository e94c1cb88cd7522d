"""A corpus from raw documents to token files.

``run(spark, data_dir)`` applies ``STAGES`` to the ``documents`` of a folder. Each stage is
written to the shared folder and read again, so a lost executor never repeats earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm.decontamination import contamination
from affinity.llm.language_id import UNDETERMINED, fit_languages, language_of
from affinity.llm.mixing import letter_share, with_repeats
from affinity.llm.simhash import without_near_duplicates
from affinity.llm.token_files import read_token_files, write_token_files
from affinity.sources.tables import read_table
from affinity.storage import new_path, stored


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no language: null texts and texts without a letter. Documents without a
    language get the predicted one; given languages stay. If no document has one, none can be
    learned and ``lang`` stays null."""
    model = fit_languages(docs)
    told = docs.withColumn("lang", F.struct("lang", language_of(F.col("text"), model).alias("p")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return told.where(F.col("lang.p.lang_pred") != UNDETERMINED).withColumn(
        "lang", F.coalesce("lang.lang", "lang.p.lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which at least a twentieth is text of ``benchmark``."""
    bad = stored(contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated").select(
        "doc_id", "text_hash"), "contaminated-documents")
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["doc_id"]) & (
        F.xxhash64(docs["text"]) == bad["text_hash"]), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources have their target weights; prose is
    preferred to tables, code and strings of signs."""
    return with_repeats(docs, F.pow(letter_share(F.col("text")), 4))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the token files and returns what they hold, one row per document."""
    folder = new_path(spark, "token-files")
    write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, folder)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
