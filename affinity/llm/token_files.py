"""Token ids of a corpus as flat binary files that training jobs can memory-map.

A folder holds pairs of files. ``NAME.ids`` is a flat array of little-endian unsigned
integers, 16 bits wide if the vocabulary allows, else 32. ``NAME.docs`` has two arrays of
little-endian 64-bit integers: the document ids, then the offsets of the documents in
``NAME.ids``, with the end of the last one. The table ``manifest`` lists the pairs that count
with their order and ``base``, the number of ids in all pairs before it.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Stands for a null id in the files.
NO_ID = -(1 << 63)


class WordEncoder:
    """Encodes whole texts with a ``tokenizers`` vocabulary in which white space always parts
    tokens and belongs to none. Then a text's ids are those of its words in a row, and words
    seen lately needn't be encoded again."""

    def __init__(self, path: str, remembered: int = 500_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.width = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}
        self._remembered = remembered
        # Most vocabularies only lower-case a word of plain letters before merging its characters.
        # Then such words can skip the other steps, which take longer than the merging.
        self._skips = all(self._merge(w) == self._tokenizer.encode(w, add_special_tokens=False).ids
                          for w in ("the", "The", "INTERNATIONAL", "aQzx", "s", "ll", "xkcdwq"))

    def _merge(self, word: str) -> list[int]:
        return [token.id for token in self._tokenizer.model.tokenize(word.lower())]

    def _ids(self, word: str) -> bytes:
        ids = self._new.get(word)
        if ids is None:
            ids = self._old.get(word)
            if ids is None:
                plain = self._skips and word.isascii() and word.isalpha()
                found = self._merge(word) if plain else self._tokenizer.encode(word, add_special_tokens=False).ids
                ids = np.array(found, self.width).tobytes()
            if len(self._new) >= self._remembered:
                self._old, self._new = self._new, {}
            self._new[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has. Null texts have none."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        words = split.flatten().dictionary_encode()
        which = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        known = [self._ids(w) for w in words.dictionary.to_pylist()]
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // self.width.itemsize
        flat = np.frombuffer(b"".join(known), self.width)
        first = np.cumsum(lengths) - lengths
        of_word = lengths[which]
        ends = np.cumsum(of_word)
        places = np.arange(int(of_word.sum())) + np.repeat(first[which] - ends + of_word, of_word)
        at_word = np.concatenate([[0], ends])
        borders = at_word[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return flat[places], np.diff(borders)


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One for all tasks of a Python worker, which so remembers the words of earlier tasks."""
    return WordEncoder(path)


def _open(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 1,
                      slice_chars: int = 4_000_000) -> DataFrame:
    """Encode every whole text and write the files and the manifest to ``folder``.

    Reads ``doc_id`` (an integer) and ``text``. Documents are written in ascending order of
    id, null first; rows that share an id follow each other by text. Null and empty texts have
    only ``end_id``, which ends every document unless it is None. An empty table gives an
    empty manifest. Returns the manifest.

    ``folder`` is a path or URI that all executors reach and that pyarrow can write. Each
    attempt of a task writes files of its own name, and the manifest lists those of the attempt
    that succeeded; files of lost attempts are never read. A task holds one batch of texts of
    about ``slice_chars`` characters at a time.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        files.create_dir(root, recursive=True)
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        encoder, ids, counts = _encoder(tokenizer), [], []
        last = np.zeros(0, encoder.width) if end_id is None else np.array([end_id], encoder.width)
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                texts = batch.column("text")
                ids.append(pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
                chars = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
                cuts = np.flatnonzero(np.diff(chars // slice_chars)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(texts)], strict=True):
                    tokens, n = encoder.encode(texts.slice(a, b - a))
                    out.write(np.insert(tokens, np.repeat(np.cumsum(n), len(last)), np.tile(last, len(n))).tobytes())
                    counts.append(n + len(last))
        if not counts or not (n_docs := sum(map(len, counts))):
            return
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype("<i8")
        with files.open_output_stream(f"{root}/{name}.docs") as out:
            out.write(np.concatenate([*ids, offsets]).tobytes())
        yield pa.RecordBatch.from_pydict({
            "part": [part], "name": [name], "width": [encoder.width.itemsize], "n_docs": [n_docs],
            "n_ids": [int(offsets[-1])]}, schema=pa.schema([
                ("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()),
                ("n_ids", pa.int64())]))

    written = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(encode, "part int, name string, width int, n_docs long, n_ids long"))
    spark, parts = docs.sparkSession, f"{folder}/parts"
    written.write.parquet(parts)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = spark.read.schema(written.schema).parquet(parts).withColumn(
        "base", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("long")))
    based.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pair of files: ``part`` (its order), ``name``, ``width`` (bytes per id),
    ``n_docs``, ``n_ids`` and ``base``."""
    return spark.read.schema("part int, name string, width int, n_docs long, n_ids long, base long").parquet(
        f"{folder}/manifest")


def map_token_file(folder: str, name: str, width: int, n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, document ids and offsets of one pair of files. Local files are memory-mapped;
    others are read."""
    files, root = _open(folder)

    def array(path: str, kind: str) -> np.ndarray:
        if isinstance(files, LocalFileSystem):
            return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
        with files.open_input_file(path) as f:
            return np.frombuffer(f.read(), kind)

    docs = array(f"{root}/{name}.docs", "<i8")
    return array(f"{root}/{name}.ids", f"<u{width}"), docs[:n_docs], docs[n_docs:]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the files in ``folder`` hold, one row per document: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids as
    little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                ids, doc_ids, offsets = map_token_file(folder, p.name, p.width, p.n_docs)
                for a in range(0, p.n_docs, 10_000):
                    own = offsets[a:a + 10_001]
                    crc = [zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(own[:-1], own[1:], strict=True)]
                    names = pd.Series(np.array(doc_ids[a:a + 10_000]), dtype="Int64")
                    yield pd.DataFrame({"doc_id": names.mask(names == NO_ID), "start": p.base + own[:-1],
                                        "n_tokens": np.diff(own), "ids_crc32": crc})

    manifest = read_manifest(spark, folder)
    # One task per pair of files: the manifest itself is a few rows in one partition.
    return manifest.repartition(max(1, manifest.count()), "part").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
