"""Remove passages of several lines that occur again elsewhere in the corpus.

Documents are cut into chunks of lines at places that the lines themselves choose: after a line
if a rolling hash over it and the lines before it is divisible by ``mean_lines``. A passage that
was copied into another document is cut at the same places there, wherever it stands. Chunks
that occur more than once are compared byte by byte, and all but the first are removed.

Chunks at the ends of a copied passage hold other lines too, and a short passage may have no chunk
of its own. So the shortest runs of lines with ``long_line_words`` words are compared as well, from
every line on and up to every line. Together they cover each copied passage of that many words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.storage import stored

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def chunk_ends(lines: list[bytes], rolling_lines: int = 2, mean_lines: int = 2, long_line_words: int = 50) -> np.ndarray:
    """The number of the line after each chunk, ascending; the last is the number of lines.

    A line of ``long_line_words`` or more is a passage of its own and gets a chunk of its own. Other
    chunks have two lines at least, unless they stand before such a line or at the end.
    """
    own = np.fromiter((xxhash.xxh64_intdigest(line) for line in lines), np.uint64, len(lines))
    rolled = own.copy()
    for back in range(1, rolling_lines):
        own = own * _FACTOR
        rolled[back:] += own[:-back]
    # The high bits are the better mixed ones.
    cut = (rolled >> np.uint64(32)) % np.uint64(mean_lines) == 0
    long = np.fromiter((len(line) >= 2 * long_line_words and len(line.split()) >= long_line_words for line in lines),
                       bool, len(lines))
    forced = long.copy()
    forced[:-1] |= long[1:]
    forced[-1] = True
    ends, at = [], 0
    for end in (np.flatnonzero(cut | forced) + 1).tolist():
        if end - at > 1 or forced[end - 1]:
            ends.append(end)
            at = end
    return np.array(ends)


def line_chunks(docs: DataFrame, long_line_words: int = 50, **settings) -> DataFrame:
    """All chunks of all documents: ``doc_id``, ``text_hash``, ``at`` (first line, from 0), ``n_lines``,
    ``digest`` (null if the chunk is a single short line, which is never removed) and ``chunk``.
    The chunks of a document, joined by line breaks, are its text."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"], strict=True):
                lines = text.encode("utf-8", "replace").split(b"\n")
                at = 0
                for end in chunk_ends(lines, long_line_words=long_line_words, **settings).tolist():
                    chunk = b"\n".join(lines[at:end])
                    passage = end - at > 1 and chunk.strip() or len(chunk.split()) >= long_line_words
                    rows.append((doc_id, text_hash, at, end - at, xxhash.xxh64_intdigest(chunk) - (1 << 63)
                                 if passage else None, chunk.decode()))
                    at = end
            out = pd.DataFrame(rows, columns=["doc_id", "text_hash", "at", "n_lines", "digest", "chunk"])
            yield out.astype({"doc_id": "Int64", "digest": "Int64"})

    return _named(docs).where("text is not null").mapInPandas(cut, "doc_id long, text_hash long, at int, n_lines int, digest long, chunk string")


def shortest_runs(lines: list[bytes], least_words: int = 50) -> list[tuple[int, int]]:
    """First line and line after the end of the shortest runs of two or more lines that have
    ``least_words``: those from each line on and those up to each line, ascending.

    Of blank lines in a row only the first starts a run, and none ends one, so that a removed
    passage takes the blank lines before it along and leaves those after it.
    """
    words = [len(line.split()) for line in lines]
    found = set()
    end = n = 0
    for at, own in enumerate(words):
        while n < least_words and end < len(words):
            n += words[end]
            end += 1
        if n < least_words:
            break
        if end - at > 1 and (own or at == 0 or words[at - 1]):
            found.add((at, end))
        n -= own
    at = n = 0
    for last, own in enumerate(words):
        n += own
        while n - words[at] >= least_words:
            n -= words[at]
            at += 1
        if own and n >= least_words and last > at:
            found.add((at, last + 1))
    return sorted(found)


def line_runs(docs: DataFrame, long_line_words: int = 50) -> DataFrame:
    """The :func:`shortest_runs` of all documents: ``doc_id``, ``text_hash``, ``at``, ``n_lines``, two
    hashes, ``digest`` and ``check``, and ``length`` in bytes."""
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"], strict=True):
                data = text.encode("utf-8", "replace")
                lines = data.split(b"\n")
                starts = [0, *accumulate(len(line) + 1 for line in lines)]
                for at, end in shortest_runs(lines, long_line_words):
                    run = data[starts[at]:starts[end] - 1]
                    check, digest = divmod(xxhash.xxh3_128_intdigest(run), 1 << 64)
                    rows.append((doc_id, text_hash, at, end - at, digest - (1 << 63), check - (1 << 63), len(run)))
            out = pd.DataFrame(rows, columns=["doc_id", "text_hash", "at", "n_lines", "digest", "check", "length"])
            yield out.astype({"doc_id": "Int64"})

    return _named(docs).where("text is not null").mapInPandas(
        runs, "doc_id long, text_hash long, at int, n_lines int, digest long, check long, length int")


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def _with_lists(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Texts beside the list of their document. The same join at every size: lists grow with the corpus."""
    return _named(docs).alias("d").join(lists.hint("merge").alias("g"), F.expr(
        "d.doc_id <=> g.doc_id and d.text_hash = g.text_hash"), how)


def _equal_runs(docs: DataFrame, runs: DataFrame, content: list[str]) -> DataFrame:
    """The ``content`` of those ``runs`` that are equal byte by byte wherever it is the same.

    Runs overlap, so together they are many times as long as the text; they leave the task a few megabytes
    at a time."""
    wanted = runs.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("at", "n_lines", *content)).alias("runs"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, own in zip(batch.column("text"), batch.column("runs"), strict=True):
                data, own = text.as_py().encode("utf-8", "replace"), pa.RecordBatch.from_struct_array(own.values)
                breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
                starts, ends = np.append(0, breaks + 1), np.append(breaks, len(data))
                first = own.column("at").to_numpy()
                begin, end = starts[first], ends[first + own.column("n_lines").to_numpy() - 1]
                for at in range(0, len(own), 10_000):
                    run = pa.array([data[i:j] for i, j in zip(begin[at:at + 10_000].tolist(), end[at:at + 10_000].tolist())], pa.binary())
                    part = own.slice(at, 10_000)
                    yield pa.RecordBatch.from_arrays([*[part.column(c) for c in content], run], names=[*content, "run"])

    return _with_lists(docs, wanted, "inner").select("text", "runs").mapInArrow(
        texts, "digest long, check long, length int, run binary").distinct().groupBy(*content).count().where("count = 1").select(*content)


def without_repeated_passages(docs: DataFrame, **settings) -> DataFrame:
    """Every text without the passages that occurred before.

    Reads ``doc_id`` (an integer) and ``text``. Of equal passages the one in the document with the
    smallest id stays, within it the first; null ids come last. Where a passage overlaps its own
    first occurrence, only the lines after that go. Returns one row per input row:
    ``doc_id``, ``n_lines``, ``n_removed`` (lines) and ``text``, what is left, which is null for null
    texts. A text of which everything occurred before is left empty. Rows that repeat id and text
    are one document and are shortened alike. ``settings`` are those of :func:`line_chunks` and
    :func:`chunk_ends`.

    Texts are moved three times: to compare chunks, where equal ones of a task are merged before,
    to meet the list of their runs whose hashes occur again, and to meet that of their removed lines.
    """
    content = ["digest", "check", "length"]
    chunks = line_chunks(docs, **settings).where("digest is not null").withColumns(
        {"check": F.xxhash64(F.lit(1), "chunk"), "length": F.length("chunk")})
    places = stored(chunks.select("doc_id", "text_hash", "at", "n_lines", *content), "passages")
    repeated = stored(chunks.groupBy("digest", "chunk").count().where("count > 1").select(
        "digest", F.xxhash64(F.lit(1), "chunk").alias("check"), F.length("chunk").alias("length")), "repeated-passages")
    runs = stored(line_runs(docs, settings.get("long_line_words", 50)), "line-runs")
    runs = stored(runs.join(runs.groupBy(*content).count().where("count > 1").select(*content), content), "likely-equal-runs")
    equal = stored(_equal_runs(docs, runs, content), "equal-runs")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash", "at")
    doubtful = stored(places.join(repeated, content).unionByName(runs.join(equal, content)), "places-of-repeated-passages")
    first = stored(doubtful.groupBy(*content).agg(F.min(place).alias("first")), "first-passages")
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    copies = doubtful.join(first, content).where(place != F.col("first")).select(
        "doc_id", "text_hash", (F.col("at") + F.col("n_lines")).alias("end"), F.when(same_text, F.greatest(
            "at", F.col("first.at") + F.col("n_lines"))).otherwise(F.col("at")).alias("at"))
    # Copies overlap; each gives only the lines after those before it.
    before = Window.partitionBy("doc_id", "text_hash").orderBy("at", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = copies.withColumn("at", F.greatest("at", F.max("end").over(before))).where("at < end")
    gone = stored(apart.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct(
        "at", (F.col("end") - F.col("at")).alias("n_lines")))).alias("gone")), "removed-lines")

    lines = F.split("text", "\n", -1)
    found = _with_lists(docs, gone, "left").select(
        "d.doc_id", "text", lines.alias("lines"), F.coalesce("gone", F.array().cast("array<struct<at:int,n_lines:int>>")).alias("gone"))
    borders = F.concat("gone", F.array(F.struct(F.size("lines").alias("at"), F.lit(0).alias("n_lines"))))

    def kept_before(border, i):
        last = F.get("gone", i - 1)
        start = F.coalesce(last["at"] + last["n_lines"], F.lit(0))
        return F.slice("lines", start + 1, border["at"] - start)

    shorter = F.array_join(F.flatten(F.transform(borders, kept_before)), "\n")
    removed = F.aggregate("gone", F.lit(0), lambda n, g: n + g["n_lines"])
    return found.select("doc_id", F.when(F.col("text").isNotNull(), F.size("lines")).alias("n_lines"), removed.alias(
        "n_removed"), F.when(F.size("gone") == 0, F.col("text")).otherwise(shorter).alias("text"))
