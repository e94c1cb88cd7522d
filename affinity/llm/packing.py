"""Pack the token ids of a corpus into training sequences of one window, without padding.

Whole windows are cut off each document first. What is left of the documents is described by a
histogram of lengths, which has no more entries than the window has tokens. All combinations of two
or three lengths that fill a window exactly are listed, and non-negative least squares finds how often
to repeat each so that together they use up the histogram. The rounded counts are a plan that every
task can follow on its own: the place of a piece depends only on its length and its number among
pieces of that length. Pieces left over by rounding are packed greedily, and the last ones are cut.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm.token_counts import SPLIT
from affinity.storage import stored


class PieceEncoder(dict):
    """Encodes whole texts with a byte-level ``tokenizers`` vocabulary that parts texts by ``SPLIT`` before it
    merges bytes. Parts seen lately needn't be encoded again."""

    def __init__(self, path: str, remembered: int = 500_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._parts = regex.compile(SPLIT)
        self.kind = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._remembered = remembered

    def __missing__(self, part: str) -> bytes:
        ids = np.array([token.id for token in self._merge(self._as_bytes(part)[0][0])], self.kind).tobytes()
        if len(self) >= self._remembered:
            self.clear()
        if len(part) < 100:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned integers of type ``kind``."""
        if any(token in text for token in self._special):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        return b"".join(map(self.__getitem__, self._parts.findall(text)))


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def filling_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All combinations of two or three of ``lengths`` that add up to ``window``, one a row, descending;
    combinations of two end with 0."""
    known = np.zeros(window + 1, bool)
    known[lengths] = True
    known[[0, window]] = True, False
    a, b = np.meshgrid(np.flatnonzero(known), np.flatnonzero(known), indexing="ij")
    c = window - a - b
    rows = np.stack([a, b, c], -1)[(a >= b) & (b >= c) & (c >= 0) & (b > 0)]
    return rows[known[rows[:, 2]]]


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray, tolerance: float = 0.5) -> np.ndarray:
    """How often to repeat each combination so that the lengths used come closest to ``target``.

    ``columns`` holds the lengths of each combination, ``target`` how many pieces there are of each
    length. This is the active-set method of Lawson and Hanson. It ends when no repeat of another
    combination would lower half the sum of squares by more than ``tolerance`` a repeat. The inverse of
    the normal equations is updated with each column that comes or goes.
    """
    x, used = np.zeros(len(columns)), np.zeros(0, int)
    inverse, matrix = np.zeros((0, 0)), np.zeros((len(target), 0))
    barred = np.zeros(len(columns), bool)
    for _ in range(3 * len(target)):
        rest = target - matrix @ x[used]
        rest[0] = 0
        gain = np.where(barred, 0, rest[columns].sum(1))
        gain[used] = 0
        best = int(gain.argmax()) if len(gain) else 0
        if not len(gain) or gain[best] <= tolerance:
            break
        new = np.bincount(columns[best], minlength=len(target)).astype(float)
        new[0] = 0
        along = inverse @ (matrix.T @ new)
        own = new @ new - (matrix.T @ new) @ along
        if own < 1e-8:  # depends on the columns in use
            barred[best] = True
            continue
        grown = np.zeros((len(used) + 1,) * 2)
        grown[:-1, :-1] = inverse + np.outer(along, along) / own
        grown[-1, :-1] = grown[:-1, -1] = -along / own
        grown[-1, -1] = 1 / own
        inverse, matrix, used = grown, np.column_stack([matrix, new]), np.append(used, best)
        while True:
            wanted = inverse @ (matrix.T @ target)
            if wanted.min() > 0:
                x[used] = wanted
                break
            low = wanted <= 0
            step = (x[used][low] / np.maximum(x[used][low] - wanted[low], 1e-300)).min()
            x[used] += step * (wanted - x[used])
            out = np.flatnonzero(low & (x[used] < 1e-9))
            x[used[out]] = 0
            for k in out[::-1]:
                stay = np.arange(len(used)) != k
                inverse = inverse[np.ix_(stay, stay)] - np.outer(inverse[stay, k], inverse[k, stay]) / inverse[k, k]
                matrix, used = matrix[:, stay], used[stay]
            if not len(used):
                break
    return x


@dataclass
class PackingPlan:
    """Where pieces go, by length and number among the pieces of that length.

    A run places the pieces of ``length`` from number ``first`` on into the sequences from ``sequence`` on,
    one each, at ``offset``. In a loose run the pieces follow each other in a stream from ``offset`` on
    that is cut into windows, the first of them ``loose_sequence``; ``loose_end`` is its length.
    """

    runs: pd.DataFrame
    loose_sequence: int
    loose_end: int


def packing_plan(histogram: dict[int, int], window: int) -> PackingPlan:
    """The plan for pieces of 1 to ``window`` tokens; ``histogram`` tells how many there are of each."""
    left = np.zeros(window + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    placed, runs, sequence = np.zeros_like(left), [], 0

    def place(combination: list[int], repeats: int) -> None:
        nonlocal sequence
        offset = 0
        for length in combination:
            runs.append((length, placed[length], sequence, offset, False))
            placed[length] += repeats
            left[length] -= repeats
            offset += length
        sequence += repeats

    if left[window]:
        place([window], int(left[window]))
    combinations = filling_combinations(np.flatnonzero(left), window)
    repeats = np.rint(non_negative_least_squares(combinations, left.astype(float)))
    for row in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        lengths, times = np.unique(combinations[row][combinations[row] > 0], return_counts=True)
        n = min(int(repeats[row]), int((left[lengths] // times).min()))
        if n:
            place(np.repeat(lengths, times)[::-1].tolist(), n)
    for longest in range(window - 1, 0, -1):
        while left[longest]:
            gap, taken = window, {}
            for length in range(longest, 0, -1):
                if n := min(gap // length, int(left[length])):
                    taken[length] = n
                    gap -= n * length
                if not gap:
                    break
            if gap:
                break
            place([length for length, n in taken.items() for _ in range(n)], min(int(left[m]) // n for m, n in taken.items()))
    at = 0
    for length in np.flatnonzero(left).tolist():
        runs.append((length, placed[length], 0, at, True))
        at += length * int(left[length])
    return PackingPlan(pd.DataFrame(runs, columns=["length", "first", "sequence", "offset", "loose"]), sequence, at)


def _stream_borders(end: int, window: int) -> np.ndarray:
    """Where the last, incomplete window of a stream of ``end`` tokens is cut: into powers of two,
    which need no padding."""
    borders, at = [end // window * window], end // window * window
    for bit in reversed(range((end - at).bit_length())):
        if (end - at) >> bit & 1:
            at += 1 << bit
            borders.append(at)
    return np.array(borders)


def placed_pieces(pieces: pd.DataFrame, plan: PackingPlan, window: int, width: int) -> pd.DataFrame:
    """``pieces`` (``length``, ``number``, ``start`` and ``ids``) with ``sequence_id`` and ``offset``, loose ones cut."""
    key = lambda length, number: length.to_numpy(np.int64) * (1 << 50) + number.to_numpy(np.int64)
    runs = plan.runs.sort_values(["length", "first"])
    own = runs.iloc[np.searchsorted(key(runs["length"], runs["first"]), key(pieces["length"], pieces["number"]), "right") - 1]
    ahead = pieces["number"].to_numpy() - own["first"].to_numpy()
    loose = own["loose"].to_numpy()
    firm = pieces[~loose].assign(sequence_id=(own["sequence"].to_numpy() + ahead)[~loose], offset=own["offset"].to_numpy()[~loose])
    last = _stream_borders(plan.loose_end, window)
    rows = []
    at = (own["offset"].to_numpy() + ahead * pieces["length"].to_numpy())[loose]
    for place, piece in zip(at.tolist(), pieces[loose].to_dict("records"), strict=True):
        done = 0
        while done < piece["length"]:
            here = place + done
            if here < last[0]:
                sequence, begin, end = here // window, here // window * window, (here // window + 1) * window
            else:
                k = int(np.searchsorted(last, here, "right"))
                sequence, begin, end = last[0] // window + k - 1, last[k - 1], last[k]
            n = min(end - here, piece["length"] - done)
            rows.append(piece | {"start": piece["start"] + done, "length": n, "sequence_id": plan.loose_sequence + sequence,
                                 "offset": here - begin, "ids": piece["ids"][width * done:width * (done + n)]})
            done += n
    return pd.concat([firm, pd.DataFrame(rows)]) if rows else firm


def _cut_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """The ids of all documents in pieces of a window and what is left of each. ``number`` counts the
    pieces of a length within their ``part``, which is what one task wrote."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seen = _encoder(tokenizer), TaskContext.get().partitionId(), [0] * (window + 1)
        width, last = encoder.kind.itemsize, np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text or "") + last
                n = len(ids) // width
                for start in range(0, n, window):
                    length = min(window, n - start)
                    rows.append((part, doc_id, n, start, length, seen[length], width, ids[width * start:width * (start + length)]))
                    seen[length] += 1
                held += len(ids)
                if held > 4_000_000:
                    yield frame(rows)
                    rows, held = [], 0
            if rows:
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        names = ["part", "doc_id", "doc_tokens", "start", "length", "number", "width", "ids"]
        return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        cut, "part int, doc_id long, doc_tokens long, start long, length int, number long, width int, ids binary")


def packed_sequences(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Every token of every document in its place in a training sequence.

    Reads ``doc_id`` (an integer) and ``text``. ``tokenizer`` is the path of a byte-level vocabulary of the
    ``tokenizers`` library on every executor. Each document ends with ``end_id``; null and empty texts
    consist of it alone. Repeated rows are documents of their own, null ids stay, an empty table gives
    no row.

    Returns a row per piece: ``doc_id``, ``doc_tokens``, ``start`` (tokens of the document before the piece),
    ``length``, ``sequence_id`` (from 0, without gaps), ``offset`` (in the sequence), ``ids`` (little-endian
    unsigned integers) and ``width`` (their bytes). All sequences are full but for a few at the end, whose
    lengths are different powers of two.

    Only the histogram of lengths, of at most ``window`` rows, reaches the driver.
    """
    pieces = stored(_cut_documents(docs, tokenizer, end_id, window), "token-pieces")
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0).cast("long")).alias("base"))
    plan = packing_plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, window)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, own in batch.groupby("width"):
                yield placed_pieces(own, plan, window, int(own["width"].iloc[0]))[columns].astype({"doc_id": "Int64"})

    columns = ["doc_id", "doc_tokens", "start", "length", "sequence_id", "offset", "width", "ids"]
    return pieces.join(bases, ["part", "length"]).withColumn("number", F.col("number") + F.col("base")).mapInPandas(
        place, "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, width int, ids binary")
