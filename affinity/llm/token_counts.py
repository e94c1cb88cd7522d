"""Count the tokens of each section of a document as they are when the whole is encoded.

Encoding sections one by one gives other tokens than encoding the document. So the document is
encoded once; its tokens are mapped back to characters, and each is counted for the section its
characters lie in.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the public 50,000-token vocabularies part a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_SPACE = regex.compile(r"\s{10000,}")


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str, split: str = SPLIT):
    """The encoding of a ``.tiktoken`` rank file, and the number of bytes of each token."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={}), lengths


def token_ids(text: str, encoding) -> list[int]:
    """The ids of a whole text. The library can't part very long white space by the pattern, so that is done
    here: a run is one part, less its last character if more text follows, which belongs to that text."""
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()]) + encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def token_spans(text: str, encoding, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first character of each token and the one after its last. Tokens that share the bytes of
    one character all have that character."""
    ids = np.asarray(token_ids(text, encoding), np.int64)
    ends = np.cumsum(lengths[ids])
    starts = ends - lengths[ids]
    if text.isascii():
        return starts, ends
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[starts], character[ends - 1] + 1


def tokens_by_section(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens each section gets. ``borders`` are the first characters of the sections,
    ascending, from 0. A token that crosses a border goes to the section of its ``first`` or
    its ``last`` character."""
    at = {"first": starts, "last": ends - 1}[rule]
    return np.bincount(np.searchsorted(borders, at, side="right") - 1, minlength=len(borders))


def section_token_counts(docs: DataFrame, vocabulary: str, separator: str = "\n", rule: str = "first") -> DataFrame:
    """The tokens of every section of every document.

    Reads ``doc_id`` (an integer) and ``text``. A section ends with ``separator``, which belongs to it;
    an empty section at the end of a text counts as one. Returns ``doc_id``, ``section`` (from 0),
    ``start`` and ``end`` (characters, end exclusive) and ``n_tokens``; the counts of a document add up
    to the tokens of the whole text. Empty texts have one section without tokens, null texts have
    none and one row with a null ``section`` and 0 tokens. Repeated rows are counted each time.
    ``rule`` says which section gets a token that crosses a border: that of its ``first`` or ``last``
    character. ``vocabulary`` is the path of a ``.tiktoken`` file on every executor.
    """
    if rule not in ("first", "last") or not separator:
        raise ValueError("rule is first or last, and separator isn't empty")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, lengths = load_vocabulary(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 500):
                own = batch.iloc[at:at + 500]
                yield pd.concat([one(*row, encoding, lengths) for row in zip(own["doc_id"], own["text"], strict=True)])

    def one(doc_id, text, encoding, lengths) -> pd.DataFrame:
        if text is None:
            found = {"section": [None], "start": [None], "end": [None], "n_tokens": [0]}
        else:
            sizes = np.array([len(part) + len(separator) for part in text.split(separator)], np.int64)
            borders = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            tokens = tokens_by_section(*token_spans(text, encoding, lengths), borders, rule)
            found = {"section": np.arange(len(borders)), "start": borders,
                     "end": np.minimum(borders + sizes, len(text)), "n_tokens": tokens}
        return pd.DataFrame({"doc_id": doc_id, **found}).astype("Int64")

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        count, "doc_id long, section long, start long, end long, n_tokens long")
