"""Group the spelling variants of a corpus: rare words one letter away from a much more frequent one.

An edit of one letter changes the letter counts of a word by two at most: one more of a letter, one less
of another, or both. So near words lie close together in a k-d tree over letter counts. The words of each
length have a tree of their own. Its upper part spreads them over tasks: a word is stored in one leaf and
looked up in all leaves whose boxes its edits can reach. Within a leaf the tree goes on until few
words are left, and those are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.storage import stored

#: Counted letters: a to z, and the others in six groups.
_LETTERS = 32
#: Marks the copy of a word that others are compared with; the rest look for words as long (0) or one letter longer (1).
STORED = 2


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each (group of) letters occurs in each word of an array of texts."""
    points = words.astype(str).view(np.uint32).reshape(len(words), -1)
    letter = np.where((points >= 97) & (points < 123), points - 97, 26 + points % 6).astype(np.int64)
    row = np.arange(len(words))[:, None] * _LETTERS
    return np.bincount((row + letter)[points > 0], minlength=len(words) * _LETTERS).astype(np.int32).reshape(-1, _LETTERS)


def _best_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that part the rows most evenly, None if all rows are equal."""
    middle = np.median(counts, axis=0).astype(np.int64)
    best = None
    for most in (middle, middle - 1):
        uneven = np.abs((counts <= most).mean(0) - 0.5)
        letter = int(uneven.argmin())
        if uneven[letter] < 0.5 and (best is None or uneven[letter] < best[0]):
            best = uneven[letter], letter, int(most[letter])
    return best and best[1:]


@dataclass
class Search:
    """Words on their way down a tree: those that an edit can still take into the box of a node.

    ``missing`` and ``extra`` tell how many letters each word has to gain and to lose for that. A replaced letter
    allows one of both; if the words looked for are ``longer``, one letter is gained and none lost.
    """

    counts: np.ndarray
    longer: bool
    rows: np.ndarray
    missing: np.ndarray
    extra: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def at_root(cls, counts: np.ndarray, longer: bool) -> Search:
        none = np.zeros(len(counts), np.int64)
        return cls(counts, longer, np.arange(len(counts)), none, none, np.zeros(_LETTERS, np.int64), np.full(_LETTERS, 1 << 40))

    def below(self, letter: int, most: int) -> tuple[Search, Search]:
        """The words that reach the left side of a split, and those that reach the right side."""
        own, low, high = self.counts[self.rows, letter], self.low[letter], self.high[letter]
        extra = self.extra + np.maximum(own - most, 0) - np.maximum(own - high, 0)
        missing = self.missing + np.maximum(most + 1 - own, 0) - np.maximum(low - own, 0)
        left, right = extra <= (not self.longer), missing <= 1
        lower, upper = self.high.copy(), self.low.copy()
        lower[letter], upper[letter] = most, most + 1
        return (Search(self.counts, self.longer, self.rows[left], self.missing[left], extra[left], self.low, lower),
                Search(self.counts, self.longer, self.rows[right], missing[right], self.extra[right], upper, self.high))


def _descend(node, search: Search) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves below ``node`` with the rows that an edit can take there."""
    if len(search.rows) and isinstance(node, int):
        yield node, search.rows
    elif len(search.rows):
        letter, most, *sides = node
        for side, part in zip(sides, search.below(letter, most), strict=True):
            yield from _descend(side, part)


def grow_tree(counts: np.ndarray, leaf_size: float, numbers: Iterator[int]):
    """A k-d tree whose leaves hold up to ``leaf_size`` of the rows: a leaf is the next of ``numbers``, another node
    is a letter, the largest count on its left side, and both sides."""
    split = _best_split(counts) if len(counts) > leaf_size else None
    if split is None:
        return next(numbers)
    letter, most = split
    left = counts[:, letter] <= most
    return letter, most, grow_tree(counts[left], leaf_size, numbers), grow_tree(counts[~left], leaf_size, numbers)


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each pair differs by one replaced letter, or by one that the other word has in addition. All
    ``words`` have one length; all ``others`` have the same or one more."""
    a = words.astype(str).view(np.uint32).reshape(len(words), -1)
    b = others.astype(str).view(np.uint32).reshape(len(others), -1)
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    ahead = a != b[:, :-1]
    first = np.where(ahead.any(1), ahead.argmax(1), a.shape[1])
    behind = a != b[:, 1:]
    last = np.where(behind.any(1), a.shape[1] - behind[:, ::-1].argmax(1), 0)
    return last <= first


def _packed(counts: np.ndarray) -> np.ndarray:
    """Letter counts up to two in one number: words whose counts differ by two have at most two different bits."""
    bits = np.arange(_LETTERS, dtype=np.uint64)
    return ((counts >= 1) @ (np.uint64(1) << bits)) | ((counts >= 2) @ (np.uint64(1) << (bits + np.uint64(32))))


def near_pairs(words: np.ndarray, others: np.ndarray, small: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs that :func:`one_edit_apart` accepts, found in a k-d tree over ``others``."""
    counts, own = letter_counts(others), letter_counts(words)
    packed, own_packed = _packed(counts), _packed(own)
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def look(search: Search, members: np.ndarray) -> None:
        if not len(search.rows) or not len(members):
            return
        split = _best_split(counts[members]) if len(members) > small else None
        if split:
            left = counts[members, split[0]] <= split[1]
            for part, side in zip(search.below(*split), (members[left], members[~left]), strict=True):
                look(part, side)
            return
        # Words with equal letter counts can't be parted; they are taken in blocks.
        step = max(1, 100_000 // len(members))
        for at in range(0, len(search.rows), step):
            rows = search.rows[at:at + step]
            a, b = np.nonzero(np.bitwise_count(own_packed[rows][:, None] ^ packed[members]) <= 2)
            found_a.append(rows[a])
            found_b.append(members[b])

    look(Search.at_root(own, len(others[0]) > len(words[0])), np.arange(len(others)))
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    right = [one_edit_apart(words[a[at:at + 100_000]], others[b[at:at + 100_000]]) for at in range(0, len(a), 100_000)]
    right = np.concatenate([np.zeros(0, bool), *right])
    return a[right], b[right]


def word_counts(docs: DataFrame, least_length: int = 7, remembered: int = 100_000) -> DataFrame:
    """How often each word of ``least_length`` letters or more occurs in column ``text``: ``word``, ``n``.

    A word is a whole run of letters A to Z and of U+00C0 to U+00FF; only A to Z are lower-cased. Null texts have no
    words. A task holds the counts of ``remembered`` words and those of one batch at a time.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, total = re.compile("[a-z\u00C0-\u00FF]{%d,}" % least_length), Counter()
        for batch in batches:
            for text in batch["text"]:
                # Bytes are lower-cased by ASCII rules only.
                total.update(letters.findall(text.encode("utf-8", "replace").lower().decode()))
                if len(total) > remembered:
                    yield pd.DataFrame(total.items(), columns=["word", "n"])
                    total.clear()
        yield pd.DataFrame(total.items(), columns=["word", "n"], dtype=object)

    return docs.where("text is not null").select(F.col("text").cast("string").alias("text")).mapInPandas(
        count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame, leaf_size: int = 10_000, sampled: int = 200_000) -> DataFrame:
    """All pairs of ``words`` (distinct, in column ``word``, with ``n``) that differ by one inserted, deleted or replaced
    letter, each in both orders: ``word``, ``near`` and ``near_n``.

    The upper parts of the trees are drawn up on the driver from about ``sampled`` words at most, so that leaves hold
    about ``leaf_size`` words; the sample decides only where words go, not which are compared.
    """
    n_words = words.count()
    by_length = defaultdict(list)
    share = min(1.0, sampled / max(1, n_words))
    for r in words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).select("word").collect():
        by_length[len(r["word"])].append(r["word"])
    numbers = iter(range(1 << 40))
    trees = {length: grow_tree(letter_counts(np.array(own)), leaf_size * share, numbers) for length, own in by_length.items()}

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(map(len, held)) >= 40_000):
                yield from leaves(pd.concat(held))
                held = []

    def leaves(words: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for length, own in words.groupby(words["word"].str.len()):
            counts = letter_counts(own["word"].to_numpy())
            # Lengths that the sample lacks have one leaf.
            found = [(leaf, rows, STORED) for leaf, rows in _home(trees.get(length, -length), counts, np.arange(len(own)))]
            for longer in (0, 1):
                tree = trees.get(length + longer, -length - longer)
                found += [(leaf, rows, longer) for leaf, rows in _descend(tree, Search.at_root(counts, bool(longer)))]
            sizes = [len(rows) for _, rows, _ in found]
            yield own.iloc[np.concatenate([rows for _, rows, _ in found])].assign(
                leaf=np.repeat([leaf for leaf, _, _ in found], sizes), role=np.repeat([role for _, _, role in found], sizes))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        members, out = group[group["role"] == STORED], []
        for longer in (0, 1):
            asked = group[group["role"] == longer]
            if len(asked) and len(members):
                a, b = near_pairs(asked["word"].to_numpy(str), members["word"].to_numpy(str))
                out.append((asked.iloc[a], members.iloc[b]))
                if longer:
                    out.append(out[-1][::-1])
        pairs = [pd.DataFrame({"word": a["word"].to_numpy(), "near": b["word"].to_numpy(), "near_n": b["n"].to_numpy()}) for a, b in out]
        return pd.concat(pairs) if pairs else pd.DataFrame(columns=["word", "near", "near_n"], dtype=object)

    return words.select("word", "n").mapInPandas(spread, "word string, n long, leaf long, role int").groupBy("leaf").applyInPandas(
        compare, "word string, near string, near_n long")


def _home(node, counts: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The leaf that each row lies in."""
    if isinstance(node, int):
        if len(rows):
            yield node, rows
        return
    letter, most, left, right = node
    low = counts[rows, letter] <= most
    yield from _home(left, counts, rows[low])
    yield from _home(right, counts, rows[~low])


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual spelling of every word.

    Reads distinct ``word`` and ``n``, how often it occurs. The ``form`` of a word is the most frequent word one letter
    away (of equally frequent ones the first by code point) if it is ``times`` as frequent or more, else null. Returns
    ``word``, ``form``, ``root`` (where following the forms ends; the word itself if it has none), ``n``, ``n_near`` (words
    one letter away) and ``form_n``. An empty table gives no row.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = F.coalesce(-F.col("best.rank") >= times * F.col("n"), F.lit(False))
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")), "word-forms")
    # Forms grow more frequent with each step, so there are no circles, and few steps.
    roots = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
