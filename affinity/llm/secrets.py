"""Find passwords, keys and other secrets in texts.

Three patterns find the usual forms. A linear-chain conditional random field finds more: it
learns how secrets look and what stands beside them from what the patterns found and from made-up
secrets put into real texts, and tags the pieces of a text as begin of a secret, inside one, or outside.

Pieces of eight or more characters with a digit may be part of a secret, and so may all pieces of
twenty or more characters, and all pieces, short ones and plain words too, that begin soon after a
word like "password", an equals sign or a colon, as in addresses with a password. All others look like any word of prose and have the tag
outside. That cuts the chain: the best tags of the pieces between two others don't depend on the
rest of the text, so Viterbi's algorithm runs on each such stretch alone and still finds the best
tags of the whole text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.example_secrets import with_examples

#: The kinds of secrets with a fixed form, in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_VALUE = re.compile(r"[A-Za-z0-9+/_.=-]+")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_PIECE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_-]*")
_LONG_PIECE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_ANY_PIECE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]+")
_NAMES = ("pass", "pwd", "secret", "token", "key", "auth", "credential", "bearer")
_KEYWORD = re.compile(rf"({'|'.join(_NAMES)})\w*\W*\Z", re.ASCII | re.IGNORECASE)
_NAME = re.compile("|".join(_NAMES), re.ASCII | re.IGNORECASE)
_SIGN = re.compile("[=:]")
_ADDRESS = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
_PREFIXED = re.compile(r"[A-Za-z]{2,6}[_-][A-Za-z0-9_-]*[0-9A-Z]")
_CODE = re.compile(r"[{};]")
_WORD = re.compile(r"\w", re.ASCII)
_BEGIN, _INSIDE, _OUTSIDE = 0, 1, 2
_LENGTHS = (8, 12, 16, 20, 24, 32, 40, 64)
#: How many characters before a piece are looked at.
_BEFORE = 24
N_FEATURES = 49


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of the secrets with a fixed form, by start and then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _pieces(text: str) -> list[tuple[int, int]]:
    """Spans of the pieces that may be secrets, ascending."""
    found = {m.span() for m in _PIECE.finditer(text) if m.end() - m.start() >= 8}
    found.update(m.span() for m in _LONG_PIECE.finditer(text))
    signs = [m.end() for m in _SIGN.finditer(text)]
    small = text.lower()
    if any(name in small for name in _NAMES):
        signs = sorted(signs + [m.end() for m in _NAME.finditer(text)])
    done = 0
    for sign in signs:
        for m in _ANY_PIECE.finditer(text, max(sign, done), sign + _BEFORE):
            # The search ends soon after the sign, the piece may be longer.
            done = _ANY_PIECE.match(text, m.start()).end()
            found.add((m.start(), done))
    return sorted(found)


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of the pieces that may be secrets, in lists of those with no other word between."""
    own: list[tuple[int, int]] = []
    for piece in _pieces(text):
        if own and _WORD.search(text, own[-1][1], piece[0]):
            yield own
            own = []
        own.append(piece)
    if own:
        yield own


def file_signs(text: str) -> tuple[bool, bool]:
    """Whether the text has assignments, as settings have, and signs of source code."""
    return "=" in text, bool(_CODE.search(text))


def _kind(sign: str) -> int:
    return 0 if sign.isdigit() else 1 if sign.islower() else 2 if sign.isupper() else 3


def features(text: str, spans: list[tuple[int, int]], signs: tuple[bool, bool]) -> np.ndarray:
    """A row of 0 and 1 for each piece: its shape, its neighbours and its file, of which ``signs`` are the
    :func:`file_signs`."""
    rows = np.zeros((len(spans), N_FEATURES), np.float32)
    last = None
    for row, (a, b) in zip(rows, spans, strict=True):
        piece, before, after = text[a:b], text[max(0, a - _BEFORE):a], text[b:b + 1]
        digits = sum(map(piece.count, "0123456789"))
        lower, upper = any(map(str.islower, piece)), any(map(str.isupper, piece))
        turns = sum(x.isdigit() != y.isdigit() for x, y in zip(piece, piece[1:], strict=False))
        row[0] = 1
        row[1 + sum(b - a >= n for n in _LENGTHS)] = 1
        row[10] = digits == len(piece)
        row[11] = lower and not upper
        row[12] = upper and not lower
        row[13] = upper and lower
        row[14] = not set(piece) - set("0123456789abcdef")
        row[15] = any(c in piece for c in "+/_-")
        row[16 + min(3, 4 * digits // len(piece))] = 1
        row[20 + min(3, turns // 2)] = 1
        row[24] = bool(_KEYWORD.search(before))
        row[25] = before.rstrip(" \"'")[-1:] in ("=", ":")
        row[26] = before[-1:] in ("\"", "'", "`")
        row[27] = before[-1:] in ("@", ".") or after in ("@", ".") and text[b + 1:b + 2].isalnum()
        row[28] = "://" in before
        row[29] = before[-1:] in ("", "\n")
        row[30], row[34] = signs
        row[31] = len(spans) > 1
        row[32] = bool(_NAME.search(before))
        row[33] = before[-1:] == ":" and after == "@"
        kinds = list(map(_kind, piece))
        # Letters and digits drawn at random change their kind often, names and numbers seldom.
        changes = sum(x != y for x, y in zip(kinds, kinds[1:], strict=False)) / len(piece)
        row[35 + min(5, int(changes * 10))] = 1
        row[41] = len(set(piece)) >= 12
        row[42] = bool(_PREFIXED.match(piece))
        row[43] = last is not None and b - last < 2 * (b - a) and not any(map(str.isspace, text[last:a]))
        row[44] = last is not None and text[last:a] == "."
        row[45] = after == "." and text[b + 1:b + 2].isalnum()
        row[46] = b - a >= 20 and changes >= 0.3
        row[47] = row[32] and changes >= 0.3
        row[48] = row[24] and b - a >= 8
        last = b
    return rows


def _smooth_max(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass(frozen=True)
class SecretTagger:
    """A linear-chain conditional random field: weights of the features for each tag, and of each
    tag after another. The tag before the first piece is outside."""

    emit: np.ndarray
    move: np.ndarray

    def tags(self, rows: np.ndarray) -> list[int]:
        """The most probable tags (Viterbi)."""
        scores = rows @ self.emit
        best, back = scores[0] + self.move[_OUTSIDE], []
        for now in scores[1:]:
            ways = best[:, None] + self.move
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + now
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``crf, start, end`` of the secrets that it tags."""
        found: list[tuple[str, int, int]] = []
        signs = file_signs(text)
        for pieces in stretches(text):
            before = _OUTSIDE
            for (a, b), tag in zip(pieces, self.tags(features(text, pieces, signs)), strict=True):
                if tag == _INSIDE and before != _OUTSIDE:
                    found[-1] = ("crf", found[-1][1], b)
                elif tag != _OUTSIDE:
                    found.append(("crf", a, b))
                before = tag
        return found


def fit_chain(chains: list[np.ndarray], tags: list[np.ndarray], steps: int = 150, penalty: float = 1e-3) -> SecretTagger:
    """Maximise the penalised likelihood of the tags by gradient steps (Adam) over all chains."""
    emit, move = np.zeros((N_FEATURES, 3)), np.zeros((3, 3))
    move[_OUTSIDE, _INSIDE] = -20.0  # a secret doesn't start inside
    if not chains:
        emit[0, _OUTSIDE] = 20.0
        return SecretTagger(emit, move)
    n, longest = len(chains), max(map(len, chains))
    x, y, there = np.zeros((n, longest, N_FEATURES), np.float32), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (rows, own) in enumerate(zip(chains, tags, strict=True)):
        x[i, :len(rows)], y[i, :len(rows)], there[i, :len(rows)] = rows, own, True
    last = np.concatenate([np.full((n, 1), _OUTSIDE), y[:, :-1]], axis=1)
    is_tag, was_tag = np.eye(3)[y] * there[..., None], np.eye(3)[last] * there[..., None]
    seen_emit = np.einsum("ntf,ntk->fk", x, is_tag)
    seen_move = np.einsum("ntj,ntk->jk", was_tag, is_tag)
    speed, power = [np.zeros_like(emit), np.zeros_like(move)], [np.zeros_like(emit), np.zeros_like(move)]
    for step in range(1, steps + 1):
        scores = x @ emit
        ahead = np.zeros((n, longest, 3))
        ahead[:, 0] = scores[:, 0] + move[_OUTSIDE]
        for t in range(1, longest):
            ahead[:, t] = scores[:, t] + _smooth_max(ahead[:, t - 1, :, None] + move, 1)
        behind = np.zeros((n, longest, 3))
        for t in range(longest - 2, -1, -1):
            rest = _smooth_max(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(there[:, t + 1, None], rest, 0.0)
        whole = _smooth_max(ahead[:, 0] + behind[:, 0], 1)[:, None, None]
        single = np.exp(ahead + behind - whole) * there[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None, :] - whole[..., None])
        told = np.einsum("ntjk->jk", pairs * there[:, 1:, None, None])
        told[_OUTSIDE] += single[:, 0].sum(axis=0)
        slopes = [(np.einsum("ntf,ntk->fk", x, single) - seen_emit) / n + penalty * emit, (told - seen_move) / n]
        for i, (weights, slope) in enumerate(zip((emit, move), slopes, strict=True)):
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            power[i] = 0.999 * power[i] + 0.001 * slope**2
            weights -= 0.1 * speed[i] / (1 - 0.9**step) / (np.sqrt(power[i] / (1 - 0.999**step)) + 1e-8)
    return SecretTagger(emit, move)


def _joined(spans: Iterable[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, ascending."""
    starts: list[int] = []
    ends: list[int] = []
    for a, b in sorted(spans):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def tagged_chains(text: str, chain_pieces: int = 16) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Features and tags of each stretch of ``text``, to learn from: known secrets are those that the patterns find,
    passwords in addresses, and made-up ones that are put in first."""
    text, known = with_examples(text)
    signs = file_signs(text)
    for kind, a, b in pattern_spans(text):
        value = _VALUE.search(text, _ASSIGN.match(text, a).start(2)) if kind == "assign" else None
        known.append((value.start() if value else a, b))
    starts, ends = _joined(known + [m.span(1) for m in _ADDRESS.finditer(text)])
    for pieces in stretches(text):
        pieces, tags, before = pieces[:chain_pieces], [], -1
        for a, b in pieces:
            at = bisect_right(starts, a) - 1
            inside = at if at >= 0 and b <= ends[at] else -1
            tags.append(_OUTSIDE if inside < 0 else _INSIDE if inside == before else _BEGIN)
            before = inside
        yield features(text, pieces, signs), tags


def fit_tagger(docs: DataFrame, sample_docs: int = 20_000, sample_chains: int = 4_000, chain_pieces: int = 16) -> SecretTagger:
    """Learn how secrets look from a sample of the texts; see :func:`tagged_chains`.

    About ``sample_docs`` documents are read, chosen by a hash of id and text; at most
    ``sample_chains`` stretches of them reach the driver, cut after ``chain_pieces`` pieces. These
    bounds hold for learning only. Without any stretch the tagger finds nothing.
    """
    share = sample_docs / max(1, docs.count())

    def chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(x.astype(np.uint8).tobytes(), bytes(tags)) for text in batch["text"] for x, tags in tagged_chains(text, chain_pieces)]
            yield pd.DataFrame(rows, columns=["rows", "tags"])

    sample = docs.select("doc_id", "text").where("text is not null").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share * 1_000_000)
    found = sample.select("text").mapInPandas(chains, "rows binary, tags binary").orderBy(
        F.xxhash64("rows", "tags"), "rows", "tags").limit(sample_chains).collect()
    return fit_chain([np.frombuffer(r["rows"], np.uint8).reshape(-1, N_FEATURES) for r in found],
                     [np.frombuffer(r["tags"], np.uint8) for r in found])


def secrets_in(text: Column, tagger: SecretTagger) -> Column:
    """The secrets of the whole text of each row: an array of ``kind``, ``start`` and ``end`` (characters,
    end exclusive), by start and then kind. Those of the patterns always stay; of the tagger's,
    kind ``crf``, those that overlap none of them are added. Null and empty texts have none."""
    order = {kind: i for i, kind in enumerate((*KINDS, "crf"))}

    @F.pandas_udf("array<struct<kind string, start long, end long>>")
    def find(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> list[dict]:
            spans = pattern_spans(text or "")
            starts, ends = _joined((a, b) for _, a, b in spans)
            # The last stretch that begins before the end of a new span must end before its start.
            more = [s for s in tagger.spans(text or "") if (at := bisect_right(starts, s[2] - 1)) == 0 or ends[at - 1] <= s[1]]
            return [{"kind": k, "start": a, "end": b} for k, a, b in sorted(
                spans + more, key=lambda s: (s[1], order[s[0]]))]

        return texts.map(one)

    # Else Spark copies the call into filters and runs it twice.
    return find.asNondeterministic()(text)
