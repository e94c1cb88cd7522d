"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit of the codewords a naive Bayes classifier on
byte trigrams tells the languages that have the bit from those that don't. A text gets the
language whose codeword costs least against all the classifiers' answers, each weighted by
how sure it is; so a few wrong bits don't change the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.storage import stored

#: What a text without letters, or no text, gets.
UNDETERMINED = "und"
_FEATURES = 1 << 13
_LETTER = regex.compile(r"\p{L}")


def _symbols() -> np.ndarray:
    """A 6-bit symbol for each byte: 0 for white space, digits and signs, 1 to 26 for a-z, and
    32 to 63 for the bytes of other letters."""
    table = np.zeros(256, np.uint32)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[128:] = 32 + np.arange(128) % 32
    return table


_SYMBOLS = _symbols()


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of letters and gaps occurs in the whole text."""
    counts = np.zeros(_FEATURES)
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data), 1 << 20):
        s = _SYMBOLS[data[at:at + (1 << 20) + 2]]
        grams = (s[:-2] << np.uint32(12)) | (s[1:-1] << np.uint32(6)) | s[2:]
        # Trigrams within gaps say nothing about the language.
        grams = grams[(s[1:-1] > 0)]
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=_FEATURES)
    return counts


def codewords(languages: int) -> np.ndarray:
    """A row of 1 and -1 for each language.

    Up to seven languages get the exhaustive code: all ways to part them in two. More get
    the random code, of a fixed seed, whose two closest rows differ most among 200 drawn.
    """
    if languages <= 7:
        ways = np.arange(1, max(2, 1 << max(languages - 1, 0)))
        return np.array([[-1 if lang and way >> (lang - 1) & 1 else 1 for way in ways]
                         for lang in range(languages)]).reshape(languages, len(ways))
    draw = np.random.default_rng(0)
    codes = (draw.choice([-1, 1], (languages, 15 * languages.bit_length())) for _ in range(200))
    return max(codes, key=lambda c: -np.max(c @ c.T - np.eye(languages) * 4 * c.shape[1]))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and the weight of each trigram for each bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    ambiguous_below: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether another language is nearly as good."""
        if not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, True
        counts = trigram_counts(text)
        used = np.flatnonzero(counts)
        # The evidence of long texts is damped, as their trigrams aren't independent.
        answers = counts[used] @ self.weights[used] / np.sqrt(max(counts.sum(), 1.0))
        sure = np.abs(answers) / max(np.abs(answers).sum(), 1e-12)
        loss = np.logaddexp(0, -self.code * answers) @ sure
        near = np.exp(-(loss - loss.min()))
        near /= near.sum()
        best = int(np.argmax(near))
        rival = float(np.max(np.delete(near, best), initial=0.0))
        return self.languages[best], float(near[best]), bool(near[best] - rival < self.ambiguous_below)


def fit_languages(docs: DataFrame, sample_docs: int = 2_000, ambiguous_below: float = 0.05) -> LanguageModel:
    """Learn the languages of ``lang`` from the texts of ``text``.

    Rows without a text or a language are ignored. About ``sample_docs`` documents of each
    language are read, chosen by a hash of id and text, all of them if there are fewer; that
    bounds the work, and what reaches the driver is one count per language and trigram.
    Without any labelled text the model knows no language and finds every text undetermined.
    """
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = known.groupBy("lang").count().select("lang", (F.lit(float(sample_docs)) / F.col("count")).alias("share"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                # Long texts count no more than others: languages are learned, not authors.
                counts = trigram_counts(text)
                sums[lang] = sums.get(lang, 0) + counts / max(1.0, counts.sum() / 1000)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": used, "n": counts[used]})

    chosen = known.join(F.broadcast(stored(sizes, "languages")), "lang").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    table = (chosen.select("text", "lang").mapInPandas(count, "lang string, gram int, n double")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(table["lang"].unique()))
    code = codewords(len(languages))
    share = np.full((len(languages), _FEATURES), 0.5)
    for row, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        share[row, own["gram"]] += own["n"]
    share /= share.sum(axis=1, keepdims=True)
    weights = np.zeros((_FEATURES, code.shape[1]))
    for bit in range(code.shape[1]):
        ones, others = code[:, bit] > 0, code[:, bit] < 0
        if ones.any() and others.any():
            weights[:, bit] = np.log(share[ones].mean(axis=0)) - np.log(share[others].mean(axis=0))
    return LanguageModel(languages, code, weights.astype(np.float32), ambiguous_below)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``ambiguous`` for the whole text of each row.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    # Else Spark copies the call into filters and runs it twice.
    return predict.asNondeterministic()(text)
