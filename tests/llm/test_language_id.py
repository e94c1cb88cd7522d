import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import ODD, corpus, prose

from affinity.llm.language_id import codewords, fit_languages, language_of, trigram_counts

WORDS = {"xa": ("thing", "with", "other", "through", "what"), "xb": ("nicht", "schon", "zwischen", "durch", "auch"),
         "xc": ("että", "hyvää", "päivää", "niin", "kuin"), "xd": ("что", "это", "когда", "потому", "здесь")}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(40, i, words), lang) for lang, words in WORDS.items() for i in range(60)]
    return fit_languages(corpus(spark, rows + [(None, None, "xa"), (1, "unlabelled", None)]))


def test_held_out_accuracy(spark, model):
    rows = [(1000 + i, prose(6, 900 + i, words), lang) for lang, words in WORDS.items() for i in range(50)]
    found = corpus(spark, rows).select("lang", language_of(F.col("text"), model).alias("p"))
    assert found.where("lang = p.lang_pred and p.score between 0 and 1").count() >= 0.98 * len(rows)


def test_odd_texts(spark, model):
    got = {r["doc_id"]: r["p"] for r in corpus(spark, ODD).select(
        "doc_id", language_of(F.col("text"), model).alias("p")).collect()}
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (1, 2, 3, 4, 8))
    assert got[5]["lang_pred"] in WORDS
    assert corpus(spark, []).select(language_of(F.col("text"), model)).count() == 0


def test_number_signs_are_no_letters(model):
    assert model.predict("½ ① ² Ⅷ") == ("und", 0.0, True)
    assert model.predict("½ é")[0] in WORDS


def test_no_labels_no_languages(spark):
    assert fit_languages(corpus(spark, ODD)).predict("some text") == ("und", 0.0, True)
    assert fit_languages(corpus(spark, [(1, "only one", "xa")])).predict("text")[0] == "xa"


@pytest.mark.parametrize("n", [2, 3, 4, 7, 8, 40])
def test_codewords_differ_in_many_bits(n):
    code = codewords(n)
    apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert min(apart) >= max(1, code.shape[1] // 4)


def test_one_wrong_bit_is_corrected(model):
    text = prose(40, 5, WORDS["xb"])
    for bit in range(model.code.shape[1]):
        weights = model.weights.copy()
        # This classifier now always gives the wrong answer, no surer than before.
        weights[:, bit] *= -0.3
        assert type(model)(model.languages, model.code, weights, 0).predict(text)[0] == "xb"


def test_trigrams_of_long_texts_are_all_counted():
    text = prose(300_000, 1)
    half = text.index(" ", len(text) // 2)
    parts = trigram_counts(text[:half]) + trigram_counts(text[half + 1:])
    assert np.abs(trigram_counts(text) - parts).sum() <= 4
