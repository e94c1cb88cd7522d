import random
from collections import Counter

import numpy as np
from rows import ODD, corpus

from affinity.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a, b):
    """Whether one letter inserted, deleted or replaced makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def vocabulary(n=900, letters="abcdeé"):
    """Made-up words and variants of them, anagrams included."""
    draw, words = random.Random(5), set()
    while len(words) < n:
        word = "".join(draw.choice(letters) for _ in range(draw.randint(7, 10)))
        i = draw.randrange(len(word))
        words |= {word, word[:i] + word[i + 1:], word[:i] + draw.choice(letters) + word[i:], word[:i] + "z" + word[i + 1:],
                  word[::-1], "".join(sorted(word))}
    return {w: draw.choice([2, 3, 20, 30, 300, 300, 5000]) for w in sorted(words) if len(w) >= 7}


def test_near_words_equal_brute_force(spark):
    words = vocabulary()
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    wanted = sorted((a, b, words[b]) for a in words for b in words if one_edit(a, b))
    assert len(wanted) > 1000
    for settings in ({}, {"leaf_size": 40}, {"leaf_size": 40, "sampled": 50}):
        assert sorted(map(tuple, near_words(table, **settings).collect())) == wanted


def test_forms_and_roots(spark):
    words = vocabulary() | {"reference": 900, "referense": 60, "referrense": 5, "lonesome": 2}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    wanted = {}
    for w, n in words.items():
        near = [(-words[o], o) for o in words if one_edit(w, o)]
        best = min(near, default=(0, None))
        wanted[w] = (best[1], n, len(near), -best[0]) if near and -best[0] >= 10 * n else (None, n, len(near), None)
    got = {r["word"]: r for r in spelling_variants(table).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == wanted
    for w, r in got.items():
        while wanted[w][0]:
            w = wanted[w][0]
        assert r["root"] == w
    assert got["referrense"]["root"] == "reference" and got["referrense"]["form"] == "referense"
    assert spelling_variants(table.limit(0)).count() == 0


def test_counts_whole_runs_of_letters(spark):
    rows = ODD + [(20, "Grüße STRASSENBAHN strassenbahn_strassenbahn"), (21, "École-ÉCOLESX écolesx naïveté2naïveté×naïvetés"), (22, "łódźabcdefgh")]
    rows += [(23, "Aa" * 200_000)]
    got = {r["word"]: r["n"] for r in word_counts(corpus(spark, rows), remembered=3).collect()}
    wanted = Counter()
    for _, text in rows:
        run = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            else:
                wanted.update([run] if len(run) >= 7 else [])
                run = ""
    assert got == wanted and got["strassenbahn"] == 3
