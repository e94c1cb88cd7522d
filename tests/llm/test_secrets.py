import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import ODD, corpus, prose

from affinity.llm.example_secrets import with_examples
from affinity.llm.secrets import N_FEATURES, SecretTagger, fit_chain, fit_tagger, pattern_spans, secrets_in, tagged_chains

# All keys and passwords here are made up for the test.


def slow_patterns(text):
    word = "".join(f"[{c}{c.upper()}]" for c in "password"), "".join(f"[{c}{c.upper()}]" for c in "token")
    found = [("assign", *m.span()) for m in re.finditer(
        rf"""({'|'.join(word)})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_patterns_equal_definition():
    draw = random.Random(0)
    parts = ["password", "ToKeN", "=", ": ", "'", '"', " ", "AKIA", "0123456789ABCDEF", "0123456789abcdef", "é", "x", "\n", "pa\u017fsword"]
    for _ in range(3_000):
        text = "".join(draw.choice(parts) for _ in range(12))
        assert pattern_spans(text) == slow_patterns(text)


def test_viterbi_finds_the_best_path():
    draw = np.random.default_rng(0)
    for n in (1, 2, 5):
        tagger = SecretTagger(draw.normal(size=(N_FEATURES, 3)), draw.normal(size=(3, 3)))
        rows = draw.normal(size=(n, N_FEATURES))

        def score(path, rows=rows, tagger=tagger):
            return sum(tagger.move[a, b] + (x @ tagger.emit)[b] for a, b, x in zip((2, *path), path, rows, strict=False))

        assert tuple(tagger.tags(rows)) == max(itertools.product(range(3), repeat=n), key=score)


def test_chain_learns_from_neighbours():
    draw = np.random.default_rng(1)
    chains, tags = [], []
    for _ in range(300):
        rows = np.zeros((3, N_FEATURES), np.float32)
        rows[:, 0], secret = 1, draw.integers(2)
        rows[0, 5] = secret
        chains.append(rows)
        tags.append(np.array([0, 1, 1] if secret else [2, 2, 2]))
    tagger = fit_chain(chains, tags)
    assert all(tagger.tags(x) == y.tolist() for x, y in zip(chains, tags, strict=True))


@pytest.fixture(scope="module")
def tagger(spark):
    draw, rows = random.Random(3), []
    for i in range(600):
        key = "".join(draw.choice("0123456789abcdef") for _ in range(draw.choice([18, 24, 40])))
        number = str(draw.randrange(10**9, 10**16))
        extra = [f"password={key}", f'token = "{key}"', f"call {number}", f"see {number[:8]}.html", ""][i % 5]
        rows.append((i, f"{prose(20, i)} {extra} {prose(20, i + 1)}"))
    return fit_tagger(corpus(spark, rows))


def test_more_is_found_and_patterns_stay(spark, tagger):
    key = "9f8e7d6c5b4a39281706f5e4"
    rows = ODD + [(10, f"the credential: {key} is new"), (11, f"password={key}"), (12, "call 5550123456 at 12:30"),
                  (13, "plain words only")]
    got = {r["doc_id"]: [tuple(s) for s in r["s"]] for r in corpus(spark, rows).select(
        "doc_id", secrets_in(F.col("text"), tagger).alias("s")).collect()}
    assert got[10] == [("crf", 16, 40)]
    assert got[11] == [("assign", 0, 33)]
    assert all(got[i] == [] for i in (1, 2, 3, 4, 6, 7, 8, 12, 13))


def test_nothing_to_learn_from(spark):
    assert fit_tagger(corpus(spark, [])).spans("password=abcdefgh12345678") == []
    assert fit_tagger(corpus(spark, [(1, None), (2, "words")])).spans("abcdefgh12345678") == []


def test_secrets_of_letters_only(spark):
    draw, rows = random.Random(4), []
    for i in range(900):
        name = "".join(draw.choice(["Correct", "Horse", "Battery", "Staple", "River", "Stone", "Cloud"]) for _ in range(3))
        extra = [f"password={name}", f"secret: {name}", f"see https://me:{name}@home.org/", "see https://home.org/start",
                 "note: nothing else was said", "the token was lost"][i % 6]
        rows.append((i, f"{prose(20, i)} {extra} {prose(20, i + 1)}"))
    tagger = fit_tagger(corpus(spark, rows))
    for text, secret in (("ana pwd: CorrectHorseBattery dun", "CorrectHorseBattery"),
                         ("cile https://user:SwordfishRed@host efi", "SwordfishRed")):
        assert [text[a:b] for _, a, b in tagger.spans(text)] == [secret]
    for text in ("note: everybody went home", "international understanding", "see https://elsewhere.org/information"):
        assert tagger.spans(text) == []


def test_secrets_in_unknown_surroundings():
    """Neither the texts nor what stands around secrets and harmless values was there to learn from."""
    chains = [c for i in range(1_500) for c in tagged_chains(prose(60, i))]
    tagger = fit_chain([c[0] for c in chains], [np.array(c[1]) for c in chains])
    secret = ("client_credential: {}", '"db_pass":"{}"', "postgres://app:{}@db.internal:5432/main", "export MY_AUTH={}",
              "passphrase -> {}", "use the bearer {}", "x-api-key: {}")
    found = right = placed = 0
    for i in range(5_000, 5_400):
        text, spans = with_examples(prose(60, i), secret, ("order: {}", "ref={}", "born {}", "at https://other.net/{}"))
        got = {(a, b) for _, a, b in tagger.spans(text)}
        # What the patterns find too isn't wrong.
        extra = {g for g in got if not any(a < g[1] and g[0] < b for _, a, b in pattern_spans(text))}
        placed, right, found = placed + len(spans), right + len(got & set(spans)), found + len(extra | got & set(spans))
    assert placed > 700 and right >= 0.9 * placed and right >= 0.9 * found


def test_places_of_examples():
    for i in range(200):
        text, spans = with_examples(prose(30, i), ("<{}>",), ("harmless",))
        assert len(spans) == 2
        for a, b in spans:
            assert text[a - 1] + text[b] == "<>" or text[a - 1] == " " and not set(text[a:b]) & set("<> ")
    assert with_examples("word") == ("word", []) and with_examples("") == ("", [])


def test_many_secrets_in_one_text(spark, tagger):
    line = "password=abcd1234efgh\npwd: Xk29fLmQ77\n"
    got = corpus(spark, [(1, line * 30_000)]).select(F.size(secrets_in(F.col("text"), tagger))).head()[0]
    assert 30_000 <= got <= 60_000
