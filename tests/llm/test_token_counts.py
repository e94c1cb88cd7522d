import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import ODD, corpus, prose

from affinity.llm.token_counts import load_vocabulary, section_token_counts, token_ids, token_spans, tokens_by_section

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")


def test_spans_follow_the_text():
    encoding, lengths = load_vocabulary(VOCABULARY)
    for _, text in ODD + [(0, "naïve 日本語\n\n  x")]:
        starts, ends = token_spans(text or "", encoding, lengths)
        assert (starts < ends).all() and (np.diff(starts) >= 0).all()
        assert len(starts) == 0 or (starts[0] == 0 and ends[-1] == len(text))
        for a, b, token in zip(starts, ends, encoding.encode_ordinary(text or ""), strict=True):
            assert encoding.decode_single_token_bytes(token) in text[a:b].encode()


def test_crossing_tokens_follow_the_rule():
    starts, ends, borders = np.array([0, 2, 6]), np.array([2, 6, 7]), np.array([0, 3, 5])
    assert tokens_by_section(starts, ends, borders, "first").tolist() == [2, 0, 1]
    assert tokens_by_section(starts, ends, borders, "last").tolist() == [1, 0, 2]


def test_sections_add_up(spark):
    rows = ODD + [(20, "a\nb b\n"), (21, "\n\nx  \n  y")] + [(30 + i, prose(50, i).replace("ka", "\n")) for i in range(9)]
    encoding, _ = load_vocabulary(VOCABULARY)
    for rule in ("first", "last"):
        got = section_token_counts(corpus(spark, rows), VOCABULARY, rule=rule).cache()
        sums = {r[0]: r[1] for r in got.groupBy("doc_id").agg(F.sum("n_tokens")).collect()}
        assert all(sums[i] == len(encoding.encode_ordinary(t or "")) * (2 if i == 7 else 1) for i, t in rows)
    assert [tuple(r)[1:] for r in got.where("doc_id = 20").orderBy("section").collect()] == [
        (0, 0, 2, 2), (1, 2, 6, 3), (2, 6, 6, 0)]
    assert section_token_counts(corpus(spark, []), VOCABULARY).count() == 0


def test_very_long_white_space(spark):
    encoding, _ = load_vocabulary(VOCABULARY)
    for space in (" " * 10_001, "\n" * 10_003, " \t" * 6000 + "\n"):
        for text in (space, "a" + space, space + "b", f"one{space}two {space}. {space}"):
            assert token_ids(text, encoding) == encoding.encode_ordinary(text)
    text = "a" + " " * 5_000_000 + "b"
    got = section_token_counts(corpus(spark, [(1, text)]), VOCABULARY).first()
    assert got["end"] == len(text) and got["n_tokens"] == 5_000_001
