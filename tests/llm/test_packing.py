import os

import numpy as np
import pytest
from rows import ODD, corpus, prose
from tokenizers import Tokenizer

from affinity.llm.packing import PieceEncoder, filling_combinations, non_negative_least_squares, packed_sequences

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")


def test_parts_give_the_ids_of_whole_texts():
    tokenizer, encoder = Tokenizer.from_file(VOCABULARY), PieceEncoder(VOCABULARY, remembered=20)
    texts = [t for _, t in ODD if t] + ["a  b \n c\t d  e  f", " lead and trail ", "don't  we'll 12 3 ...  !", "x <|endoftext|> y<|endoftext|>z",
                                        "a \x1c b\x85 c", " " * 5000, "日本 語 é ́x"]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("window", [8, 64])
def test_every_token_has_one_place(spark, window):
    # Half the documents are copies of one text, and many have the same length.
    rows = ODD + [(100 + i, prose(i % 40, i)) for i in range(400)] + [(1000 + i, "one two three four five") for i in range(400)]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    got = packed_sequences(corpus(spark, rows), VOCABULARY, window=window).toPandas()
    got["ids"] = [np.frombuffer(ids, "<u2").tolist() for ids in got["ids"]]
    assert (got["ids"].str.len() == got["length"]).all()

    documents = {}
    for doc_id, text in rows:
        documents.setdefault(doc_id, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    for doc_id, own in got.groupby(got["doc_id"].map(lambda d: None if d is None else d), dropna=False):
        wanted = documents.pop(None if doc_id is None or doc_id != doc_id else doc_id)
        copies = len(wanted)
        assert own["doc_tokens"].eq(len(wanted[0])).all()
        own = own.sort_values("start")
        if copies == 1:
            assert own["ids"].sum() == wanted[0]
        else:
            assert own["length"].sum() == sum(map(len, wanted))
    assert not documents

    ends = {}
    for sequence, offset, length in got.sort_values(["sequence_id", "offset"])[["sequence_id", "offset", "length"]].itertuples(index=False):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert sorted(ends) == list(range(len(ends)))
    short = [n for n in ends.values() if n != window]
    assert len(set(short)) == len(short) and all(n < window and n & (n - 1) == 0 for n in short)


def test_least_squares_meets_its_conditions():
    draw = np.random.default_rng(3)
    window = 40
    target = np.concatenate([[0], draw.integers(0, 200, window)]).astype(float)
    target[17] = 5000
    columns = filling_combinations(np.flatnonzero(target), window)
    assert (columns.sum(1) == window).all() and len(np.unique(columns, axis=0)) == len(columns)
    assert len(columns) == sum(1 for a in range(1, window) for b in range(1, a + 1) for c in range(b + 1) if a + b + c == window)
    x = non_negative_least_squares(columns, target, tolerance=1e-6)
    matrix = np.stack([np.bincount(c, minlength=window + 1) for c in columns], 1)[1:]
    gradient = matrix.T @ (target[1:] - matrix @ x)
    assert (x >= 0).all() and gradient.max() < 1e-5 and np.abs(gradient[x > 0]).max() < 1e-5


def test_empty_table(spark):
    assert packed_sequences(corpus(spark, [(1, "x")]).limit(0), VOCABULARY).count() == 0


def test_other_columns_may_have_any_name(spark):
    docs = corpus(spark, [(1, "a b"), (2, None)]).selectExpr("doc_id", "text", "1 as part", "2 as length", "3 as number")
    assert packed_sequences(docs, VOCABULARY).count() == 2
