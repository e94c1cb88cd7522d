import os
import zlib

import numpy as np
import pytest
from rows import ODD, corpus, prose
from tokenizers import Tokenizer

from affinity.llm.token_files import map_token_file, read_manifest, read_token_files, write_token_files

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")


@pytest.mark.parametrize("slice_chars", [4_000_000, 50])
def test_round_trip(spark, tmp_path, slice_chars):
    rows = ODD + [(i * 7 % 500 + 10, prose(i % 90, i)) for i in range(300)]
    rows += [(600, "It's\x1cA\u2003b\u0085C  e\u0301 \u0301x <|endoftext|>tail"), (601, "ΣΑΣ İi ǅ"), (-5, "below zero")]
    write_token_files(corpus(spark, rows), str(tmp_path / "t"), VOCABULARY, slice_chars=slice_chars)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = [tuple(r) for r in read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()]
    assert got == expected


def test_files_can_be_mapped(spark, tmp_path):
    folder = str(tmp_path / "t")
    manifest = write_token_files(corpus(spark, [(2, "b"), (1, "a a")]), folder, VOCABULARY, end_id=None).collect()
    ids, doc_ids, offsets = map_token_file(folder, manifest[0]["name"], manifest[0]["width"], manifest[0]["n_docs"])
    assert isinstance(ids, np.memmap) and ids.dtype == np.uint16
    assert doc_ids.tolist() == [1, 2] and offsets.tolist() == [0, 2, 3]


def test_empty_table(spark, tmp_path):
    write_token_files(corpus(spark, []), str(tmp_path / "t"), VOCABULARY)
    assert read_manifest(spark, str(tmp_path / "t")).count() == 0
    assert read_token_files(spark, str(tmp_path / "t")).count() == 0
