import pytest
from pyspark.sql import functions as F
from rows import ODD, corpus, prose

from affinity.llm.exact_dedup import exact_duplicates
from affinity.llm.queries import equal_texts

LONG = prose(400, 1)
ROWS = ODD + [(20, LONG), (31, LONG), (25, LONG + "x"), (26, LONG[:-1]), (27, "x" + LONG), (40, "abcdabcd"), (41, "abcd"),
              (42, "abcdabcdabcd"), (43, "abcdabcd"), (44, "ABCDabcd"), (45, "abcdabcd ")]


@pytest.mark.parametrize("settings", [{}, {"block_bytes": 4}, {"block_bytes": 7, "digest": lambda b: F.length(b).cast("long")}])
def test_equals_grouping_by_text(spark, settings):
    rows = set(ROWS) if settings.get("block_bytes") == 7 else ROWS
    rows = [r for r in rows if not settings or len(r[1] or "") < 5_000]
    docs = corpus(spark, rows).withColumn("name", F.lit("a clashing column")).withColumn("keep_id", F.lit(0))
    texts = {}
    for doc_id, text in set(rows):
        # Rows without an id that repeat a text are one document.
        texts.setdefault(text or "", set()).add(doc_id)
    expected = sorted((i or -1, max((x for x in ids if x is not None), default=-1), len(ids))
                      for ids in texts.values() for i in ids)
    got = exact_duplicates(docs, **settings).collect()
    assert sorted((r["doc_id"] or -1, r["keep_id"] or -1, r["group_size"]) for r in got) == expected
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)


def test_empty_table(spark):
    assert exact_duplicates(corpus(spark, [])).count() == 0


def test_documents_without_id_are_listed(spark, tmp_path):
    corpus(spark, [(1, "a"), (None, "a"), (None, "b")]).write.parquet(str(tmp_path / "documents.parquet"))
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in equal_texts(spark, str(tmp_path)).collect()}
    assert got == {(1, 1, 2, True), (None, 1, 2, False), (None, None, 1, True)}
