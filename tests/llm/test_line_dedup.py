from pyspark.sql import functions as F
from rows import ODD, corpus, prose

from affinity.llm.line_dedup import chunk_ends, line_chunks, shortest_runs, without_repeated_passages


def test_chunks_join_to_the_text(spark):
    rows = ODD + [(10 + i, "\n".join(prose(9, 50 * i + j) for j in range(40))) for i in range(5)]
    chunks = line_chunks(corpus(spark, rows)).distinct().groupBy("doc_id").agg(F.array_join(F.transform(F.array_sort(
        F.collect_list(F.struct("at", "chunk"))), lambda c: c["chunk"]), "\n").alias("text"))
    assert dict(chunks.collect()) == {i: t for i, t in rows if t is not None}


def test_boundaries_shift_with_the_text():
    lines = [prose(8, i).encode() for i in range(200)]
    ends = set(chunk_ends(lines).tolist())
    for new in range(1, 9):
        later = set(chunk_ends([prose(5, 900 + i).encode() for i in range(new)] + lines).tolist())
        assert len({e + new for e in ends} & later) >= len(ends) - 6


def test_repeated_passages_go_but_the_first(spark):
    passage = "\n".join(prose(10, i) for i in range(30))
    line = prose(60, 77)
    own = [[prose(12, 1000 * i + j) for j in range(8)] for i in range(6)]
    texts = {25: [*own[0], passage, *own[1]], 23: [*own[2], passage], 29: [passage], 32: [line, *own[3]], 31: [*own[4], line],
             33: own[5], 34: ["short", "Short"]}
    rows = [(i, "\n".join(t)) for i, t in texts.items()]
    got = {r["doc_id"]: r for r in without_repeated_passages(corpus(spark, rows + ODD)).collect()}
    assert got[23]["text"] == dict(rows)[23] and got[23]["n_removed"] == 0
    assert got[33]["n_removed"] == 0 and got[34]["n_removed"] == 0
    assert got[25]["n_removed"] == 30 and got[29]["n_removed"] == 30
    assert all(x in got[25]["text"].split("\n") for x in own[0] + own[1])
    assert got[32]["text"] == "\n".join(own[3]) and got[31]["text"] == dict(rows)[31]
    assert got[1]["text"] is None and got[2]["text"] == "" and got[7]["text"] == "same row" and got[8]["text"] == "\n\n\n"
    assert len(got) == len({i for i, _ in rows + ODD})


def test_repeats_within_a_document_and_empty_table(spark):
    block = "\n".join(prose(60, i) for i in range(3))
    got = without_repeated_passages(corpus(spark, [(1, block + "\n" + block), (2, block)])).collect()
    assert sorted((r["doc_id"], r["text"], r["n_lines"], r["n_removed"]) for r in got) == [(1, block, 6, 3), (2, "", 3, 3)]
    assert without_repeated_passages(corpus(spark, [])).count() == 0


def test_passages_of_few_short_lines_go_whole(spark):
    rows, left = [], {}
    for n in range(2, 9):
        for i in range(5):
            seed = 10_000 * n + 1_000 * i
            # The last line is short, so that no run from an earlier line on need end there.
            passage = [*[prose(min(49, 52 // (n - 1) + 1), seed + j) for j in range(n - 1)], prose(4, seed + 99)]
            around = [[prose(12, seed + 100 * k + j) for j in range(3)] for k in range(1, 5)]
            rows += [(seed, "\n".join(around[0] + passage + around[1])), (seed + 1, "\n".join(around[2] + passage + around[3]))]
            left |= {seed: rows[-2][1], seed + 1: "\n".join(around[2] + around[3])}
    assert {r["doc_id"]: r["text"] for r in without_repeated_passages(corpus(spark, rows)).collect()} == left


def test_runs_are_the_shortest():
    lines = [b"a " * n for n in (10, 45, 10, 10, 0, 0, 60, 0)]
    assert shortest_runs(lines) == [(0, 2), (1, 3), (1, 4), (2, 7), (3, 7), (4, 7)]
    assert shortest_runs([b""]) == shortest_runs([b"a " * 49]) == []


def test_a_passage_that_overlaps_itself_stays_once(spark):
    line = prose(10, 1)
    got = without_repeated_passages(corpus(spark, [(1, "\n".join([line] * 40))]), mean_lines=1 << 31).collect()
    assert [r["text"].split("\n") for r in got] == [[line] * 5]


def test_equal_lists_of_very_many_lines(spark):
    # Two equal made-up word lists, one word a line.
    text = "\n".join(f"w{i:06d}" for i in range(100_000))
    got = without_repeated_passages(corpus(spark, [(1, text), (2, text)])).select("doc_id", "n_lines", "n_removed").orderBy("doc_id").collect()
    assert [r["n_lines"] for r in got] == [100_000] * 2 and got[1]["n_removed"] == 100_000
