import random
import re

from pyspark.sql import functions as F
from rows import ODD, corpus, prose

from affinity.llm.decontamination import contamination


def slow_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def slow(text, items, size=13):
    words, hit, found = slow_words(text), set(), set()
    for item_id, item in items:
        own = slow_words(item)
        for i in range(max(1, len(own) - size + 1)) if own else ():
            window = own[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None), bool(hit) and 20 * len(hit) >= len(words)


def test_equals_brute_force(spark):
    items = [(i, prose(n, 100 + i)) for i, n in enumerate([40, 13, 14, 12, 5, 2, 1, 60])]
    items += [(0, items[0][1]), (11, items[0][1]), (12, None), (13, "?!"), (None, prose(20, 300)), (14, "Éa ñ ß")]
    draw, rows = random.Random(2), list(ODD)
    for i in range(60):
        words = prose(draw.choice([20, 200, 900]), i).split()
        for _ in range(draw.choice([0, 1, 2])):
            part = slow_words(draw.choice(items)[1])
            a = draw.randrange(max(1, len(part) - 10))
            words[draw.randrange(len(words)):1] = part[a:a + draw.choice([5, 13, 30])]
        rows.append((100 + i, draw.choice([" ", ", ", "\n"]).join(w.upper() if draw.random() < 0.2 else w for w in words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("win", F.lit(1))
    docs = corpus(spark, rows).withColumn("words", F.lit(1)).withColumn("text_hash", F.lit("x"))
    expected = {r: slow(r[1], items) for r in rows}
    for settings in ({}, {"block_mb": 0.001}):
        got = contamination(docs, benchmark, **settings).collect()
        assert len(got) == len(expected)
        found = sorted((r["doc_id"] or -1, r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in got)
        assert found == sorted((k[0] or -1, *v) for k, v in expected.items())
    assert sum(v[3] for v in expected.values()) > 10


def test_empty_tables(spark):
    docs, none = corpus(spark, ODD), spark.createDataFrame([], "item_id long, text string")
    assert {(r["n_hit"], r["contaminated"]) for r in contamination(docs, none).collect()} == {(0, False)}
    assert contamination(corpus(spark, []), none).count() == 0
    assert contamination(corpus(spark, []), spark.createDataFrame([(1, "a b c")], "item_id long, text string")).count() == 0
