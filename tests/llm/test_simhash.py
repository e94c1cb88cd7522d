import random

import numpy as np
import xxhash
from rows import ODD, corpus, prose

from affinity.llm.components import connected_components
from affinity.llm.simhash import fingerprint, linked, near_duplicate_groups, without_near_duplicates


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {i: " " for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits):
    group = {i: i for i in range(len(prints))}
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = {k: new if v == old else v for k, v in group.items()}
    return group


def test_fingerprint_equals_definition():
    for text in [t for _, t in ODD] + [prose(n, n) for n in (1, 3, 4, 5, 700)] + ["A B\x0bC\x1cd e f"]:
        assert fingerprint(text) == slow_fingerprint(text)


def test_groups_equal_brute_force(spark):
    draw, rows = random.Random(1), []
    for i in range(250):
        words = prose(60, i).split()
        for copy in range(draw.choice([1, 1, 2, 5])):
            rows.append((len(rows) * 3 + 1, " ".join(words)))
            words[draw.randrange(60)] = f"edit{copy}"
    draw.shuffle(rows)
    rows += ODD
    prints = [slow_fingerprint(t) for _, t in rows]
    for settings in ({}, {"leaf_rows": 5, "max_leaf_rows": 8}, {"max_bits": 9, "bands": 2, "leaf_rows": 10}):
        group = slow_groups(prints, settings.get("max_bits", 4))
        names = {g: min((rows[i][0] for i in group if group[i] == g and rows[i][0] is not None), default=None)
                 for g in group.values()}
        expected = sorted(((rows[i][0] or -1, names[group[i]] or -1) for i in group))
        got = near_duplicate_groups(corpus(spark, rows), **settings).collect()
        assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in got) == expected
    assert len(set(names.values())) < len(rows)


def test_linked_follows_chains():
    chain = np.array([0, 1 << 40, 0b11, 0b1111, 0b111111], np.uint64)
    assert linked(chain, 2).tolist() == [0, 0, 0, 0, 0]
    assert linked(chain, 1).tolist() == [0, 0, 2, 3, 4]


def test_components_of_long_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(5, 5), (None, 3)]
    random.Random(0).shuffle(links)
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys([7, *range(200, 400)], 7)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_of_each_group_stays(spark):
    text = prose(200, 3)
    rows = [(9, text), (4, text), (4, text), (6, text + " more"), (None, text), (None, "alone"), (1, None), (2, "")]
    kept = without_near_duplicates(corpus(spark, rows)).collect()
    assert sorted((r["doc_id"] or -1, r["text"]) for r in kept if r["doc_id"] != 1) == sorted([(4, text), (-1, "alone")])
    assert without_near_duplicates(corpus(spark, [])).columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert without_near_duplicates(corpus(spark, [])).count() == 0
