from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from affinity.llm.url_filter import host_links, judged_pages, spread

RULES = [("org", "/", "allow"), ("x.org", "/bad", "block"), ("x.org", "/bad/good", "allow"), ("net", "/de/", "block")]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))


def judge(spark, rows):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return {r["page_id"]: tuple(r)[1:] for r in judged_pages(pages(spark, rows), rules).collect()}


def test_longest_rule_wins(spark):
    got = judge(spark, [
        (1, "http://A.x.ORG/bad/goods?q#f", None), (2, "https://x.org/badly", ""), (3, "https://x.org", "<p>"),
        (4, "ftp://xx.org/bad", None), (5, None, None), (6, "no scheme/bad", None), (7, "http://corg/", None),
        (8, "x://n.net/de/?a=http://x.org/", None), (9, "http://É.org/A\nb?c", None), (9, "http://É.org/A\nb?c", None)])
    assert got == {
        1: ("a.x.org", "/bad/goods", "x.org/bad/good", "allow"), 2: ("x.org", "/badly", "x.org/bad", "block"),
        3: ("x.org", "", None, "allow"), 4: ("xx.org", "/bad", "org/", "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("corg", "/", None, "allow"), 8: ("n.net", "/de/", "net/de/", "block"),
        9: ("É.org", "/A\nb", "org/", "allow")}


def test_links_decide_without_a_rule(spark):
    bad, good = '<a href="http://worst.net/de/1">', "<a HREF='//fine.org/'> <a href=/local>"
    got = judge(spark, [(1, "http://worst.net/de/1", ""), (2, "http://friend.com/", bad), (3, "http://fine.org/", good),
                        (4, "http://fine.org/2", '<a href="https://known.com/x">'), (5, "http://known.com/", bad + good),
                        (6, "http://alone.com/", "")])
    assert [got[i][3] for i in (2, 4, 5, 6)] == ["block", "allow", "allow", "allow"]


def test_distrust_reaches_far_hosts(spark):
    rows = [(0, "http://h0.net/de/1", "")] + [(i, f"http://h{i}.com/", f'<a href="http://h{i - 1}.{"com" if i > 1 else "net"}/">')
                                              for i in range(1, 13)]
    assert {r[3] for r in judge(spark, rows).values()} == {"block"}


def test_scores_equal_plain_loops(spark):
    rows = [(i, f"http://h{i % 7}.com/", " ".join(f'<a href="http://h{(i * k) % 7}.com/">' for k in (2, 3, 5))) for i in range(40)]
    links = host_links(pages(spark, rows))
    share = {(r["source"], r["target"]): r["share"] for r in links.collect()}
    seeds = {f"h{i}.com": (i / 7, (7 - i) / 14) for i in range(7)}
    into = defaultdict(float)
    for (_, b), s in share.items():
        into[b] += s
    trust, distrust = ({h: s[k] for h, s in seeds.items()} for k in (0, 1))
    for _ in range(3):
        new_trust, new_distrust = ({h: 0.15 * s[k] for h, s in seeds.items()} for k in (0, 1))
        for (a, b), s in share.items():
            new_trust[b] += 0.85 * trust[a] * s
            new_distrust[a] += 0.85 * distrust[b] * s / into[b]
        trust, distrust = new_trust, new_distrust
    table = spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double")
    for r in spread(table, links, rounds=3).collect():
        assert r["trust"] == pytest.approx(trust[r["host"]]) and r["distrust"] == pytest.approx(distrust[r["host"]])


def test_empty_table(spark):
    assert judge(spark, []) == {}
