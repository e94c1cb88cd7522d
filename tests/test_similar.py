from affinity.operators import similar


def test_users_that_meet_by_one_item_are_not_counted_item_by_item(spark, monkeypatch):
    """All 40 users share one item that is rarer than their others; only two of them have more in common."""
    sizes, stored = {}, similar.stored

    def counting(df, name):
        table = stored(df, name)
        sizes[name] = table.count()
        return table

    monkeypatch.setattr(similar, "stored", counting)
    rows = [(f"u{u}", i) for u in range(40) for i in [0, *range(10 * u + 1, 10 * u + 7)]]
    rows += [("u0 again", i) for i in [0, 1, 2, 3]]
    # Users of a single item make those items frequent and are not compared themselves.
    rows += [(f"single {i} {k}", i) for u in range(40) for i in range(10 * u + 1, 10 * u + 7) for k in range(45)]
    got = similar.similar_sets(spark.createDataFrame(rows, "user string, item long"), "user", "item").collect()
    assert [tuple(r) for r in got] == [("u0", "u0 again", 4, 4 / 7)]
    assert sizes["alike-users"] < 40
