"""Cleaning operators on small rows built here, including odd ones."""

from pyspark.sql import functions as F

from affinity.operators import cleaning as C

SCHEMA = "hash_watcher_id string, category_name string, platform string, operating_system string"

# Made-up log rows covering every validation rule.
DIRTY = [
    ("u1", "Movies", "web", "linux"),
    (" u1 ", " MOVIES ", None, None),
    ("U1", "movies", "web", None),
    ("u2", "tv show", "", "ios"),
    (None, "kids", "web", "ios"),
    ("  ", "kids", "web", "ios"),
    ("u2", None, "web", "ios"),
    ("u2", "N/A", "web", "ios"),
    ("u3", "TRUE", "web", "ios"),
    ("u2", "-", "web", "ios"),
    ("u2", "  ", "web", "ios"),
    ("u2", "4k video", "web", "ios"),
    ("u2", "émission", "web", "ios"),
    ("u2", "tv", "web", "ios"),
    ("u4", "\tCooking", "web", "ios"),
    ("u4", "música latina", "web", "ios"),
]


def dirty(spark):
    return spark.createDataFrame(DIRTY, SCHEMA)


def test_audit_counts_overlap(spark):
    row = C.invalid_row_audit(dirty(spark)).first().asDict()
    assert row == {"null_watcher": 1, "null_category": 1, "blank_watcher": 1,
                   "placeholder_category": 4, "not_letter_category": 5}


def test_valid_rows_and_pairs(spark):
    valid = C.valid_rows(dirty(spark))
    assert valid.count() == 5
    pairs = {tuple(r) for r in C.distinct_pairs(valid).collect()}
    assert pairs == {("U1", "movies"), ("u1", "movies"), ("u2", "tv show"), ("u4", "música latina")}


def test_quarantine_plus_valid_is_input(spark):
    df = dirty(spark)
    q = C.quarantine_rows(df)
    assert q.count() + C.valid_rows(df).count() == df.count()
    reasons = {r["category_name"]: r["reason"] for r in q.collect() if r["hash_watcher_id"] == "u2"}
    assert reasons["N/A"] == "placeholder_category"
    assert reasons["4k video"] == "bad_start"
    assert reasons["tv"] == "short_category"
    assert reasons[None] == "null_category"
    tab = {r["category_name"]: r["reason"] for r in q.collect() if r["hash_watcher_id"] == "u4"}
    assert tab == {"\tCooking": "bad_start"}


def test_fill_keeps_blanks(spark):
    filled = C.fill_attributes(C.valid_rows(dirty(spark)))
    got = {(r["hash_watcher_id"], r["platform"], r["operating_system"]) for r in filled.collect()}
    assert ("u1", "Unknown", "Unknown") in got
    assert ("u2", "", "ios") in got


def test_normalize_is_idempotent(spark):
    once = C.normalize_keys(dirty(spark))
    twice = C.normalize_keys(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_rare_boundary(spark):
    rows = [(f"a{k}", "forty nine") for k in range(49)] + [(f"b{k}", "fifty") for k in range(50)]
    pairs = spark.createDataFrame(rows, "hash_watcher_id string, category_name string")
    kept = C.drop_rare_items(pairs, C.category_user_counts(pairs), 50)
    assert {r[0] for r in kept.select("category_name").distinct().collect()} == {"fifty"}


def test_exact_cutoff_and_outliers(spark):
    counts = spark.createDataFrame([(f"u{k}", k) for k in range(1, 101)], "hash_watcher_id string, n_item bigint")
    cutoff = C.scalar(C.activity_cutoff(counts, 0.99))
    assert cutoff == 99
    assert [r[0] for r in C.outlier_users(counts, cutoff).collect()] == ["u100"]
    approx = C.scalar(C.activity_cutoff_approx(counts, 0.99, 0.01))
    assert abs(approx - 99) <= 1


def test_cutoff_of_nothing_is_null(spark):
    counts = spark.createDataFrame([], "hash_watcher_id string, n_item bigint")
    assert C.scalar(C.activity_cutoff(counts)) is None
    assert C.outlier_users(counts, None).count() == 0


def test_histogram_ends_at_one(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 1), ("c", 3)], "hash_watcher_id string, n_item bigint")
    h = {r["n_item"]: r["cumulative_share"] for r in C.count_histogram(counts).collect()}
    assert h == {1: 2 / 3, 3: 1.0}


def test_exact_distinct_users(spark):
    df = spark.createDataFrame([("a",), (" a",), ("A",), ("  ",), (None,), ("a",)], "hash_watcher_id string")
    row = C.exact_distinct_users(df).first()
    assert (row.n_raw, row.n_trimmed, row.n_folded) == (4, 2, 1)


def test_normalization_map_reasons(spark):
    m = {r["raw_category"]: r for r in C.normalization_map(dirty(spark)).collect()}
    assert m[" MOVIES "]["normalized"] == "movies" and m[" MOVIES "]["reason"] is None
    assert m[None]["reason"] == "null_category"
    assert m["kids"]["n_watchers"] == 0 and m["kids"]["n_rows"] == 2
