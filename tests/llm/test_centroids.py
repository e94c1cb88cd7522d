import random

import numpy as np
from pyspark.sql import functions as F

from affinity.llm.centroids import PivotSimplex, clustered, nearest_centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, apex int, v int"


def brute_force(rows, clusters, rounds, dimension):
    """Plain k-means on whole numbers; centroids start in the order of ids."""
    usable = [(i, [int(np.floor(64 * float(np.float32(x)))) for x in v]) for i, v in rows
              if v is not None and len(v) == dimension and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(usable)[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = [near(v)[1] for _, v in usable]
        for k in range(len(centroids)):
            members = [v for (_, v), c in zip(usable, own) if c == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *near(v)) for i, v in usable]
    inertia = {k: sum(d for _, d, c in found if c == k) for k in range(len(centroids))}
    return sorted((i, k, d, inertia[k], sum(inertia.values()), centroids[k]) for i, d, k in found)


def test_equals_brute_force(spark):
    draw = random.Random(1)
    places = [[draw.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.1) for x in draw.choice(places)]) for i in range(300)]
    # A third of the vectors are equal; some can't be used.
    rows += [(1000 + i, [0.25, -0.5, 0.0, 1.0, 0.125, -1.0]) for i in range(150)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [None] * 6), (2004, [float("nan")] + [0.0] * 5), (2005, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(4)
    got = sorted(map(tuple, clustered(table, F.col("vec_id"), clusters=7, rounds=3, dimension=6, pivots=4).collect()))
    assert got == brute_force(rows, 7, 3, 6)


def test_few_and_equal_vectors(spark):
    table = lambda rows: spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    assert clustered(table([(1, None)]), F.col("vec_id")).count() == 0
    rows = [(i, [0.5, 0.5]) for i in range(5)]
    got = sorted(map(tuple, clustered(table(rows), F.col("vec_id"), clusters=3, dimension=2).collect()))
    assert got == brute_force(rows, 3, 3, 2) and {r[1] for r in got} == {0}


def test_bounds_rule_out_most_pairs_and_never_the_nearest():
    draw = np.random.default_rng(2)
    centres = draw.integers(-60, 60, (12, 64))
    vectors = centres[draw.integers(0, 12, 2000)] + draw.integers(-3, 4, (2000, 64))
    simplex = PivotSimplex(centres, 8)
    cluster, distance, compared = nearest_centroids(vectors, simplex.apexes(vectors), centres, simplex.apexes(centres))
    every = ((vectors[:, None] - centres) ** 2).sum(2)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert compared < 0.2 * every.size
