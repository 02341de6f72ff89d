"""Clusters against Lloyd's method in plain Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from sensorflow.llm import centroids


def lloyd(vectors: dict[int, list[float]], clusters: int, rounds: int, scale: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    whole = {key: [math.floor(scale * x) for x in vector] for key, vector in vectors.items()}
    means = [whole[key] for key in sorted(whole)[:clusters]]

    def nearest(vector):
        return min((sum((x - c) ** 2 for x, c in zip(vector, mean)), at) for at, mean in enumerate(means))

    for _ in range(rounds):
        groups = [[] for _ in means]
        for vector in whole.values():
            groups[nearest(vector)[1]].append(vector)
        means = [[sum(column) // len(group) for column in zip(*group)] if group else mean for group, mean in zip(groups, means)]
    return {key: nearest(vector)[::-1] for key, vector in whole.items()}, means


def test_clusters_equal_plain_lloyd(spark):
    pick = random.Random(5)
    middles = [[pick.uniform(-1, 1) for _ in range(40)] for _ in range(4)]
    vectors = {key: [x + pick.gauss(0, 0.5) for x in pick.choice(middles)] for key in range(400)}
    vectors |= {400 + key: vectors[7] for key in range(300)}  # one vector makes up a large share
    unusable = [(900, None), (901, [1.0] * 39), (902, [1.0] * 39 + [None]), (903, [1.0] * 39 + [math.nan]), (904, [1.0] * 39 + [math.inf]), (905, [])]
    rows = spark.createDataFrame([*vectors.items(), *unusable], "vec_id long, embedding array<double>").repartition(5)
    rows = rows.select("*", F.lit("x").alias("row"), F.lit(1).alias("cluster"), F.lit(1).alias("vector"))
    found, means = centroids.clusters(rows, F.col("vec_id"), clusters=6, rounds=5, dimensions=40, scale=100)
    expected, expected_means = lloyd(vectors, 6, 5, 100)
    assert {r["row"]["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert means.tolist() == expected_means


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, 1e30]), (None, [0.5, 0.25])], "vec_id long, embedding array<double>")
    found, means = centroids.clusters(rows, -F.coalesce("vec_id", F.lit(0)), dimensions=2)
    assert sorted((r["cluster"], r["distance"]) for r in found.collect()) == [(0, 0), (1, 0)]
    assert means.tolist() == [[512, centroids.limit(2)], [512, 256]]
    found, means = centroids.clusters(rows.limit(0), F.col("vec_id"), dimensions=2)
    assert found.count() == 0 and means.shape == (0, 2)


def test_equally_near_centroids_and_empty_clusters(spark):
    same = spark.createDataFrame([(key, [1.0, 2.0]) for key in range(5)], "vec_id long, embedding array<double>")
    found, means = centroids.clusters(same, F.col("vec_id"), clusters=3, dimensions=2, scale=1)
    assert {(r["cluster"], r["distance"]) for r in found.collect()} == {(0, 0)}
    assert np.array_equal(means, [[1, 2]] * 3)
