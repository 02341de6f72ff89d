"""Source targets against step-by-step resharing, the training order, and the mixture of every shard."""

from __future__ import annotations

from collections import Counter

import pytest

from sensorflow.llm import curriculum, sharding
from tests.llm.texts import prose


def reshared(sizes: list[int]) -> list[float]:
    """Deal out the total by weight; what exceeds a cap goes to the others until none is above."""
    weights, caps, total = [(3, 1, 2)[k % 3] for k in range(len(sizes))], [2 * s for s in sizes], 1.5 * sum(sizes)
    capped = set()
    while True:
        free = [k for k in range(len(sizes)) if k not in capped]
        left = total - sum(caps[k] for k in capped)
        target = {k: left * weights[k] / sum(weights[j] for j in free) for k in free}
        over = {k for k in free if target[k] > caps[k] + 1e-9}
        if not over:
            return [caps[k] if k in capped else target[k] for k in range(len(sizes))]
        capped |= over


@pytest.mark.parametrize("sizes", [[100], [100, 100], [5, 1000, 20, 7], [900, 40, 3, 0, 60, 1], [1, 1, 1, 10**6]])
def test_targets(spark, sizes):
    rows = spark.createDataFrame([(f"s{k}", size) for k, size in enumerate(sizes)], "source_key string, source_size long")
    found = {row["source_key"]: row["target"] for row in curriculum.targets(rows).collect()}
    assert [found[f"s{k}"] for k in range(len(sizes))] == pytest.approx(reshared(sizes))


def sample(spark):
    rows = [(k, prose(k, k % 40), "abc"[k % 3] if k % 7 else None, 1) for k in range(300)] + [(5, None, "a", 1), (5, None, "a", 1), (6, "", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_mix_meets_targets_and_reruns_agree(spark):
    planned = curriculum.plan(sample(spark)).collect()
    taken, target = Counter(), {}
    for row in planned:
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[row["row"]["source"]] += row["taken"]
        target[row["row"]["source"]] = row["target"]
    assert all(abs(taken[source] - target[source]) <= 1 for source in target)
    again = curriculum.plan(sample(spark).repartition(3)).collect()
    key = lambda row: (row["row"]["doc_id"], str(row["row"]["text"]), row["taken"])
    assert sorted(map(key, again)) == sorted(map(key, planned))


def test_mix_is_in_order_and_follows_the_schedules(spark):
    rows = spark.createDataFrame([(k, prose(k, 20), "ab"[k % 2]) for k in range(400)], "doc_id long, text string, source string")
    mixed = curriculum.mixed(rows)
    assert mixed.columns == rows.columns
    sources = [row["source"] for row in mixed.collect()]
    half = len(sources) // 2
    assert sources[:half].count("a") > sources[half:].count("a")  # the first source's weight falls
    assert curriculum.mixed(rows.limit(0)).count() == 0


def test_every_shard_has_the_mixture(spark):
    placed = sharding.interleaved(sample(spark)).collect()
    shards = {k: [row for row in placed if row["shard"] == k] for k in range(sharding.SHARDS)}
    sizes = [len(rows) for rows in shards.values()]
    assert sum(sizes) == 303 and max(sizes) - min(sizes) <= 1
    for rows in shards.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    for source, total in Counter(row["row"]["source"] for row in placed).items():
        counts = [sum(row["row"]["source"] == source for row in rows) for rows in shards.values()]
        assert all(abs(count - total / sharding.SHARDS) < 2 for count in counts)
    assert sharding.interleaved(sample(spark).limit(0)).count() == 0
    assert sharding.interleaved(sample(spark).limit(3)).count() == 3
