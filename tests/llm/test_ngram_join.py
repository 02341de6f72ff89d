"""The similarity join against all pairs compared in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sensorflow.llm import ngram_join
from tests.llm.test_near_duplicates import shingles
from tests.llm.texts import ODD_TEXTS, edited, prose


def grouped(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets, group = {i: shingles(text, size) for i, text in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def sample() -> dict[int, str | None]:
    """Odd texts, families of copies with and without their original, chains and templates."""
    pick = random.Random(8)
    texts = [*ODD_TEXTS, None, "ONE", "Two one", "two ONE"]
    for family in range(12):
        base = prose(family, pick.choice([4, 12, 25, 60, 150, 400]))
        copies = [edited(base, seed, pick.randrange(1 + len(base) // 120)) for seed in range(12)]
        texts += copies if family % 2 else [base, base.upper(), *copies]
    chain = prose(50, 200)
    for seed in range(12):  # each is like the one before, the last is unlike the first
        texts.append(chain)
        chain = edited(chain, 100 + seed, 2)
    template = prose(60, 100)
    texts += [f"{template} {prose(70 + page, 40)}" for page in range(20)]
    return dict(enumerate(texts, 10))


@pytest.mark.parametrize("size, percent", [(3, 90), (4, 75)])
def test_groups_equal_all_pairs(spark, size, percent):
    texts = sample()
    rows = spark.createDataFrame([(*row, 1, "x") for row in texts.items()], "doc_id long, text string, component int, part string").repartition(5)
    found = ngram_join.linked_groups(rows, words_per_ngram=size, percent=percent).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == grouped(texts, size, percent)
    assert {row["doc_id"]: row["n_shingles"] for row in found} == {i: len(shingles(text, size)) for i, text in texts.items()}


def test_similar_sets_agree_in_a_part():
    pick = np.random.default_rng(4)
    for trial in range(3000):
        size = int(pick.integers(1, 300))
        one = pick.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        # As many n-grams replaced or added as the threshold allows.
        for changes in range(size // 9 + 1, -1, -1):
            gone = int(pick.integers(0, changes + 1))
            other = np.append(one[gone:], pick.integers(0, 1 << 63, changes - gone, dtype=np.uint64) * np.uint64(2))
            if 100 * (size - gone) >= 90 * (size + changes - gone):
                break
        sets = [np.unique(one), np.unique(other)]
        keys, bounds = ngram_join.part_keys(np.concatenate(sets), np.cumsum([0, len(sets[0]), len(sets[1])]), 90)
        assert np.array_equal(*sets) or np.intersect1d(keys[: bounds[1]], keys[bounds[1] :]).size


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = prose(1, 50)
    rows = spark.createDataFrame([(4, text), (4, text), (None, text), (3, text), (None, None)], "doc_id long, text string")
    found = sorted((tuple(row) for row in ngram_join.linked_groups(rows).collect()), key=str)
    assert found == [(3, 48, 3), (4, 48, 3), (4, 48, 3), (None, 0, None), (None, 48, 3)]
    assert ngram_join.linked_groups(rows.limit(0)).count() == 0
