"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import re

import numpy as np

from sensorflow.llm import near_duplicates
from tests.llm.texts import ODD_TEXTS, edited, prose


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[at : at + size]) for at in range(max(len(words) - size + 1, min(len(words), 1)))}


def grouped(texts: dict[int, str | None], size: int) -> dict[int, int]:
    sets, group = {i: shingles(text, size) for i, text in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def sample() -> dict[int, str | None]:
    texts = list(ODD_TEXTS) + [None, "ONE", "Two one"]
    for family in range(6):
        base = prose(family, 120)
        texts += [base, base.upper(), base, *(edited(base, seed, seed % 5) for seed in range(8))]
    chain = prose(50, 200)
    for seed in range(12):  # each is like the one before, the last is unlike the first
        texts.append(chain)
        chain = edited(chain, 100 + seed, 3)
    return dict(enumerate(texts, 10))


def test_groups_equal_all_pairs(spark):
    texts = sample()
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.groups(rows, words_per_shingle=4).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == grouped(texts, 4)
    assert {row["doc_id"]: row["n_shingles"] for row in found} == {i: len(shingles(text, 4)) for i, text in texts.items()}


def template_pages(seed: int, own_words: list[int], template_words: int = 200) -> list[str]:
    """Pages that repeat one template and end in words of their own."""
    template = prose(seed, template_words)
    return [template + " " + prose(1000 * seed + at, words, 10**6) for at, words in enumerate(own_words)]


def test_template_pages_equal_all_pairs(spark, monkeypatch):
    """Pages around the threshold, in buckets that are dealt over several tasks."""
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_TASK", 7)
    pages = template_pages(3, [*range(20, 80, 2)] * 2) + template_pages(4, [30] * 25) + template_pages(5, [60] * 40)
    pages += [edited(page, 5, 1) for page in pages[::4]]
    texts = dict(enumerate(pages))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row["doc_id"]: row["component_id"] for row in near_duplicates.groups(rows, words_per_shingle=4).collect()}
    assert found == grouped(texts, 4)


def test_links_between_groups_equal_all_pairs(spark):
    """The comparison within buckets alone, before any group is known."""
    pages = template_pages(6, [*range(0, 60, 3)]) + template_pages(7, [10, 20, 30, 40, 70])
    sets = [sorted({hash(s) for s in shingles(page, 4)}) for page in pages]
    everyone = {"bucket": 1, "largest": -1}
    placed = spark.createDataFrame([{**everyone, "node": i, "component": i} for i in range(len(pages))], "bucket long, node long, component long, largest long")
    same = [1 << 40] * (near_duplicates.REGISTERS // 4)
    classes = spark.createDataFrame([(i, len(s), same, [1]) for i, s in enumerate(sets)], "set_key long, n_shingles long, registers array<long>, buckets array<long>")
    full = spark.createDataFrame(list(enumerate(sets)), "set_key long, shingles array<long>")
    found = {tuple(sorted(row)) for row in near_duplicates.links_between_groups(placed, classes, full).collect()}
    alike = lambda a, b: 100 * len({*a} & {*b}) >= 80 * len({*a} | {*b})
    assert found == {(i, j) for j in range(len(sets)) for i in range(j) if alike(sets[i], sets[j])} != set()


def test_full_sets_go_to_possible_partners_alone(spark):
    """Pages put together from the same few passages share buckets and all their shingles, but only one pair is similar."""
    chosen = np.random.default_rng(5)
    passages = chosen.integers(1, 1 << 62, (40, 10)).astype(np.uint64)
    sets = [np.unique(passages[chosen.permutation(40)[:12]]) for _ in range(60)]
    sets.append(sets[0][:-1])
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    packed = near_duplicates.registers(np.concatenate(sets), bounds).view(np.int64).tolist()
    placed = spark.createDataFrame([(1, i, i, -1) for i in range(len(sets))], "bucket long, node long, component long, largest long")
    classes = spark.createDataFrame([(i, len(s), packed[i], [1]) for i, s in enumerate(sets)], "set_key long, n_shingles long, registers array<long>, buckets array<long>")
    full = spark.createDataFrame([(i, s.view(np.int64).tolist()) for i, s in enumerate(sets)], "set_key long, shingles array<long>")
    links = near_duplicates.links_between_groups(placed, classes, full)
    assert [tuple(row) for row in links.collect()] == [(0, 60)]
    # The files hold the members that the full sets are joined to.
    assert 2 <= sum(spark.read.parquet(file).count() for file in links.inputFiles()) <= 8


def test_one_of_each_group_stays(spark):
    base = prose(1, 90)
    data = [(3, base, "x"), (2, base, "y"), (2, base, "y"), (4, edited(base, 1, 1), "z"), (None, base, "n"), (5, prose(2, 90), "k"), (6, None, "e"), (7, "", "e")]
    rows = spark.createDataFrame(data, "doc_id long, text string, component string")
    kept = near_duplicates.one_of_each_group(rows)
    assert kept.columns == rows.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [2, 5, 6, 7]
    assert near_duplicates.one_of_each_group(rows.limit(0)).count() == 0
