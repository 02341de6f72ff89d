"""Benchmark leaks against every window of every document compared in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from sensorflow.llm import decontamination
from tests.llm.texts import ODD_TEXTS, edited, prose


def runs(words: list[str]) -> Counter:
    return Counter(tuple(words[at : at + 5]) for at in range(len(words) - 4))


def leaked(text: str | None, item: str | None) -> bool:
    words, wanted = (re.findall(r"[^\W_]+", (t or "").lower()) for t in (text, item))
    if len(wanted) < 5:
        return False
    goal = runs(wanted)
    for at in range(max(len(words) - 4, 0)):
        own = runs(words[at : at + len(wanted)])
        if (own & goal).total() >= 0.8 * (own | goal).total() > 0:
            return True
    return False


def test_leaks_equal_a_full_search(spark):
    items = [prose(100 + k, 20 + 7 * k) for k in range(6)] + ["too short", None, "", "la la la la la la la la"]
    texts = list(ODD_TEXTS)
    for k, item in enumerate(items[:6]):
        texts += [item, f"{prose(k, 40)}, {item.upper()}! {prose(k + 50, 30)}", f"{prose(k, 9)} {edited(item, k, 1)} {prose(k, 9)}", edited(item, k, 8)]
    # The same passages in another order, with words put in, cut short, and twice in one text.
    for k, item in enumerate(items[:6]):
        words = item.split(" ")
        half, fifth = len(words) // 2, len(words) // 5
        swapped = " ".join(words[half:] + words[:half])
        texts += [swapped, f"{prose(k, 30)} {swapped} {prose(k, 30)}", " ".join([*words[:half], "new", *words[half:]]), " ".join([*words[:half], *prose(k, 9).split(" "), *words[half:]])]
        texts += [f"{prose(k, 20)} {' '.join(words[: len(words) - fifth // 2])}", f"{' '.join(words[fifth:])} {prose(k, 20)}", f"{item} {item}"]
    longest = prose(300, 80)
    items.append(longest)
    texts.append(f"{prose(8, 50)} {' '.join(longest.split(' ')[40:] + longest.split(' ')[:40])} {prose(9, 50)}")
    texts += [prose(7, 300), "so la la la la la la la la it goes", "too short"]
    documents = spark.createDataFrame([*enumerate(texts), (0, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if leaked(text, item)}
    assert len(expected) > 30 and any(texts[d].endswith(prose(9, 50)) for d, _ in expected)
    for rows in (10**6, 40):  # the benchmark's shingles in one part and in several
        found = decontamination.leaks(documents, benchmark, broadcast_rows=rows).collect()
        assert {(row["doc_id"], row["item_id"]) for row in found} == expected
        assert len(found) == len(expected)


def test_clean_documents_stay(spark):
    item = prose(1, 30)
    rows = spark.createDataFrame([(1, item, 0), (2, prose(2, 50), 0), (None, None, 0), (2, prose(2, 50), 0)], "doc_id long, text string, document int")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.without_leaks(rows, benchmark)
    assert kept.columns == rows.columns
    assert sorted(str(row["doc_id"]) for row in kept.collect()) == ["2", "2", "None"]
    assert decontamination.without_leaks(rows, benchmark.limit(0)).count() == 4
    assert decontamination.without_leaks(rows.limit(0), benchmark).count() == 0


def test_leaks_at_the_least_similarity(spark):
    """Items whose last four of 40 words differ are just similar enough, however far apart their fingerprints are."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10**6)}"
    items = [[word() for _ in range(40)] for _ in range(400)]
    texts = [" ".join([*item[:36], *(word() for _ in range(4))]) for item in items]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.leaks(documents, benchmark).collect()}
    assert found == {(k, k) for k in range(400)}
