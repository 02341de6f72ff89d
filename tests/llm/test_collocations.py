"""Collocations against counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from sensorflow.llm import collocations
from tests.llm.texts import ODD_TEXTS


def expected(texts: list[tuple[str | None, str | None]], min_count: int, limit: int) -> set[tuple]:
    out = set()
    for lang in {lang or "und" for lang, _ in texts}:
        counts, n = Counter(), 0
        for own, text in texts:
            if (own or "und") == lang:
                for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
                    words = re.findall("[^ \t]+", piece)
                    n += len(words)
                    counts.update(tuple(words[at : at + size]) for size in (1, 2, 3) for at in range(len(words) - size + 1))
        found = []
        candidates = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= min_count}
        for phrase, a in candidates.items():
            cuts = [(10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if not any(len(other) > len(phrase) and phrase in (other[:2], other[1:]) and 100 * b >= 50 * a for other, b in candidates.items()):
                found.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:limit], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


def sample() -> list[tuple[str | None, str | None]]:
    """Made-up texts with common phrases, punctuation and odd rows in three languages."""
    pick = random.Random(3)
    texts = [(lang, text) for lang in ("en", None) for text in ODD_TEXTS]
    for lang in ("en", "en", "fr", None, "und"):
        for _ in range(60):
            words = [pick.choice(["New York", "new york city", "machine learning,", "of the", "A b\tc", "é — ü", f"w{pick.randrange(12)}", "end.", "x;y"]) for _ in range(60)]
            texts.append((lang, pick.choice([" ", "  ", "\n"]).join(words)))
    return texts + [texts[-1]] * 30


def test_phrases_equal_plain_counts(spark):
    texts = sample()
    rows = spark.createDataFrame([(*row, "x", 1) for row in texts], "lang string, text string, word string, count int").repartition(4)
    for limit in (15, 2000):
        found = collocations.collocations(rows, limit=limit, min_count=7, words_per_automaton=500).collect()
        assert len(found) == len(set(found)) and {tuple(row) for row in found} == expected(texts, 7, limit)


def test_no_phrases(spark):
    rows = spark.createDataFrame([("en", None), (None, "a b c")], "lang string, text string")
    assert collocations.collocations(rows).count() == 0
    assert collocations.collocations(rows.limit(0)).count() == 0


def test_long_texts_are_cut_between_pieces(spark):
    long = "red fish. " * 300_000 + "red fish"
    rows = spark.createDataFrame([("en", long)], "lang string, text string")
    (row,) = collocations.collocations(rows).collect()
    assert tuple(row) == ("en", 1, "red fish", 300_001, 300_001, 300_001, 600_002, 1_000_000)


def test_scores_are_exact_beyond_64_bits(spark):
    rows = spark.createDataFrame([(10**12 - 1, 10**12, 10**12 + 7)], "a long, l long, r long")
    assert rows.select(collocations.score("a", "l", "r")).first()[0] == 10**6 * (10**12 - 1) ** 2 // (10**12 * (10**12 + 7))
