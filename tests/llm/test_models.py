"""The language model and the quality model against their definitions in plain Python, and on held-out texts."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import language_model, line_quality
from tests.llm.texts import ODD_TEXTS, prose


def evidence(zeros: int, ones: int) -> float:
    """Krichevsky-Trofimov log probability of the bits, one after the other."""
    seen, total = [0, 0], 0.0
    for bit in [0] * zeros + [1] * ones:
        total += math.log((seen[bit] + 0.5) / (sum(seen) + 1))
        seen[bit] += 1
    return total


def weighted(node: tuple, counts: dict, children: dict) -> float:
    """Log probability of a context's bits, half by its own estimate and half by the contexts below it."""
    own = evidence(*counts[node])
    if not children.get(node):
        return own
    return math.log(0.5 * math.exp(own) + 0.5 * math.exp(sum(weighted(child, counts, children) for child in children[node])))


def test_next_byte_follows_context_tree_weighting(spark):
    text = "abacabadabac"
    texts = [spark.createDataFrame([(own,)], "text string") for own in (text, "cabada dabacb xdabac")]
    scores = {row["key"]: row["score"] for row in language_model.sequence_scores(*texts).collect()}
    data, depth = b"\0" * 5 + text.encode() + b"\0", language_model.DEPTH
    history = [(data[at - depth : at], data[at]) for at in range(depth, len(data))]
    for context, wanted in ((b"cabad", ord("a")), (b"\0\0\0ab", ord("a")), (b"dabac", ord("b")), (b"xdaba", ord("c"))):
        total = 0.0
        for level in range(8):
            prefix, bit = wanted >> (8 - level), wanted >> (7 - level) & 1
            counts, children = {}, {}
            def add(past: bytes, one: int, fresh: bool) -> None:
                known = {p[depth - d :] for p, _ in history for d in range(depth + 1)}
                path = [past[depth - d :] for d in range(depth + 1) if past[depth - d :] in known]
                if len(path) <= depth:
                    path.append(("other", path[-1]))
                for at, node in enumerate(path):
                    counts.setdefault(node, [0, 0])[one] += fresh
                    if at:
                        children.setdefault(path[at - 1], set()).add(node)
            for past, byte in history:
                add(past, byte >> (7 - level) & 1, byte >> (8 - level) == prefix)
            add(context, bit, False)
            before = weighted(b"", counts, children)
            add(context, bit, True)
            total += weighted(b"", counts, children) - before
        assert scores[int.from_bytes(context + bytes([wanted]), "big")] == pytest.approx(total / math.log(10), abs=1e-4)


def test_rare_contexts_count(spark):
    """Random letters, five times each, can be foretold only by contexts that are all rare."""
    rng = np.random.default_rng(3)
    texts = ["".join(chr(97 + c) for c in rng.integers(0, 26, 5000)) for _ in range(20)]
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(texts * 5)], "doc_id long, text string")
    every, few = ({row["row"]["doc_id"]: row["score"] for row in language_model.scores(rows, F.lit(True), **options).collect()} for options in ({}, {"frequent_sequences": 100}))
    assert len(every) == 100 and min(every.values()) > -0.5 * 5001
    assert few == pytest.approx(every)


def test_scores_and_word_baseline(spark):
    texts = [*ODD_TEXTS, *(prose(k, 60, 40) for k in range(60)), "unseen words only", "W1 w1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["row"]["doc_id"]: row for row in language_model.scores(rows, F.col("doc_id") % 10 != 0).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")), None] for text in texts]
    counts = Counter(token for k, own in enumerate(tokens) if k % 10 for token in own)
    total = counts.total() + 0.1 * (len(counts) + 1)
    for k, own in enumerate(tokens):
        row = found[k]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), counts.total())
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.1) / total) for t in own))
    held_out = [k for k in range(10, 60, 10)]
    assert sum(found[k]["score"] for k in held_out) > sum(found[k]["base_score"] for k in held_out)
    assert language_model.scores(rows.limit(0), F.lit(True)).count() == 0
    untrained = language_model.scores(rows.limit(12), F.lit(False)).collect()
    assert all(row["score"] == pytest.approx(-math.log10(256) * (len((texts[row["row"]["doc_id"]] or "").encode()) + 1), rel=1e-4) for row in untrained)


def test_marginals_equal_all_labelings():
    odds, rows, transitions = np.array([0.3, -1.2, 2.0, 0.5, -0.7]), np.array([0, 4, 5]), np.array([[0.4, -0.3], [-0.1, 0.8]])
    both, pairs = line_quality.marginals(odds, rows, transitions)
    expected, moves = np.zeros((4, 2)), np.zeros((2, 2))
    for labels in itertools.product((0, 1), repeat=4):
        weight = math.exp(sum(o * y for o, y in zip(odds, labels, strict=False)) + sum(transitions[a, b] for a, b in itertools.pairwise(labels)))
        for at, label in enumerate(labels):
            expected[at, label] += weight
        for move in itertools.pairwise(labels):
            moves[move] += weight
    total = expected[0].sum()
    assert both[:4] == pytest.approx(expected / total)
    assert both[4, 1] == pytest.approx(1 / (1 + math.exp(0.7)))
    assert pairs == pytest.approx(moves / total)


def test_quality_on_held_out_texts(spark):
    good = lambda k: "\n".join(f"{prose(k * 9 + n, 12).capitalize()}." for n in range(5))
    bad = lambda k: "\n".join(f"## {k}{n} | $$ {k * n} >> !!!" for n in range(5))
    rows = [(k, good(k) if k % 2 else bad(k), k % 2) for k in range(120)]
    documents = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, label) for k, _, label in rows if k < 60] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = line_quality.fit(line_quality.labelled_sample(documents, labels))
    found = {row["row"]["doc_id"]: row["score"] for row in line_quality.scored(documents, model).collect()}
    assert all((found[k] >= 0.5) == bool(label) for k, _, label in rows if k >= 60)
    odd = spark.createDataFrame([(k, text) for k, text in enumerate(ODD_TEXTS)], "doc_id long, text string")
    assert all(0 <= row["score"] <= 1 for row in line_quality.scored(odd, model).collect())
    unlabelled = line_quality.fit(line_quality.labelled_sample(documents, labels.limit(0)))
    assert {row["score"] for row in line_quality.scored(documents, unlabelled).collect()} == {0.5}
