"""Repetition measures against a plain-Python count, and the verdict on clean and repetitive texts."""

from __future__ import annotations

import re

from sensorflow.llm import repetition
from tests.llm.texts import ODD_TEXTS, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    chars = sum(map(len, words))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    again = [line for at, line in enumerate(lines) if line in lines[:at]]

    def share(size: int) -> float:
        runs, inside = set(), set()
        for at in range(len(words) - size + 1):
            if (run := tuple(words[at : at + size])) in runs:
                inside |= set(range(at, at + size))
            runs.add(run)
        return sum(len(words[at]) for at in inside) / max(chars, 1)

    threes = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
    repeated = {at + k for at, run in enumerate(threes) if threes.count(run) > 1 for k in range(3)}
    shares = {n: share(n) for n in repetition.RUN_LIMITS}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    line_share = sum(len(w) for line in again for w in WORD.findall(line)) / max(chars, 1)
    return {
        "n_words": len(words),
        "word_chars": chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(again),
        "n_repeat_words": len(repeated),
        "base_failed": failed,
        "kept": not failed and line_share <= repetition.LINE_LIMIT and all(shares[n] <= limit for n, limit in repetition.RUN_LIMITS.items()),
    }


def test_measures_equal_a_plain_count(spark):
    line = prose(3, 12)
    texts = [*ODD_TEXTS, prose(1, 200), prose(2, 300, 12), "\n".join([line, prose(4, 60), line]), "\n".join([line] * 9), prose(5, 80) + " # | <b>"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in repetition.repetition(rows).collect():
        expected = counted(texts[row["row"]["doc_id"]])
        assert {name: row[name] for name in expected} == expected, texts[row["row"]["doc_id"]]


def test_passing_keeps_clean_rows_with_clashing_columns(spark):
    rows = spark.createDataFrame([(1, prose(1, 100), 7, "a"), (2, prose(2, 20) * 9, 7, "b")], "doc_id long, text string, n_words int, kept string")
    kept = repetition.passing(rows)
    assert kept.schema == rows.schema
    assert [row["doc_id"] for row in kept.collect()] == [1]
    assert repetition.passing(rows.limit(0)).count() == 0
