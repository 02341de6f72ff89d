"""Removed passages against every 100-byte string looked up in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from sensorflow.llm import repeated_passages
from tests.llm.texts import ODD_TEXTS, edited, prose

LENGTH = 100


def cleaned(texts: dict[int, str | None]) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            if (string := data[at : at + LENGTH]) in seen:
                gone[at : at + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        kept = bytes(byte for byte, cut in zip(data, gone, strict=True) if not cut)
        spans = sum(1 for at in range(len(data)) if gone[at] and (at == 0 or not gone[at - 1]))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("bits", [repeated_passages.FILTER_BITS, 7])
def test_removal_equals_a_full_search(spark, monkeypatch, bits):
    """With a filter that has room, and with one that passes nearly everything."""
    monkeypatch.setattr(repeated_passages, "FILTER_BITS", bits)
    passage, other = prose(1, 40), prose(2, 60)
    texts = [*ODD_TEXTS, "a" * 99, "ab" * 150, "é" * 120, passage[:99], passage[:100], passage[:101], passage + passage]
    for k in range(12):
        texts += [f"{prose(10 + k, 15)} {passage} {prose(30 + k, 5)}", edited(other, k, 2), f"{other[k * 9 :]} {prose(60 + k, 3)}{passage[k:]}"]
    texts += [prose(99, 150), prose(99, 150)]
    texts = dict(enumerate(texts, 5))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {row["doc_id"]: tuple(row)[1:] for row in repeated_passages.without_repeats(rows).collect()}
    assert found == cleaned(texts)
    assert repeated_passages.without_repeats(rows.limit(0)).count() == 0


def test_crowded_phrases_are_divided(spark, monkeypatch):
    """A short phrase, and a long one, in different text each time: the same result, from small groups."""
    short, long = prose(1, 40)[:70], prose(2, 60)[:180]
    texts = {k: f"{prose(100 + k, 30)} {short} {prose(300 + k % 40, 30)} {long} {prose(500 + k, 20)}" for k in range(60)}
    rows, groups = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5), []
    divide = repeated_passages.without_crowds

    def watched(*given):
        filed = divide(*given)
        groups.extend(row["count"] for row in filed.where("stretch is not null").groupBy("part").count().collect())
        return filed

    monkeypatch.setattr(repeated_passages, "without_crowds", watched)
    found = {row["doc_id"]: tuple(row)[1:] for row in repeated_passages.without_repeats(rows, crowd=8).collect()}
    assert found == cleaned(texts)
    assert groups and max(groups) <= 2 * 8


def test_rows_without_id_come_last_and_equal_rows_keep_their_text(spark):
    text = prose(1, 50)
    rows = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")
    found = [(row["doc_id"], row["n_removed"]) for row in repeated_passages.without_repeats(rows).collect()]
    assert sorted(found, key=str) == [(4, 0), (4, 0), (9, len(text)), (None, len(text))]
