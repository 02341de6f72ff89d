"""Hashes and sums over texts that are worked through in pieces."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sensorflow.llm import text
from tests.llm.texts import ODD_TEXTS, prose


def test_pieces_do_not_change_hashes_and_sums():
    long = "\n".join([prose(1, 9000), "y" * (text.BLOCK_BYTES + 5), "é " * 70_000, prose(1, 9000)] * 2)
    values = np.arange(256)
    for block in text.text_blocks(pa.array([*ODD_TEXTS, long, None])):
        words = text.find_words(block)
        hashes = text.span_hashes(block.data, words.starts, words.ends)
        assert (hashes == text.SpanHash(block.data)(words.starts, words.ends)).all()
        spelled = [block.data[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
        assert len(set(spelled)) == len(set(hashes.tolist())) == len(set(zip(spelled, hashes.tolist())))
        assert text.span_sums(block.data, values, words.starts, words.ends).tolist() == [sum(word) for word in spelled]
        assert block.per_row(values).tolist() == [int(block.data[a:b].sum(dtype=np.int64)) for a, b in zip(block.offsets, block.offsets[1:])]
