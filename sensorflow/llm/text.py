"""Texts as NumPy arrays inside Arrow batches: words, hashes and repeats.

A word is a run of characters other than the space and the control characters
tab to carriage return. These are single bytes in UTF-8, so words are found on
the encoded bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20
STEP = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20).integers(1 << 62, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C13)


@dataclass
class Block:
    """Some consecutive rows' texts: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values[byte]`` over the bytes of each row."""
        return span_sums(self.data, values, self.offsets[:-1], self.offsets[1:])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[i]:offsets[i + 1]]``; empty ranges give 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.zeros(len(values) + 1, kind)
    np.cumsum(values, out=total[1:], dtype=kind)
    return total[offsets[1:]] - total[offsets[:-1]]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES, lower: bool = False) -> Iterator[Block]:
    """Whole texts of a string column in blocks of about ``limit`` bytes.

    NULL counts as the empty text. A text longer than the limit is a block of
    its own, so memory is bounded by the limit or the longest text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        last = min(max(last, row + 1), len(column))
        part = data[offsets[row] : offsets[last]]
        yield Block(row, _LOWER[part] if lower else part, offsets[row : last + 1] - offsets[row])
        row = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` modulo 2**64: the first ``STEP`` ones, and every ``STEP``-th one."""
    out = []
    for factor in (base, pow(base, STEP, 1 << 64)):
        factors = np.full(STEP, factor, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


class SpanHash:
    """Rolling hash: the 64-bit hash of any byte range in constant time.

    It keeps 8 bytes for each byte of the data.
    """

    def __init__(self, data: np.ndarray):
        near, far = _powers(int(_BASE))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        for at in range(0, len(data), STEP):
            codes = _BYTE_CODES[data[at : at + STEP]]
            codes *= near[: len(codes)]
            codes *= far[at // STEP]
            codes[:1] += self.sums[at : at + 1]
            np.cumsum(codes, out=self.sums[at + 1 : at + 1 + len(codes)])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        near, far = _powers(pow(int(_BASE), -1, 1 << 64))
        down = near[starts % STEP] * far[starts // STEP]
        return mix((self.sums[ends] - self.sums[starts]) * down + (ends - starts).astype(np.uint64))


def pieces(starts: np.ndarray, ends: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Runs of byte ranges that lie within ``limit`` bytes, or one longer range each.

    The ranges ascend and do not overlap. Work on one run at a time needs memory
    for the run only, however long the text is.
    """
    at = 0
    while at < len(starts):
        last = max(at + 1, int(np.searchsorted(ends, starts[at] + limit, "right")))
        yield slice(at, last)
        at = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``SpanHash`` of ranges that ascend and do not overlap, such as words or lines."""
    out = np.zeros(len(starts), np.uint64)
    for run in pieces(starts, ends):
        begin = starts[run.start]
        out[run] = SpanHash(data[begin : ends[run.stop - 1]])(starts[run] - begin, ends[run] - begin)
    return out


def span_sums(data: np.ndarray, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[byte]`` over the bytes of ranges that ascend and do not overlap."""
    out = np.zeros(len(starts), np.float64 if values.dtype.kind == "f" else np.int64)
    for run in pieces(starts, ends):
        begin = starts[run.start]
        part = values[data[begin : ends[run.stop - 1]]]
        if run.stop - run.start == 1:
            out[run] = part.sum(dtype=out.dtype)
        else:
            total = np.zeros(len(part) + 1, out.dtype)
            np.cumsum(part, out=total[1:], dtype=out.dtype)
            out[run] = total[ends[run] - begin] - total[starts[run] - begin]
    return out


@dataclass
class Words:
    """Word boundaries of a block; row ``i`` has words ``rows[i]`` to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def find_words(block: Block) -> Words:
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = ~_SPACE[block.data]
    cuts = block.offsets
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[cuts[:-1][cuts[:-1] < len(block.data)]] = False
    after[cuts[1:][cuts[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, cuts))


def find_lines(block: Block, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end, first and last word (exclusive), and row of each line that has a word.

    Lines end at a newline or at the end of their text.
    """
    newline = np.flatnonzero(block.data == 10)
    begins = np.unique(np.concatenate([block.offsets[:-1], newline + 1]))
    begins = begins[begins < len(block.data)]
    ends = np.append(begins[1:], len(block.data))
    ends = ends - (block.data[ends - 1] == 10) if len(begins) else ends[:0]
    first, last = np.searchsorted(words.starts, begins), np.searchsorted(words.starts, ends)
    filled = last > first
    row = np.searchsorted(block.offsets, begins[filled], "right") - 1
    return begins[filled], ends[filled], first[filled], last[filled], row


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the first word of each run.

    Runs never reach over the end of a row.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k : k + n]
    last = np.repeat(words.rows[1:], words.counts)[:n]
    first = np.flatnonzero(np.arange(n) + size <= last)
    return mix(out[first]), first


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of the keys that occur twice or more."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Flags of the keys that equal an earlier one."""
    out = np.ones(len(keys), bool)
    out[np.unique(keys, return_index=True)[1]] = False
    return out
