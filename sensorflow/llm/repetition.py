"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Natural prose seldom repeats itself. For several run lengths the rules measure
the share of a text's characters that lies inside word runs that occurred before
in the text, and inside lines that equal an earlier line. Rolling hashes find the
repeats; documents are independent, so nothing is shuffled.

Odd inputs: a NULL or empty text has no words and fails the length rule. Extra
columns, also ones named like a measure, pass through :func:`passing` untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.llm.text import Block, find_lines, find_words, mix, repeated, row_sums, seen_before, span_hashes, span_sums, text_blocks, windows

MIN_WORDS = 50
MAX_REPEAT_WORD_PERCENT = 50
# Greatest allowed share of characters inside runs that occurred before, by words
# in a run. One repeated heading in a short text stays below these.
RUN_LIMITS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
LINE_LIMIT = 0.20

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80  # of characters in UTF-8

MEASURES = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "dup_line_share": pa.float64(),
    **{f"dup_{n}_share": pa.float64() for n in RUN_LIMITS},
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
}
_TYPES = {pa.int64(): T.LongType(), pa.float64(): T.DoubleType(), pa.bool_(): T.BooleanType()}


def _covered(flags: np.ndarray, first: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Words inside any of the flagged runs."""
    edge = np.zeros(n_words + 1, np.int32)
    np.add.at(edge, first[flags], 1)
    np.add.at(edge, first[flags] + size, -1)
    return np.cumsum(edge[:-1]) > 0


def measure_block(block: Block) -> dict[str, np.ndarray]:
    """All measures of each text of a block."""
    words = find_words(block)
    word_chars = span_sums(block.data, _FIRST_BYTES, words.starts, words.ends)
    total = row_sums(word_chars, words.rows)
    out = {"n_words": words.counts, "word_chars": total, "n_symbols": block.per_row(_SYMBOLS)}
    share = lambda part: part / np.maximum(total, 1)

    begins, ends, first_word, last_word, row = find_lines(block, words)
    keys = span_hashes(block.data, begins, ends) ^ mix(row.astype(np.uint64) + np.uint64(1))
    again = seen_before(keys)
    line_rows = np.searchsorted(row, np.arange(block.rows + 1))
    out["n_dup_lines"] = row_sums(again, line_rows)
    word_total = np.concatenate([[0], np.cumsum(word_chars)])
    out["dup_line_share"] = share(row_sums(np.where(again, word_total[last_word] - word_total[first_word], 0), line_rows))

    # A run that repeats consists of three-word runs that repeat, so longer
    # runs are looked up only where those do.
    hashes, rows = span_hashes(block.data, words.starts, words.ends), words.row_of().astype(np.uint64)
    keys, first = windows(words, hashes, 3)
    flags = repeated(keys ^ mix(rows[first] + np.uint64(1)))
    inside = _covered(flags, first, 3, len(hashes))
    out["n_repeat_words"] = row_sums(inside, words.rows)
    starts_repeat = np.zeros(len(hashes) + 1, np.int64)
    starts_repeat[first[flags] + 1] = 1
    starts_repeat = np.cumsum(starts_repeat)
    for n in RUN_LIMITS:
        keys, first = windows(words, hashes, n)
        likely = starts_repeat[first + n - 2] - starts_repeat[first] == n - 2
        keys, first = keys[likely], first[likely]
        flags = seen_before(keys ^ mix(rows[first] + np.uint64(1)))
        inside = _covered(flags, first, n, len(hashes))
        out[f"dup_{n}_share"] = share(row_sums(np.where(inside, word_chars, 0), words.rows))

    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_WORD_PERCENT * out["n_words"])
    out["kept"] = ~out["base_failed"] & (out["dup_line_share"] <= LINE_LIMIT)
    for n, limit in RUN_LIMITS.items():
        out["kept"] &= out[f"dup_{n}_share"] <= limit
    return out


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            found = measure_block(block)
            columns = [batch.column("row").slice(block.first_row, block.rows)]
            columns += [pa.array(found[name], kind) for name, kind in MEASURES.items()]
            yield pa.RecordBatch.from_arrays(columns, names=["row", *MEASURES])


def repetition(documents: DataFrame, *, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Columns ``row`` (a struct of the carried columns) and one per measure.

    ``carry`` names the columns to keep with each measured row, all by default.
    """
    row = F.struct(*[documents[c] for c in carry or documents.columns])
    source = documents.select(row.alias("row"), documents[text].alias("text"))
    fields = [source.schema["row"], *(T.StructField(name, _TYPES[kind]) for name, kind in MEASURES.items())]
    return source.mapInArrow(_measure_batches, T.StructType(fields))


def passing(documents: DataFrame) -> DataFrame:
    """The documents that the repetition rules keep, with their own columns."""
    return repetition(documents).where("kept").select("row.*")
