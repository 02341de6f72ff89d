"""Removing passages that occurred earlier in the corpus, byte for byte.

A byte is removed if it lies in a 100-byte string that also starts earlier: in a
document with a smaller id, or further up in the same document.

1. Every 100-byte string is filed under the least hash of its 37-byte parts, so
   equal strings are filed alike. Neighbouring strings share that part, and
   about one part in 30 bytes is enough for all of them.
2. Parts that occur once in the corpus cannot belong to a repeat. A bit filter that
   grows with the number of the others passes on their strings. Where so many
   parts repeat that the largest filter lets others through too, these are taken
   out by a join.
3. Stretches of such strings meet by their part. Equal stretches are settled by
   the smallest document id, on their hashes alone. Only where a part has several
   different stretches are their bytes gathered, once each, and joined into one text whose
   Burrows-Wheeler transform is extended backward, breadth first: the intervals
   reached after n steps mark where neighbouring suffixes share n bytes. The
   search stops at 100 bytes, and suffixes not divided by then share a string.
4. A phrase that many documents put into different text gives its part a crowd of
   different stretches. Their strings are filed again, under the least part that few
   of these stretches have; equal strings still meet. Strings made only of crowded
   parts are settled by their own hashes. So no task compares more than a bounded
   number of stretches at a time.

Odd inputs: NULL counts as the empty text. A NULL id counts as the largest. Rows
with the same id do not remove each other's text. Texts under 100 bytes stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.language_model import counted
from sensorflow.llm.store import small_side, stored
from sensorflow.llm.text import Block, SpanHash, mix, seen_before, text_blocks

LENGTH = 100
SPREAD = 64  # parts per string, a power of 2
PART = LENGTH - SPREAD + 1
BITS_PER_PART = 64  # in a filter that may still grow
FEWEST_BITS = 8  # with less room for each part, the filter passes too much
FILTER_BITS = 28  # the largest filter has 2 ** 28 bits, which is 32 MB
JOINED_BYTES = 1 << 17
CROWD = 1000  # different stretches that are compared around one part
_FULL = np.uint64((1 << 64) - 1)


def least_parts(block: Block, crowded: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the part that begins at each byte, and the least one of each string; 0 where the text ends before.

    Parts in the filter ``crowded`` count as the greatest hash.
    """
    size = len(block.data) - LENGTH + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at = np.arange(len(block.data) - PART + 1)
    parts = SpanHash(block.data)(at, at + PART) | np.uint64(1)
    if crowded is not None:
        parts[_likely(parts, crowded)] = _FULL
    least, step = parts, 1
    while step < SPREAD:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = least.copy()
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))[:size]
    least[np.arange(size) + LENGTH > ends] = 0
    return parts, least


def chosen_parts(block: Block) -> tuple[np.ndarray, None]:
    """The hashes of all parts that are the least of some string."""
    parts, least = least_parts(block)
    if len(least) == 0:
        return np.zeros(0, np.int64), None
    most = np.concatenate([np.zeros(SPREAD - 1, np.uint64), least, np.zeros(SPREAD - 1, np.uint64)])
    step = 1
    while step < SPREAD:
        most = np.maximum(most[:-step], most[step:])
        step *= 2
    return parts[most == parts].view(np.int64), None


def part_filter(parts: DataFrame) -> tuple[np.ndarray, bool]:
    """Bits of all hashes in the ``part`` column of a stored table, and whether there is room for them.

    A part's place comes from its low bits: the high ones of least hashes are mostly 0, the lowest is always 1.
    """
    count = parts.count()
    size = 1 << min(max((count * BITS_PER_PART).bit_length(), 20), FILTER_BITS)
    place = parts.select(F.shiftright("part", 1).bitwiseAND(F.lit(size - 1)).alias("bit"))
    groups = place.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")).toArrow()
    bits = np.zeros(size >> 6, np.int64)
    bits[groups.column("at").to_numpy()] = groups.column("bits").to_numpy()
    return bits, count * FEWEST_BITS <= size


def _runs(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive positions that agree in the other arrays."""
    if len(at) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.diff(at) != 1
    for values in same:
        new |= values[1:] != values[:-1]
    first = np.flatnonzero(np.concatenate([[True], new]))
    return first, np.append(first[1:], len(at)) - 1


def _likely(least: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Starts of the strings whose least part is in the filter."""
    bit = (least >> np.uint64(1)).astype(np.int64) & (len(bits) * 64 - 1)
    return np.flatnonzero((least > 0) & (bits[bit >> 6] >> (bit & 63) & 1 == 1))


def _stretches(batches: Iterator[pa.RecordBatch], passed) -> Iterator[pa.RecordBatch]:
    """Rows of two kinds: stretches of strings with a repeated part, and places repeated within their text (no part)."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            _, least = least_parts(block)
            likely = _likely(least, passed.value)
            if len(likely) == 0:
                continue
            row, hashed = np.searchsorted(block.offsets, likely, "right") - 1, SpanHash(block.data)
            again = seen_before(hashed(likely, likely + LENGTH) ^ mix(row.astype(np.uint64) + np.uint64(1)))
            inside, own = likely[again], row[again]
            first, last = _runs(likely, row, least[likely])
            first_again, last_again = _runs(inside, own)

            begin = np.concatenate([likely[first], inside[first_again]])
            end = np.concatenate([likely[last], inside[last_again]]) + LENGTH
            taken = np.concatenate([row[first], own[first_again]])
            local = np.arange(len(begin)) >= len(first)
            where = pa.array(taken + block.first_row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document").take(where), batch.column("doc_id").take(where),
                 pa.array(least[begin].view(np.int64), mask=local), pa.array(hashed(begin, end).view(np.int64), mask=local),
                 pa.array(begin - block.offsets[taken]), pa.array(end - block.offsets[taken])],
                names=["document", "doc_id", "part", "key", "begin", "end"],
            )


def _stretch_bytes(batches: Iterator[pa.RecordBatch], passed, compared) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches to compare, once for each block of texts that has them."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            _, least = least_parts(block)
            likely = _likely(least, passed.value)
            first, last = _runs(likely, np.searchsorted(block.offsets, likely, "right"), least[likely])
            wanted = np.isin(likely[first], _likely(least, compared.value), assume_unique=True)
            begin, end = likely[first[wanted]], likely[last[wanted]] + LENGTH
            keys, at = np.unique(SpanHash(block.data)(begin, end), return_index=True)
            text = block.data.tobytes()
            pieces = [text[a:b] for a, b in zip(begin[at], end[at], strict=True)]
            columns = [pa.array(least[begin[at]].view(np.int64)), pa.array(keys.view(np.int64)), pa.array(pieces, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "key", "stretch"])


def _stretch_block(batch: pa.RecordBatch) -> Block:
    """Stretches as a block; they may begin or end within a character."""
    pieces = batch.column("stretch").to_pylist()
    return Block(0, np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], np.cumsum([len(piece) for piece in pieces], dtype=np.int64)]))


def _parts_of_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many stretches of each batch every part occurs."""
    for batch in batches:
        block = _stretch_block(batch)
        at = np.arange(max(len(block.data) - PART + 1, 0))
        row = np.searchsorted(block.offsets, at, "right") - 1
        inside = at + PART <= block.offsets[row + 1]
        parts = SpanHash(block.data)(at[inside], at[inside] + PART) | np.uint64(1)
        once = ~seen_before(parts ^ mix(row[inside].astype(np.uint64) + np.uint64(1)))
        found, counts = np.unique(parts[once], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["part", "stretches"])


def _filed_again(batches: Iterator[pa.RecordBatch], crowded) -> Iterator[pa.RecordBatch]:
    """Pieces of stretches under their least part that is not crowded; and single strings without one, under their hash."""
    for batch in batches:
        block = _stretch_block(batch)
        _, least = least_parts(block, crowded.value)
        at = np.flatnonzero(least)
        row = np.searchsorted(block.offsets, at, "right") - 1
        lone = least[at] == _FULL
        first, last = _runs(at[~lone], row[~lone], least[at[~lone]])
        begin = np.concatenate([at[~lone][first], at[lone]])
        end = np.concatenate([at[~lone][last], at[lone]]) + LENGTH
        owner = np.concatenate([row[~lone][first], row[lone]])
        single = np.arange(len(begin)) >= len(first)
        part = np.where(single, SpanHash(block.data)(begin, end), least[begin])
        text = block.data.tobytes()
        pieces = [None if alone else text[a:b] for a, b, alone in zip(begin, end, single, strict=True)]
        columns = [batch.column(name).take(pa.array(owner)) for name in ("key", "first")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.view(np.int64)), *columns, pa.array(begin - block.offsets[owner]), pa.array(pieces, pa.binary())],
            names=["part", "key", "first", "at", "stretch"],
        )


def without_crowds(texts: DataFrame, crowds: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``texts`` (part, key, first, at, stretch) with the stretches of the parts in ``crowds`` filed again.

    Rows without a stretch stand for one string each, with its hash as the part.
    """
    texts, crowds = stored(texts, "compared-stretches"), small_side(crowds)
    many = texts.join(crowds, "part", "left_semi")
    parts = many.select("stretch").mapInArrow(_parts_of_stretches, "part long, stretches long").groupBy("part").agg(F.sum("stretches").alias("stretches"))
    bits, _ = part_filter(stored(parts.where(F.col("stretches") > crowd), "crowded-parts"))
    crowded = texts.sparkSession.sparkContext.broadcast(bits)
    again = many.select("key", "first", "stretch").mapInArrow(partial(_filed_again, crowded=crowded), "part long, key long, first long, at long, stretch binary")
    return stored(texts.join(crowds, "part", "left_anti").select(*again.columns).union(again), "filed-stretches")


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions in the order of their first 128 bytes, by doubling the compared length."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(text), np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k : k + len(text)]
    length = 8
    while True:
        order = np.argsort(keys)
        if length >= LENGTH:
            return order
        rank = np.zeros(len(text) + length, np.uint64)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(keys[order[1:]] != keys[order[:-1]])])
        keys = rank[: len(text)] << np.uint64(32) | rank[length:]
        length *= 2


def divided(text: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether each suffix, in order, shares less than ``length`` bytes with the one before it.

    Breadth-first backward extension on the Burrows-Wheeler transform. Each
    interval of suffixes with a common beginning is extended by every byte that
    stands before one of them. A new interval's end that no shorter beginning
    had marked is where the common prefix has just the current length.
    """
    n = len(text)
    before = text[order - 1]  # the transform; before the first byte stands the closing 0
    by_byte = np.argsort(before, kind="stable")
    moved = np.empty(n, np.int64)
    moved[by_byte] = np.arange(n)
    previous, following = np.full(n, -1), np.full(n, n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    following[by_byte[:-1][same]] = by_byte[1:][same]
    marked = np.zeros(n + 1, bool)
    marked[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        member = np.repeat(low - np.concatenate([[0], np.cumsum(sizes[:-1])]), sizes) + np.arange(sizes.sum())
        begins = np.sort(moved[member[previous[member] < np.repeat(low, sizes)]])
        ends = np.sort(moved[member[following[member] >= np.repeat(high, sizes)]]) + 1
        new = ~marked[ends]
        marked[ends] = True
        # The interval that ends at the last suffix carries on as well: nothing marks it.
        new |= ends == n
        low, high = begins[new], ends[new]
        if len(low) == 0:
            break
    return marked[:n]


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For stretches sorted by part: the strings of each that a smaller document id has too."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        stretches = rows.column("stretch").combine_chunks()
        sizes = np.diff(np.frombuffer(stretches.buffers()[1], np.int32)[stretches.offset : stretches.offset + len(stretches) + 1])
        # UTF-8 has no byte 255, so there is room for a 0 that ends the text.
        text = np.append(np.frombuffer(b"".join(stretches.to_pylist()), np.uint8) + np.uint8(1), np.uint8(0))
        order = suffix_order(text)
        group = np.empty(len(text), np.int64)
        group[order] = np.cumsum(divided(text, order))
        ends = np.cumsum(sizes)
        whole = np.flatnonzero(np.arange(len(text) - 1) + LENGTH <= np.repeat(ends, sizes))
        owner = np.repeat(np.arange(len(sizes)), sizes)[whole]
        ids, skipped = rows.column("first").to_numpy(), rows.column("at").to_numpy()
        least = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group[whole], ids[owner])
        later = ids[owner] > least[group[whole]]
        at, owner = (whole - (ends - sizes)[owner])[later], owner[later]
        begin = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(owner) != 0)])) if len(at) else np.zeros(0, np.int64)
        end = np.append(begin[1:], len(at)) - 1 if len(at) else begin
        return pa.RecordBatch.from_arrays(
            [rows.column("key").combine_chunks().take(pa.array(owner[begin])), pa.array(skipped[owner[begin]] + at[begin]), pa.array(skipped[owner[begin]] + at[end] + LENGTH)],
            names=["key", "from", "to"],
        )

    held, size = [], 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        parts = table.column("part").to_numpy()
        for group in np.split(np.arange(len(parts)), np.flatnonzero(np.diff(parts)) + 1):
            rows = table.slice(group[0], len(group))
            if size > JOINED_BYTES and held[-1].column("part")[-1] != rows.column("part")[0]:
                yield settle(pa.concat_tables(held))
                held, size = [], 0
            held.append(rows)
            size += rows.column("stretch").nbytes
    if held:
        yield settle(pa.concat_tables(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, digests = [], [], [], []
        for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
            data, kept, last, count = (text.as_py() or "").encode(), hashlib.sha256(), 0, 0
            gone = 0
            for place in sorted(places.as_py() or [], key=lambda p: p["begin"]):
                if place["begin"] > last or (count == 0):
                    kept.update(data[last : place["begin"]])
                    count += 1
                    gone += place["end"] - place["begin"]
                    last = place["end"]
                elif place["end"] > last:
                    gone += place["end"] - last
                    last = place["end"]
            kept.update(data[last:])
            for column, value in zip((sizes, removed, spans, digests), (len(data), gone, count, kept.hexdigest()), strict=True):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (sizes, removed, spans)], pa.array(digests, pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def repeats(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """``document`` (a key that repeated rows share) and ``places``, the byte ranges to remove; they may overlap."""
    largest = (1 << 63) - 1
    rows = documents.select(
        F.xxhash64(documents[doc_id], documents[text]).alias("document"), F.coalesce(documents[doc_id], F.lit(largest)).alias("doc_id"), documents[text].alias("text")
    )
    share = documents.sparkSession.sparkContext.broadcast
    repeated = stored(counted(rows.select("text"), chosen_parts, lower=False).where("count > 1").select(F.col("key").alias("part")), "repeated-parts")
    bits, roomy = part_filter(repeated)
    passed = share(bits)
    schema = "document long, doc_id long, part long, key long, begin long, end long"
    found = stored(rows.mapInArrow(partial(_stretches, passed=passed), schema), "stretches")
    if not roomy:
        found = stored(found.where("part is null").unionByName(found.join(repeated, "part", "left_semi")), "repeated-stretches")

    first = stored(found.where("part is not null").groupBy("part", "key").agg(F.min("doc_id").alias("first")), "distinct-stretches")
    several = stored(first.groupBy("part").agg(F.count("*").alias("stretches")).where("stretches > 1"), "compared-parts")
    compared = share(part_filter(several)[0])
    texts = rows.select("text").mapInArrow(partial(_stretch_bytes, passed=passed, compared=compared), "part long, key long, stretch binary")
    texts = texts.dropDuplicates(["key"]).join(first.select("key", "first"), "key").select("part", "key", "first", F.lit(0).cast("long").alias("at"), "stretch")
    crowds = several.where(F.col("stretches") > crowd).select("part")
    single = None
    if not crowds.isEmpty():
        texts = without_crowds(texts, crowds, crowd)
        texts, strings = texts.where("stretch is not null"), texts.where("stretch is null")
        least = strings.groupBy("part").agg(F.min("first").alias("least"))
        single = strings.join(least, "part").where("first > least").select("key", F.col("at").alias("from"), (F.col("at") + LENGTH).alias("to"))
    shared = texts.repartition("part").sortWithinPartitions("part").mapInArrow(_shared, "key long, from long, to long")
    shared = stored(shared.union(single) if single is not None else shared, "shared-strings")

    local = found.where("part is null").select("document", "begin", "end")
    placed = found.where("part is not null").join(first.select("key", "first"), "key")
    whole = local.union(placed.where("doc_id > first").select("document", "begin", "end"))
    partly = placed.where("doc_id = first").join(shared, "key").select("document", (F.col("begin") + F.col("from")).alias("begin"), (F.col("begin") + F.col("to")).alias("end"))
    return whole.union(partly).groupBy("document").agg(F.collect_set(F.struct("begin", "end")).alias("places"))


def without_repeats(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """What is left of each document: sizes, removed bytes and spans, and a digest of the rest."""
    rows = documents.select(F.xxhash64(documents[doc_id], documents[text]).alias("document"), documents[doc_id].alias("doc_id"), documents[text].alias("text"))
    joined = rows.join(repeats(documents, doc_id=doc_id, text=text, crowd=crowd), "document", "left").select("doc_id", "text", "places")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
