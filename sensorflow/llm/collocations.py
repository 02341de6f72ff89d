"""Phrases of two or three words that occur together far more often than by chance.

For every language, phrases are counted within pieces of text: punctuation and line
ends close a piece. A phrase's score is ``floor(10**6 * a * a / (l * r))``, with its own
count ``a`` and the counts of the two parts it is cut into; the lowest-scoring cut counts.

1. Tasks sort the phrases of a million words at a time and build a weighted
   acyclic automaton from them: a state for every pair of words, holding the pair's
   count, and an arc for every word that follows it, holding the count of the three.
2. Automata are cut into ranges of prefixes (by the hash of the pair), so that one
   word before very many others doesn't fill a range. A task unites the automata of
   a range and adds their weights. The number of ranges follows the number of words.
3. Frequent phrases of the united automata are composed with the frequent words and
   pairs, which gives the counts of their parts. A part occurs at least as often as
   the whole, so nothing that is needed is missing there.

Words are compared by 64-bit hashes. Counts up to 10**12 give exact scores.

Odd inputs: NULL, empty and blank texts have no phrases. A NULL language counts as
``und``. Repeated rows count each time. Very long texts are cut between pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.store import small_side, stored
from sensorflow.llm.text import BLOCK_BYTES, Block, find_words, mix, span_hashes, text_blocks

MIN_COUNT = 10
# A phrase is dropped if a longer one has this percentage of its count.
ABSORBED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
SCORE_SCALE = 1_000_000
# Words in one automaton before it is cut and sent, and in one range of united automata.
WORDS_PER_AUTOMATON, WORDS_PER_RANGE, LEAST_RANGES = 1_000_000, 4_000_000, 64

STATE = np.dtype([("first", "u8"), ("second", "u8"), ("count", "i8"), ("arcs", "i4")])
ARC = np.dtype([("third", "u8"), ("count", "i8")])

# Bytes that close a piece become newlines; the space and the tab only part words.
_PIECES = np.arange(256, dtype=np.uint8)
_PIECES[list(b".,;:!?\n\v\f\r")] = 10


def _blocks(column: pa.Array) -> Iterator[Block]:
    """Lower-case texts with a newline at the end of each piece, in blocks of bounded size."""
    for block in text_blocks(column, lower=True):
        data = _PIECES[block.data]
        if len(data) <= 2 * BLOCK_BYTES:
            yield Block(block.first_row, data, block.offsets)
            continue
        ends = np.flatnonzero(data == 10) + 1
        chosen = np.searchsorted(ends, np.arange(BLOCK_BYTES, len(data), BLOCK_BYTES))
        bounds = np.unique(np.concatenate([[0], ends[chosen[chosen < len(ends)]], [len(data)]]))
        for first, last in zip(bounds, bounds[1:]):
            yield Block(block.first_row, data[first:last], np.array([0, last - first]))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Block]]:
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            for block in _blocks(batch.column("text").filter(pc.equal(languages.indices, code))):
                yield language, block


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words with their counts, and a NULL word with the number of all."""
    for language, block in _by_language(batches):
        words = find_words(block)
        hashes, first, counts = np.unique(span_hashes(block.data, words.starts, words.ends), return_index=True, return_counts=True)
        text = block.data.tobytes()
        found = [text[start:end].decode() for start, end in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        columns = [pa.array([language] * (len(found) + 1)), pa.array([*found, None], pa.string())]
        columns += [pa.array(np.append(hashes, np.uint64(0)).view(np.int64)), pa.array(np.append(counts, len(words.starts)))]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "hash", "count"])


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C13) + second)


def automaton(words: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States and arcs for a sequence of word hashes; phrases never reach into another piece."""
    pairs = np.flatnonzero(pieces[:-1] == pieces[1:])
    states = np.zeros(len(pairs), STATE)
    states["first"], states["second"], states["count"] = words[pairs], words[pairs + 1], 1
    triples = np.flatnonzero(pieces[:-2] == pieces[2:])
    arcs = np.zeros(len(triples), ARC)
    arcs["third"], arcs["count"] = words[triples + 2], 1
    return united(states, arcs, _pair_key(words[triples], words[triples + 1]))


def united(states: np.ndarray, arcs: np.ndarray, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One automaton of states and arcs in any order, with the weights of equal ones added.

    ``prefixes`` has the pair key of each arc's state. States are sorted by that key.
    """
    keys = _pair_key(states["first"], states["second"])
    order = np.lexsort((states["second"], keys))
    keys, ordered = keys[order], states[order]
    new = np.ones(len(ordered), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (ordered["second"][1:] != ordered["second"][:-1])
    starts = np.flatnonzero(new)
    out = ordered[starts]
    out["count"] = np.add.reduceat(ordered["count"], starts) if len(starts) else 0

    order = np.lexsort((arcs["third"], prefixes))
    prefixes, followed = prefixes[order], arcs[order]
    new = np.ones(len(followed), bool)
    new[1:] = (prefixes[1:] != prefixes[:-1]) | (followed["third"][1:] != followed["third"][:-1])
    ends = np.flatnonzero(new)
    kept = followed[ends]
    kept["count"] = np.add.reduceat(followed["count"], ends) if len(ends) else 0
    out["arcs"] = np.diff(np.searchsorted(prefixes[ends], np.append(keys[starts], np.uint64(0xFFFFFFFFFFFFFFFF))))
    return out, kept


def _send(language: str, words: np.ndarray, pieces: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """One automaton, cut into ranges of prefixes."""
    states, arcs = automaton(words, pieces)
    place = (_pair_key(states["first"], states["second"]) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    cuts = np.searchsorted(place, np.arange(ranges + 1))
    arc_cuts = np.concatenate([[0], np.cumsum(states["arcs"])])[cuts]
    filled = np.flatnonzero(np.diff(cuts))
    columns = [pa.array([language] * len(filled), pa.string()), pa.array(filled)]
    columns += [pa.array([rows[own[at] : own[at + 1]].tobytes() for at in filled], pa.binary()) for rows, own in ((states, cuts), (arcs, arc_cuts))]
    yield pa.RecordBatch.from_arrays(columns, names=["lang", "range", "states", "arcs"])


def _automata(batches: Iterator[pa.RecordBatch], ranges: int, most_words: int) -> Iterator[pa.RecordBatch]:
    waiting: dict[str, list] = {}
    size = pieces = 0

    def flush():
        for language, parts in waiting.items():
            yield from _send(language, *(np.concatenate(column) for column in zip(*parts)), ranges)
        waiting.clear()

    for language, block in _by_language(batches):
        words = find_words(block)
        closed = np.cumsum(block.data == 10)
        own = pieces + closed[words.starts] + words.row_of() if len(words.starts) else closed[:0]
        waiting.setdefault(language, []).append((span_hashes(block.data, words.starts, words.ends), own))
        pieces += int(closed[-1]) + block.rows + 1 if len(closed) else 1
        size += len(own)
        if size >= most_words:
            yield from flush()
            size = 0
    yield from flush()


def _unite_range(key: tuple, table: pa.Table, min_count: int) -> pa.Table:
    """Frequent phrases of one range of prefixes, from all its automata."""
    states, arcs = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in (("states", STATE), ("arcs", ARC)))
    prefixes = np.repeat(_pair_key(states["first"], states["second"]), states["arcs"])
    states, arcs = united(states, arcs, prefixes)
    owner = np.repeat(np.arange(len(states)), states["arcs"])
    pairs, triples = np.flatnonzero(states["count"] >= min_count), np.flatnonzero(arcs["count"] >= min_count)
    of = np.concatenate([pairs, owner[triples]])
    third = pa.array(np.concatenate([np.zeros(len(pairs), np.uint64), arcs["third"][triples]]).view(np.int64), mask=np.arange(len(of)) < len(pairs))
    columns = [pa.array([key[0].as_py()] * len(of), pa.string())]
    columns += [pa.array(np.ascontiguousarray(states[name][of]).view(np.int64)) for name in ("first", "second")]
    columns += [third, pa.array(np.concatenate([states["count"][pairs], arcs["count"][triples]]))]
    return pa.Table.from_arrays(columns, names=["lang", "first", "second", "third", "a"])


def score(a: str, left: str, right: str) -> Column:
    """``floor(10**6 * a * a / (left * right))`` in exact decimals."""
    a, left, right = (f"cast({name} as decimal(13, 0))" for name in (a, left, right))
    return F.expr(f"({SCORE_SCALE}BD * {a} * {a}) div ({left} * {right})")


def collocations(
    documents: DataFrame, *, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, limit: int = PHRASES_PER_LANGUAGE,
    words_per_automaton: int = WORDS_PER_AUTOMATON,
) -> DataFrame:
    """The best phrases of every language: ``lang``, ``rank`` from 1, ``phrase``, its count
    ``a``, the counts ``l`` and ``r`` of its parts, the language's words ``n`` and ``score``."""
    texts = documents.select(F.coalesce(documents[lang].cast("string"), F.lit("und")).alias("lang"), documents[text].alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, word string, hash long, count long")
    words = words.groupBy("lang", "word", "hash").agg(F.sum("count").alias("count"))
    words = stored(words.where((F.col("count") >= min_count) | F.col("word").isNull()), "frequent-words")
    sizes = words.where("word is null").select("lang", F.col("count").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0

    ranges = LEAST_RANGES + total // WORDS_PER_RANGE
    automata = texts.mapInArrow(partial(_automata, ranges=ranges, most_words=words_per_automaton), "lang string, range long, states binary, arcs binary")
    unite = lambda key, table: _unite_range(key, table, min_count)
    phrases = automata.groupBy("lang", "range").applyInArrow(unite, "lang string, first long, second long, third long, a long")
    phrases = stored(phrases, "frequent-phrases")

    counts = small_side(stored(words.where("word is not null").select("lang", "hash", "count"), "word-counts"))
    word = lambda name, count: counts.select("lang", F.col("hash").alias(name), F.col("count").alias(count))
    pairs = phrases.where("third is null").drop("third")
    pair = lambda first, second, count: pairs.select("lang", F.col("first").alias(first), F.col("second").alias(second), F.col("a").alias(count))
    triples = phrases.where("third is not null")
    triples = triples.join(word("first", "l1"), ["lang", "first"]).join(word("third", "r2"), ["lang", "third"])
    triples = triples.join(pair("second", "third", "r1"), ["lang", "second", "third"]).join(pair("first", "second", "l2"), ["lang", "first", "second"])
    triples = triples.withColumns({"s1": score("a", "l1", "r1"), "s2": score("a", "l2", "r2")})
    lower = lambda one, two: F.when(F.col("s1") <= F.col("s2"), F.col(one)).otherwise(F.col(two))
    triples = triples.select("lang", "first", "second", "third", "a", lower("l1", "l2").alias("l"), lower("r1", "r2").alias("r"), F.least("s1", "s2").alias("score"))

    inside = triples.select("lang", "first", "second", "a").union(triples.select("lang", "second", "third", "a"))
    inside = inside.groupBy("lang", "first", "second").agg(F.max("a").alias("longer"))
    pairs = pairs.join(inside, ["lang", "first", "second"], "left")
    pairs = pairs.where(F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a")))
    pairs = pairs.join(word("first", "l"), ["lang", "first"]).join(word("second", "r"), ["lang", "second"])
    pairs = pairs.select("lang", "first", "second", F.lit(None).cast("long").alias("third"), "a", "l", "r", score("a", "l", "r").alias("score"))

    # Phrases are spelled out only once few are left; those that tie for the last place stay till then.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    chosen = stored(pairs.union(triples).withColumn("place", F.rank().over(best)).where(F.col("place") <= limit).drop("place"), "best-phrases")
    for name in ("first", "second", "third"):
        spelled = words.where("word is not null").select("lang", F.col("hash").alias(name), F.col("word").alias(f"{name}_word"))
        chosen = chosen.join(spelled, ["lang", name], "left")
    chosen = chosen.withColumn("phrase", F.concat_ws(" ", "first_word", "second_word", "third_word"))
    placed = chosen.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return placed.where(F.col("rank") <= limit).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
