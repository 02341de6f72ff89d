"""Scoring texts with a byte-level context-tree model, next to a word-frequency baseline.

The model predicts each byte from the bytes before it. A byte is eight binary
decisions. For every context of up to five bytes, and for every decision, the
Krichevsky-Trofimov estimate gives a probability from the training counts.
Context-tree weighting mixes the estimates of all depths: a context's weight is
the share that its own estimate has in the evidence, against the product of the
longer contexts below it.

The tree holds every context of the training texts. It is a table of all six-byte
sequences, each a context of five bytes and the byte after it, dealt out by the
three bytes of the context nearest to that byte. A task has whole subtrees, then,
and only contexts of up to two bytes, whose number is bounded, are mixed on the
driver. Sequences of the texts to score are in the table too, with the training
count 0 if they are new, so each gets its probability there. Texts take those of
frequent sequences from a broadcast and those of all others by a join. The text
ends with a byte of its own.

Odd inputs: NULL texts count as empty and score the end of the text only.
Repeated rows are scored once each. With no training text every byte has
probability 1/256.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.store import stored
from sensorflow.llm.text import Block, find_words, row_sums, span_hashes, text_blocks

DEPTH = 5
TOP = 2  # contexts of up to so many bytes are mixed on the driver
FREQUENT_SEQUENCES = 1 << 21
FREQUENT_WORDS = 200_000
SMOOTHING = 0.1
END_WORD = 1
END_BYTE = 0
_GATHERED = 1 << 22
_MIXED = 1 << 18


def sequences(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each text's end: the byte with those before it, as one number; and row bounds.

    Before a text begins, bytes are 0.
    """
    bounds = block.offsets + np.arange(block.rows + 1)
    data = np.full(len(block.data) + block.rows, END_BYTE, np.uint8)
    inside = np.ones(len(data), bool)
    inside[bounds[1:] - 1] = False
    data[inside] = block.data
    age = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = data.astype(np.int64)
    for back in range(1, DEPTH + 1):
        earlier = np.zeros(len(data), np.int64)
        earlier[back:] = data[:-back] if len(data) > back else 0
        earlier[age < back] = 0
        keys |= earlier << (8 * back)
    return keys, bounds


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch], parts, lower: bool) -> Iterator[pa.RecordBatch]:
    """Counts of the numbers that ``parts`` finds in each block, summed within the task as far as memory allows."""
    keys, counts, held = [], [], 0

    def emit() -> pa.RecordBatch:
        found = _summed(np.concatenate(keys), np.concatenate(counts))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["key", "count"])

    for batch in batches:
        for block in text_blocks(batch.column("text"), lower=lower):
            own = _summed(own := parts(block), np.ones(len(own), np.int64))
            keys.append(own[0])
            counts.append(own[1])
            held += len(own[0])
            if held > _GATHERED:
                merged = _summed(np.concatenate(keys), np.concatenate(counts))
                keys, counts, held = [merged[0]], [merged[1]], len(merged[0])
                if held > _GATHERED // 2:
                    yield emit()
                    keys, counts, held = [], [], 0
    if held:
        yield emit()


def word_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash and a last word that stands for the end of the text; and row bounds."""
    words = find_words(block)
    bounds = words.rows + np.arange(block.rows + 1)
    keys = np.full(len(words.starts) + block.rows, END_WORD, np.int64)
    inside = np.ones(len(keys), bool)
    inside[bounds[1:] - 1] = False
    keys[inside] = span_hashes(block.data, words.starts, words.ends).view(np.int64)
    return keys, bounds


def _task_counts(texts: DataFrame, parts, lower: bool = True) -> DataFrame:
    return texts.mapInArrow(partial(_count, parts=lambda block: parts(block)[0], lower=lower), "key long, count long")


def counted(texts: DataFrame, parts, *, lower: bool = True) -> DataFrame:
    """``key`` and ``count`` over all texts, in lower case if asked."""
    return _task_counts(texts, parts, lower).groupBy("key").agg(F.sum("count").alias("count"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series after a shift."""
    shift = np.zeros(x.shape)
    for k in range(6):
        shift += np.log(x + k)
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


@dataclass
class Subtrees:
    """Contexts of neighbouring depths with the bytes that follow them, from the shallowest depth to the deepest."""

    values: list[np.ndarray]  # by depth: context and next byte as one number, ascending
    counts: list[np.ndarray]
    parents: list[np.ndarray]  # by depth: the place of each value, without its earliest byte, one depth above

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray, deepest: int, shallowest: int) -> Subtrees:
        """``values`` are different and ascending, with contexts of the deepest depth."""
        tree = cls([values], [counts.astype(np.float64)], [])
        for depth in range(deepest - 1, shallowest - 1, -1):
            shorter, parents = np.unique(tree.values[0] & _bytes(depth + 1), return_inverse=True)
            tree.counts.insert(0, np.bincount(parents, tree.counts[0], len(shorter)))
            tree.values.insert(0, shorter)
            tree.parents.insert(0, parents)
        return tree


def _bytes(number: int) -> int:
    return (1 << (8 * number)) - 1


class Decisions:
    """The decisions on one bit of the next byte: one for each context and each beginning of the byte after it."""

    def __init__(self, tree: Subtrees, level: int, below: np.ndarray | None = None):
        """``below`` is the log evidence of the contexts under the deepest ones, by decision; without it these are leaves."""
        self.names, self.number, self.parents, self.share, self.estimate = [], [], [], [], []
        first = []
        for values in tree.values:
            names = values >> (8 - level)
            new = np.concatenate([[True], names[1:] != names[:-1]])[: len(names)]
            first.append(np.flatnonzero(new))
            self.names.append(names[new])
            self.number.append(np.cumsum(new) - 1)
        for depth in range(len(tree.values) - 1, -1, -1):
            size, number, counts = len(first[depth]), self.number[depth], tree.counts[depth]
            total, ones = np.bincount(number, counts, size), np.bincount(number, counts * (tree.values[depth] >> (7 - level) & 1), size)
            evidence = _log_gamma(total - ones + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(total + 1)
            share = np.ones(size)
            if below is not None:
                # The weighted evidence is half the own estimate's and half the product of those below.
                mixed = np.logaddexp(evidence, below) - np.log(2)
                share, evidence = np.exp(evidence - np.log(2) - mixed), mixed
            self.share.insert(0, share)
            self.estimate.insert(0, (ones + 0.5) / (total + 1))
            self.evidence = evidence  # in the end, of the shallowest depth
            if depth:
                parents = self.number[depth - 1][tree.parents[depth - 1][first[depth]]]
                self.parents.insert(0, parents)
                below = np.bincount(parents, evidence, len(first[depth - 1]))

    def chances(self, chance: np.ndarray | float = 0.0, left: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """For the deepest decisions: the probability of a 1 as far as mixed, and the share left to longer contexts.

        Going down, each context's estimate takes its share of what the shorter ones leave.
        """
        for depth, (share, estimate) in enumerate(zip(self.share, self.estimate, strict=True)):
            if depth:
                chance, left = chance[self.parents[depth - 1]], left[self.parents[depth - 1]]
            chance, left = chance + left * share * estimate, left * (1 - share)
        return chance, left


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[Subtrees]:
    """Whole subtrees under the top, from sequences sorted by ``subtree``."""

    def tree(rows: pa.Table) -> Subtrees:
        keys = rows.column("key").to_numpy()
        order = np.argsort(keys)
        return Subtrees.of(keys[order], rows.column("count").to_numpy()[order], DEPTH, TOP + 1)

    held, size, enough = [], 0, _MIXED
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size > enough:
            rows = pa.Table.from_batches(held)
            subtree = rows.column("subtree").to_numpy()
            cut = int(np.searchsorted(subtree, subtree[-1]))
            if cut:
                yield tree(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
            size -= cut
            enough = max(_MIXED, 2 * size)
    if size:
        yield tree(pa.Table.from_batches(held))


def _named(names: np.ndarray, level: int) -> np.ndarray:
    """Decisions of the top's deepest contexts as numbers that differ between levels too."""
    return names | level << 32


def _subtree_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The log evidence of subtrees, for the decisions of the contexts above them."""
    for tree in _subtrees(batches):
        for level in range(8):
            decisions = Decisions(tree, level)
            above, place = np.unique(decisions.names[0] & (_bytes(TOP + 1) >> (8 - level)), return_inverse=True)
            sums = np.bincount(place, decisions.evidence, len(above))
            yield pa.RecordBatch.from_arrays([pa.array(_named(above, level)), pa.array(sums)], names=["decision", "evidence"])


def _sequence_scores(batches: Iterator[pa.RecordBatch], top) -> Iterator[pa.RecordBatch]:
    names, chances, left = top.value
    for tree in _subtrees(batches):
        score = np.zeros(len(tree.values[-1]))
        for level in range(8):
            decisions = Decisions(tree, level)
            above = np.searchsorted(names, _named(decisions.names[0] & (_bytes(TOP + 1) >> (8 - level)), level))
            one = decisions.chances(chances[above], left[above])[0][decisions.number[-1]]
            score += np.log10(np.clip(np.where(tree.values[-1] >> (7 - level) & 1, one, 1 - one), 1e-15, 1))
        yield pa.RecordBatch.from_arrays([pa.array(tree.values[-1]), pa.array(score)], names=["key", "score"])


def sequence_scores(learned: DataFrame, others: DataFrame) -> DataFrame:
    """``key``, ``seen`` and ``score`` of all sequences in both tables' texts.

    The score is the log10 probability of the last byte after the others, by the
    context tree of the ``learned`` texts. ``seen`` counts the sequence in both.
    """
    counts = _task_counts(learned, sequences).withColumn("seen", F.col("count"))
    counts = counts.union(_task_counts(others, sequences).select("key", F.lit(0).cast("long"), "count"))
    table = stored(counts.groupBy("key").agg(F.sum("count").alias("count"), F.sum("seen").alias("seen")), "byte-sequences")
    subtree = F.shiftright("key", 8).bitwiseAND(F.lit(_bytes(TOP + 1)))
    dealt = table.select("key", "count", subtree.alias("subtree")).repartition("subtree").sortWithinPartitions("subtree")

    below = dealt.mapInArrow(_subtree_evidence, "decision long, evidence double").groupBy("decision").agg(F.sum("evidence").alias("evidence")).toArrow().sort_by("decision")
    names, evidence = below.column("decision").to_numpy(), below.column("evidence").to_numpy()
    short = table.groupBy(F.col("key").bitwiseAND(F.lit(_bytes(TOP + 1))).alias("value")).agg(F.sum("count").alias("count")).toArrow().sort_by("value")
    tree = Subtrees.of(short.column("value").to_numpy(), short.column("count").to_numpy(), TOP, 0)
    # Decisions are in the order of their names within a level, and levels follow each other.
    chances, left = [], []
    for level in range(8):
        own = slice(*np.searchsorted(names, [level << 32, (level + 1) << 32]))
        found = Decisions(tree, level, evidence[own]).chances()
        chances.append(found[0])
        left.append(found[1])
    top = table.sparkSession.sparkContext.broadcast((names, np.concatenate(chances), np.concatenate(left)))
    scored = dealt.mapInArrow(partial(_sequence_scores, top=top), "key long, score double")
    return stored(scored.join(table.select("key", "seen"), "key"), "sequence-scores")


def most_seen(table: DataFrame, rows: int) -> DataFrame:
    """The rows with the greatest ``seen``, about as many as asked but never more."""
    size = F.floor(F.log2("seen") * 8)
    classes = sorted(table.groupBy(size.alias("size")).count().collect(), reverse=True)
    least, total = None, 0
    for found, count in classes:
        total += count
        if total > rows:
            break
        least = found
    return table.where(size >= least if least is not None else F.lit(False))


def _lists(values: np.ndarray, chosen: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The chosen values of each row."""
    ends = np.concatenate([[0], np.cumsum(row_sums(chosen, bounds))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[chosen]))


def _score(batches: Iterator[pa.RecordBatch], scored, frequent, total: float) -> Iterator[pa.RecordBatch]:
    (scored_keys, key_scores), (known, logs) = scored.value, frequent.value
    for batch in batches:
        for block in text_blocks(batch.column("text"), lower=True):
            keys, bounds = sequences(block)
            at = np.minimum(np.searchsorted(scored_keys, keys), max(len(scored_keys) - 1, 0))
            found = scored_keys[at] == keys if len(scored_keys) else np.zeros(len(keys), bool)
            score = np.zeros(len(keys))
            score[found] = key_scores[at[found]]
            words, word_bounds = word_keys(block)
            at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
            common = known[at] == words if len(known) else np.zeros(len(words), bool)
            base = np.zeros(len(words))
            base[common] = logs[at[common]] - total
            columns = [batch.column("row").slice(block.first_row, block.rows), pa.array(np.diff(word_bounds))]
            columns += [pa.array(row_sums(common, word_bounds)), pa.array(row_sums(base, word_bounds)), pa.array(row_sums(score, bounds))]
            columns += [_lists(words, ~common, word_bounds), _lists(keys, ~found, bounds)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "n_tokens", "n_common", "common_score", "frequent_score", "rare", "rare_sequences"])


def scores(documents: DataFrame, training: Column, *, text: str = "text", carry: list[str] | None = None, frequent_sequences: int = FREQUENT_SEQUENCES) -> DataFrame:
    """Log10 probabilities of each text, by a model of the rows where ``training`` is true.

    Returns ``row`` (a struct of the carried columns), ``n_tokens``, ``n_known``
    (in the training texts), ``train_tokens``, ``base_score`` from word
    frequencies and ``score`` from the context tree.
    """
    spark = documents.sparkSession
    learned = documents.where(training).select(documents[text].alias("text"))
    words = stored(counted(learned, word_keys), "word-counts")
    train_tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total = float(np.log10(train_tokens + SMOOTHING * (distinct + 1)))
    # Most words of a text are frequent ones, which every task knows; the others are joined.
    frequent = words.orderBy(F.desc("count"), "key").limit(FREQUENT_WORDS).toPandas().sort_values("key")
    known = spark.sparkContext.broadcast((frequent["key"].to_numpy(np.int64), np.log10(frequent["count"].to_numpy(float) + SMOOTHING)))
    others = documents.where(~F.coalesce(training, F.lit(False))).select(documents[text].alias("text"))
    byte_scores = sequence_scores(learned, others)
    often = most_seen(byte_scores, frequent_sequences).select("key", "score").toArrow().sort_by("key")
    often = spark.sparkContext.broadcast((often.column("key").to_numpy(), often.column("score").to_numpy()))

    rows = documents.select(F.struct(*[documents[c] for c in carry or documents.columns]).alias("row"), documents[text].alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, n_common long, common_score double, frequent_score double, rare array<long>, rare_sequences array<long>"
    scored = rows.mapInArrow(partial(_score, scored=often, frequent=known, total=total), schema)
    scored = stored(scored.select(F.monotonically_increasing_id().alias("number"), "*"), "scored-texts")

    rare = scored.select("number", F.explode("rare").alias("key")).join(words, "key", "left")
    rare = rare.groupBy("number").agg(F.count("count").alias("n_rare"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING) - total).alias("rare_score"))
    seldom = scored.select("number", F.explode("rare_sequences").alias("key")).join(byte_scores, "key")
    seldom = seldom.groupBy("number").agg(F.sum("score").alias("seldom_score"))
    return scored.drop("rare", "rare_sequences").join(rare, "number", "left").join(seldom, "number", "left").select(
        "row",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("frequent_score") + F.coalesce("seldom_score", F.lit(0.0))).alias("score"),
    )
