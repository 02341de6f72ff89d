"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Features of the line and of its neighbours say how
likely each is, and a transition table says how labels follow each other. The
forward-backward algorithm gives each line's probability of being good; a
document's quality is their mean, weighted by line length.

Training labels are for whole documents, so each line learns its document's
label. At most ``sample`` labelled documents are used for the fit, chosen by a
hash; everything else scores all documents whole.

Odd inputs: NULL, empty and blank texts count as one empty line. Labels that are
NULL are not used. Without both labels every document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.llm.text import Block, find_lines, find_words, mix, row_sums, seen_before, span_hashes, span_sums, text_blocks

SAMPLE = 6000
# Longer documents are cut into chains of this many lines for the fit alone.
CHAIN = 64
STEPS = 150
PENALTY = 1e-3

_KINDS = np.zeros((256, 7), np.float32)
for _kind, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b"#*$%&<>", b"|", b"!?", b".,;:")):
    _KINDS[list(_bytes), _kind] = 1


@dataclass
class Lines:
    """Features and length of each line; row ``i`` has lines ``rows[i]`` to ``rows[i + 1]``."""

    features: np.ndarray
    length: np.ndarray
    rows: np.ndarray


def line_features(block: Block) -> Lines:
    words = find_words(block)
    begins, ends, first, last, row = find_lines(block, words)
    empty = np.setdiff1d(np.arange(block.rows), row)
    length = (ends - begins).astype(float)
    shares = [span_sums(block.data, kind, begins, ends) / length for kind in _KINDS.T]
    again = seen_before(span_hashes(block.data, begins, ends) ^ mix(row.astype(np.uint64) + np.uint64(1)))
    n_words = last - first
    # A word right after itself.
    hashes = span_hashes(block.data, words.starts, words.ends)
    double = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])[: len(hashes) + 1]
    doubled = (double[last] - double[first + 1]) / n_words
    own = np.stack([*shares, again, doubled, np.log1p(n_words), np.log1p(length / np.maximum(n_words, 1))], 1)

    own = np.concatenate([own, np.zeros((len(empty), own.shape[1]))])
    row, length = np.concatenate([row, empty]), np.concatenate([length, np.ones(len(empty))])
    order = np.argsort(row, kind="stable")
    own, row, length = own[order], row[order], length[order]
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (row[1:] == row[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    features = np.concatenate([own, before, after, np.ones((len(own), 1))], 1)
    return Lines(features, length, np.searchsorted(row, np.arange(block.rows + 1)))


def marginals(odds: np.ndarray, rows: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probabilities (bad, good), and the expected transitions between labels.

    ``odds`` are log odds of good against bad; all chains advance together.
    """
    good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    own, follow = np.stack([1 - good, good], 1), np.exp(transitions)
    counts = np.diff(rows)
    order = np.argsort(-counts, kind="stable")
    starts, counts = rows[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(1, counts[0] + 1 if len(counts) else 1), "right")
    forward, backward = own.copy(), np.ones_like(own)
    for at, n in enumerate(active[1:], 1):
        here = starts[:n] + at
        forward[here] *= forward[here - 1] @ follow
        forward[here] /= forward[here].sum(1, keepdims=True)
    for at in range(len(active) - 1, 0, -1):
        here = starts[: active[at]] + at
        message = (own[here] * backward[here]) @ follow.T
        backward[here - 1] = message / message.sum(1, keepdims=True)
    both = forward * backward
    both /= both.sum(1, keepdims=True)
    inner = np.ones(len(own), bool)
    inner[rows[:-1]] = False
    here = np.flatnonzero(inner)
    pairs = forward[here - 1][:, :, None] * follow * (own[here] * backward[here])[:, None, :]
    return both, (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class LineModel:
    weights: np.ndarray
    transitions: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    def document_scores(self, lines: Lines) -> np.ndarray:
        """Length-weighted share of good lines, set so that 0.5 divides the labels best."""
        good = marginals(lines.features @ self.weights, lines.rows, self.transitions)[0][:, 1]
        share = np.clip(row_sums(good * lines.length, lines.rows) / row_sums(lines.length, lines.rows), 1e-6, 1 - 1e-6)
        slope, shift = self.scale
        return 1 / (1 + np.exp(-(slope * np.log(share / (1 - share)) + shift)))

    @classmethod
    def fit(cls, lines: Lines, labels: np.ndarray) -> LineModel:
        """Gradient ascent (Adam) on the likelihood of the labels; both labels weigh the same."""
        size = lines.features.shape[1]
        model = cls(np.zeros(size), np.zeros((2, 2)))  # scores 0.5
        if len(np.unique(labels)) < 2:
            return model
        counts = np.diff(lines.rows)
        cuts = np.concatenate([np.arange(a, b, CHAIN) for a, b in zip(lines.rows[:-1], lines.rows[1:], strict=True)])
        chains = np.append(cuts, lines.rows[-1])
        label = np.repeat(labels, counts).astype(int)
        spread = lines.features.std(0) + 1e-3
        scaled = lines.features / spread
        weigh = (0.5 / np.bincount(label, minlength=2))[label] * len(label)
        inner = np.ones(len(label), bool)
        inner[chains[:-1]] = False
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[inner], label[inner]), 1)
        values, mean, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
        for step in range(1, STEPS + 1):
            both, expected = marginals(scaled @ values[:size], chains, values[size:].reshape(2, 2))
            slope = np.concatenate([scaled.T @ ((label - both[:, 1]) * weigh), (seen - expected).ravel()]) / len(label) - PENALTY * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            values += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        model = cls(values[:size] / spread, values[size:].reshape(2, 2))

        # The divide between the labels, by Newton's method on one slope and shift.
        score = model.document_scores(lines)
        inputs = np.stack([np.log(score / (1 - score)), np.ones(len(score))], 1)
        solution = np.zeros(2)
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(inputs @ solution, -30, 30)))
            curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2)
            solution += np.linalg.solve(curve, inputs.T @ (labels - chance) - 1e-2 * solution)
        model.scale = (max(solution[0], 1e-3), solution[1])
        return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            lines = line_features(block)
            flat = pa.array(lines.features.reshape(-1))
            bounds = pa.array((lines.rows * lines.features.shape[1]).astype(np.int32))
            lengths = pa.ListArray.from_arrays(pa.array(lines.rows.astype(np.int32)), pa.array(lines.length))
            columns = [batch.column("label").slice(block.first_row, block.rows), pa.ListArray.from_arrays(bounds, flat), lengths]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "features", "length"])


def fit(labelled: DataFrame) -> LineModel:
    """A model of the ``text`` and ``label`` (0 or 1) columns; the caller bounds the number of rows."""
    found = labelled.mapInArrow(_features, "label int, features array<double>, length array<double>").toArrow()
    if found.num_rows == 0:
        return LineModel(np.zeros(3 * (_KINDS.shape[1] + 4) + 1), np.zeros((2, 2)))
    length = found.column("length").combine_chunks()
    features = found.column("features").combine_chunks().flatten().to_numpy().reshape(len(length.flatten()), -1)
    rows = np.concatenate([[0], np.cumsum(length.value_lengths().to_numpy())])
    return LineModel.fit(Lines(features, length.flatten().to_numpy(), rows), found.column("label").to_numpy().astype(float))


def labelled_sample(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """Texts of at most ``sample`` labelled ids, half of them for each label as far as there are enough."""
    known = labels.where(labels[label].isNotNull() & labels[doc_id].isNotNull()).select(labels[doc_id].alias("id"), labels[label].cast("int").alias("label"))
    by_hash = lambda rows: rows.orderBy(F.xxhash64("id"), "id").limit(sample // 2)
    chosen = by_hash(known.where("label = 1")).union(by_hash(known.where("label = 0"))).dropDuplicates(["id"])
    return documents.join(F.broadcast(chosen), documents[doc_id] == F.col("id")).select(documents[text].alias("text"), "label").limit(2 * sample)


def scored(documents: DataFrame, model: LineModel, *, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the carried columns, all by default) and ``score`` from 0 (bad) to 1 (good)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                scores = pa.array(shared.value.document_scores(line_features(block)))
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(block.first_row, block.rows), scores], names=["row", "score"])

    rows = documents.select(F.struct(*[documents[c] for c in carry or documents.columns]).alias("row"), documents[text].alias("text"))
    return rows.mapInArrow(score, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
