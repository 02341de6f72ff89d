"""Similarity join of documents on word n-grams, exact for every pair.

Two documents are linked if their sets of n-grams have a Jaccard similarity of 0.9 or
more. The result names each document's group: everything reachable by links.

1. Documents with the same set form one class. A class's set is cut by hash into a few
   parts more than two similar sets can have differences, so similar classes agree
   in at least one whole part. Classes that agree nowhere are never compared.
2. Classes that share a part are compared with the most central one among them.
   The links found partition similar documents into groups of up to 64 classes.
3. The token-group matrix holds the union of n-grams of every group. What a query
   shares with the union bounds its similarity to each member. Before that, the
   numbers of n-grams that a query and a group share with anything at all give a
   bound that needs no sets.
4. Only groups that are not linked with the query yet and whose bound reaches the
   threshold are opened, and their members compared on full sets.

Copies and large families of near copies therefore cost about one comparison each,
not one per pair.

Odd inputs: NULL, empty and blank texts have an empty set and are linked with
nothing. A text with fewer words than an n-gram is one n-gram. Repeated rows are
copies. NULL ids are never the smallest id of a group. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.components import components
from sensorflow.llm.near_duplicates import set_keys, shingle_sets
from sensorflow.llm.store import small_side, stored
from sensorflow.llm.text import mix, text_blocks

WORDS_PER_NGRAM = 3
MIN_PERCENT = 90
CLASSES_PER_GROUP = 64


def size_steps(percent: int) -> np.ndarray:
    """Bounds of size ranges, each so wide that similar sets lie in the same or in neighbouring ones."""
    steps = [1]
    while steps[-1] < 1 << 31:
        steps.append(max(steps[-1] + 1, int(steps[-1] * (100 / percent) ** 3)))
    return np.array(steps)


def part_keys(ngrams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of each set, and where each set's begin.

    In a range of sizes up to ``top``, similar sets differ in at most
    ``2 * top * (100 - percent) / (100 + percent)`` n-grams. Each set is cut for its own
    range and, if it can be similar to a set of the next one, for that as well.
    """
    steps, sizes = size_steps(percent), np.diff(bounds)
    own = np.searchsorted(steps, sizes, "right") - 1
    keys, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in (0, 1):
        level = own + step
        differences = 2 * (steps[level + 1] - 1) * (100 - percent) // (100 + percent)
        # Without differences only equal sets are similar, and those are one class.
        cut = (differences > 0) & (sizes > 0) & ((step == 0) | (100 * sizes >= percent * steps[level]))
        spare = 1 + differences // 50
        parts = np.where(cut, differences + 1 + spare, 0)
        row = np.repeat(np.arange(len(sizes)), sizes)
        used = cut[row]
        row, values = row[used], ngrams[used]
        if len(row) == 0:
            continue
        # N-grams are sorted within a set, so each part is a run of them.
        part = ((values >> np.uint64(32)) * parts[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (part[1:] != part[:-1])))
        name = lambda level, part: mix((level.astype(np.uint64) << np.uint64(40)) + part.astype(np.uint64))
        keys.append(mix(np.add.reduceat(mix(values), starts) + name(level[row[starts]], part[starts])))
        rows.append(row[starts])
        # Empty parts say nothing, unless a set has so many that two sets may agree in those alone.
        empty = parts - np.bincount(row[starts], minlength=len(sizes))
        for at in np.flatnonzero(empty > spare):
            missing = np.setdiff1d(np.arange(parts[at]), part[starts][row[starts] == at])
            keys.append(mix(name(np.full(len(missing), level[at]), missing)))
            rows.append(np.full(len(missing), at))
    keys, rows = np.concatenate(keys), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return keys[order], np.searchsorted(rows[order], np.arange(len(sizes) + 1))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _cut(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text"), lower=True):
            ngrams, bounds = shingle_sets(block, size)
            columns = [batch.column(name).slice(block.first_row, block.rows) for name in ("doc_id", "text_key")]
            columns += [pa.array(np.diff(bounds)), pa.array(set_keys(ngrams, bounds)), _lists(*part_keys(ngrams, bounds, percent))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "class", "parts"])


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text"), lower=True):
            ngrams, bounds = shingle_sets(block, size)
            yield pa.RecordBatch.from_arrays([pa.array(set_keys(ngrams, bounds)), _lists(ngrams, bounds)], names=["class", "ngrams"])


def _similar(percent: int) -> Column:
    """Whether ``set_a`` and ``set_b`` reach the similarity."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return 100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)


def _reachable(shared: Column, size: str, least: str, percent: int) -> Column:
    """Whether a set of ``size`` can be similar to one of ``least`` or more n-grams if they have at most ``shared`` in common."""
    return 100 * shared >= percent * (F.col(size) + F.greatest(F.col(least) - shared, F.lit(0)))


def central_pairs(members: DataFrame) -> DataFrame:
    """``a`` and ``b``: each class with the most central classes that it shares a part with.

    The text that others were copied from shares parts with most of them.
    """
    crowd = members.groupBy("part").agg(F.count("*").alias("crowd"))
    company = members.join(crowd, "part").groupBy("class").agg(F.sum("crowd").alias("company"))
    ranked = members.join(company, "class")
    centers = ranked.groupBy("part").agg(F.max(F.struct("company", "class")).alias("center"))
    met = members.join(centers, "part").where(F.col("center.class") != F.col("class")).groupBy("class", "center").agg(F.count("*").alias("shared"))
    best = F.array_distinct(F.array(F.max("center")["class"], F.max(F.struct("shared", "center"))["center"]["class"]))
    return met.groupBy(F.col("class").alias("b")).agg(best.alias("a")).select(F.explode("a").alias("a"), "b")


def links_to_open_groups(members: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Links between classes of different components in ``found``, by the token-group matrix."""
    placed = members.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    spread = placed.groupBy("part", "component").agg(F.count("*").alias("rows")).groupBy("part")
    spread = spread.agg(F.max(F.struct("rows", "component"))["component"].alias("largest"), F.count("*").alias("apart")).where("apart > 1").drop("apart")
    placed = stored(placed.join(spread, "part"), "parts-of-several-groups")

    # N-grams that no other of these classes has are missing in every possible partner.
    classes = placed.select("class", "component").distinct()
    sets = sets.join(classes, "class")
    single = sets.select("class", F.explode("ngrams").alias("ngram")).groupBy("ngram").agg(F.count("*").alias("classes"), F.min("class").alias("class"))
    single = single.where("classes = 1").groupBy("class").agg(F.count("*").alias("own"))
    sets = sets.withColumn("size", F.size("ngrams")).join(single, "class", "left").withColumn("common", F.col("size") - F.coalesce("own", F.lit(0)))
    sets = sets.where(100 * F.col("common") >= percent * F.col("size"))

    crowds = sets.groupBy("component").agg(F.ceil(F.count("*") / CLASSES_PER_GROUP).alias("groups"))
    group = F.xxhash64("component", F.pmod(F.xxhash64("class"), F.col("groups"))).alias("group")
    sets = stored(sets.join(crowds, "component").select("class", "component", "ngrams", "size", "common", group), "sets-to-compare")
    union = F.array_distinct(F.flatten(F.collect_list("ngrams")))
    matrix = stored(sets.groupBy("group").agg(union.alias("union"), F.min("size").alias("least"), F.max("common").alias("most_common")), "token-group-matrix")

    placed = placed.join(sets.select("class", "group", "size", "common"), "class")
    queries = placed.where("component != largest").select("part", F.col("class").alias("query"), F.col("component").alias("own"), "size", "common")
    groups = placed.select("part", "group", "component", "largest").distinct().join(matrix.drop("union"), "group")
    once = (F.col("component") == F.col("largest")) | (F.col("own") < F.col("component"))
    possible = (F.col("own") != F.col("component")) & once & _reachable(F.least("common", "most_common"), "size", "least", percent)
    pairs = queries.join(groups, "part").where(possible).select("query", "group").distinct()

    # A member shares at most what the union shares, and has at least the smallest size.
    bound = _reachable(F.size(F.array_intersect("set_a", "union")), "size", "least", percent)
    query_sets = sets.select(F.col("class").alias("query"), F.col("ngrams").alias("set_a"), "size")
    qualifying = stored(pairs.join(query_sets, "query").join(matrix, "group").where(bound).select("query", "group"), "groups-to-open")
    opened = qualifying.join(sets.select("group", F.col("class").alias("b"), F.col("ngrams").alias("set_b")), "group").join(query_sets, "query")
    return opened.where(_similar(percent)).select(F.col("query").alias("a"), "b")


def linked_groups(
    documents: DataFrame, *, text: str = "text", doc_id: str = "doc_id", words_per_ngram: int = WORDS_PER_NGRAM, percent: int = MIN_PERCENT
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest id reachable by links."""
    texts = documents.select(documents[doc_id].alias("doc_id"), documents[text].alias("text"), F.xxhash64(documents[text]).alias("text_key"))
    kinds = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, class long, parts array<long>"
    cut = stored(texts.mapInArrow(partial(_cut, size=words_per_ngram, percent=percent), kinds), "cut-sets")
    classes = cut.where("n_shingles > 0").groupBy("class").agg(F.min("text_key").alias("text_key"))
    parts = cut.select("class", "text_key", "parts").join(classes, ["class", "text_key"]).select("class", F.explode("parts").alias("part"))
    shared = parts.groupBy("part").agg(F.min("class").alias("one"), F.max("class").alias("other")).where("one != other").select("part")
    members = stored(parts.join(shared, "part").distinct(), "shared-parts")

    wanted = stored(members.select("class").distinct().join(classes, "class").select("text_key"), "texts-to-compare")
    chosen = texts.join(small_side(wanted), "text_key", "left_semi").dropDuplicates(["text_key"]).select("text")
    sets = stored(chosen.mapInArrow(partial(_full_sets, size=words_per_ngram), "class long, ngrams array<long>"), "full-sets")

    side = lambda name: sets.select(F.col("class").alias(name), F.col("ngrams").alias(f"set_{name}"))
    links = stored(central_pairs(members).join(side("a"), "a").join(side("b"), "b").where(_similar(percent)).select("a", "b"), "links")
    links = links.union(links_to_open_groups(members, sets, components(links), percent))
    found = components(links).withColumnRenamed("node", "class")

    first = cut.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first"))
    first = first.join(found, "class", "left").withColumn("component", F.coalesce("component", "class"))
    named = first.join(first.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("class", "component_id")
    alone = F.col("n_shingles") == 0
    rows = cut.select("doc_id", "n_shingles", F.when(~alone, F.col("class")).alias("class")).join(named, "class", "left")
    return rows.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
