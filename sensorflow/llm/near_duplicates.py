"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of 0.8 or more. Groups are the connected components of these links.

1. Every document gets 160 registers. Each keeps the least hash of its shingles
   under one of 160 hash functions, compressed to the number of leading zeros (6
   bits) and the 8 bits after the first one.
2. Documents with the same shingle set are one class, so copies cost nothing more.
3. Registers are banded by fives; classes that agree in a band share a bucket. A
   pair at the threshold is missed with a chance of 3 in a million.
4. Each bucket has one class as its pivot, and each class is compared with the
   pivot it shares most bands with and with the most central one. That links a group of any size with as many
   comparisons as it has members. What is still apart afterwards is compared
   across the groups of the bucket, without pairs that differ in too many shingles
   which only one group has.
5. A pair is first estimated from its equal registers, corrected for chance
   collisions, and then confirmed on the full sets.

Odd inputs: NULL, empty and blank texts have an empty set and are linked with
nothing. A text with fewer words than a shingle is one shingle. Repeated rows are
copies like any others. NULL ids are never the smallest id of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.components import components
from sensorflow.llm.store import small_side, stored
from sensorflow.llm.text import Block, find_words, mix, row_sums, span_hashes, text_blocks, windows

WORDS_PER_SHINGLE = 5
MIN_PERCENT = 80
REGISTERS, ROWS_PER_BAND = 160, 5
MANTISSA_BITS = 8
# Pairs estimated this far below the threshold are dropped: four standard
# deviations of an estimate from 160 registers.
MARGIN = 0.127
# Members of a bucket that are compared with all others of it in one task.
MEMBERS_PER_TASK = 2000

_SEEDS = np.random.default_rng(31).integers(0, 1 << 63, (2, REGISTERS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct shingles, ascending, and where each row's begin."""
    words = find_words(block)
    hashes = span_hashes(block.data, words.starts, words.ends)
    keys, first = windows(words, hashes, size)
    bounds = np.searchsorted(first, words.rows)
    sets = []
    for row in range(block.rows):
        own = keys[bounds[row] : bounds[row + 1]]
        count = words.rows[row + 1] - words.rows[row]
        if len(own) == 0 and count:
            short = hashes[words.rows[row] : words.rows[row + 1]]
            own = mix(np.bitwise_xor.reduce(mix(short + np.arange(1, count + 1).astype(np.uint64)), keepdims=True) + np.uint64(count))
        sets.append(np.unique(own))
    lengths = np.array([len(s) for s in sets])
    return np.concatenate(sets), np.concatenate([[0], np.cumsum(lengths)])


def set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set."""
    return mix(row_sums(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).view(np.int64), bounds).view(np.uint64)).view(np.int64)


def registers(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each set, 0 for empty sets."""
    out = np.zeros((len(bounds) - 1, REGISTERS), np.uint16)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled) == 0:
        return out
    for k in range(REGISTERS):
        least = np.minimum.reduceat((shingles ^ _SEEDS[0, k]) * _SEEDS[1, k], bounds[filled])
        # The exponent and leading fraction bits of a float are the position of
        # the first one and the bits after it.
        exponent_and_fraction = np.maximum(least, np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
        out[filled, k] = exponent_and_fraction - np.uint64(1023 << MANTISSA_BITS)
    return out


def _lists(rows: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(rows).reshape(-1).view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), flat)


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text"), lower=True):
            shingles, bounds = shingle_sets(block, size)
            own = registers(shingles, bounds)
            columns = [batch.column(name).slice(block.first_row, block.rows) for name in ("doc_id", "text_key")]
            columns += [pa.array(np.diff(bounds)), pa.array(set_keys(shingles, bounds)), _lists(own.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "set_key", "registers"])


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text"), lower=True):
            shingles, bounds = shingle_sets(block, size)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(set_keys(shingles, bounds)), lists], names=["set_key", "shingles"])


def band_buckets(registers: str) -> Column:
    """The buckets of a column of packed registers: one key for each band, equal where all registers of the band are."""
    bands = REGISTERS // ROWS_PER_BAND
    buckets = []
    for band in range(bands):
        # Registers ``band``, ``band + bands`` and so on have the same place in their 64-bit numbers.
        own = [F.get(registers, F.lit((band + k * bands) // 4)) for k in range(ROWS_PER_BAND)]
        buckets.append(F.xxhash64(F.lit(band), *[F.shiftright(packed, 16 * (band % 4)).bitwiseAND(F.lit(0xFFFF)) for packed in own]))
    return F.array(*buckets)


def estimated_similarity(left: str, right: str) -> Column:
    """Jaccard similarity estimated from two columns of packed registers.

    Registers of different minima agree by chance about once in 256 cases.
    """
    different = F.lit(0)
    for k in range(REGISTERS // 4):
        bits = F.get(left, F.lit(k)).bitwiseXOR(F.get(right, F.lit(k)))
        # Each 16-bit part holds 14 bits; the addition carries into the 15th unless they are all 0.
        different += F.bit_count((bits + F.lit(0x3FFF3FFF3FFF3FFF)).bitwiseAND(F.lit(0x4000400040004000)))
    chance = 2.0**-MANTISSA_BITS
    return (1 - different / REGISTERS - chance) / (1 - chance)


def _possible() -> Column:
    """Whether the set sizes and registers of ``a`` and ``b`` allow the similarity."""
    sizes = 100 * F.least("n_a", "n_b") >= MIN_PERCENT * F.greatest("n_a", "n_b")
    return sizes & (estimated_similarity("registers_a", "registers_b") >= MIN_PERCENT / 100 - MARGIN)


def _side(classes: DataFrame, side: str, *more: str) -> DataFrame:
    return classes.select(F.col("set_key").alias(side), F.col("n_shingles").alias(f"n_{side}"), *[F.col(c).alias(f"{c}_{side}") for c in ("registers", *more)])


def _shingle_sets(keys: DataFrame, classes: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the classes in ``keys``, made from one text of each."""
    needed = stored(classes.join(keys.distinct(), "set_key").select("text_key").distinct(), "texts-to-compare")
    chosen = texts.join(small_side(needed), "text_key", "left_semi").dropDuplicates(["text_key"]).select("text")
    return stored(chosen.mapInArrow(partial(_full_sets, size=size), "set_key long, shingles array<long>"), "shingle-sets")


def _similar() -> Column:
    """Whether ``set_a`` and ``set_b`` reach the similarity."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return 100 * shared >= MIN_PERCENT * (F.size("set_a") + F.size("set_b") - shared)


def own_shingles(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``own``: how many shingles of a class are in no other group of ``groups``.

    A shingle counts for two classes of its group at most. The others have more
    shingles of their own than stated, never fewer.
    """
    every = sets.join(groups, sets["set_key"] == groups["node"]).select("node", "component", F.explode("shingles").alias("shingle"))
    found = every.groupBy("shingle").agg(*[f(c).alias(f"{name}_{c}") for c in ("node", "component") for name, f in (("least", F.min), ("greatest", F.max))])
    alone = found.where("least_component = greatest_component")
    return alone.select(F.explode(F.array_distinct(F.array("least_node", "greatest_node"))).alias("node")).groupBy("node").agg(F.count("*").alias("own"))


def links_between_groups(placed: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between classes that share a bucket but are in different groups so far.

    ``placed`` has a row for each ``bucket`` and ``node``, with the node's
    ``component`` and the ``largest`` one of the bucket.

    Pages of one template fill buckets without being near-duplicates. Let two
    classes have ``u`` and ``v`` shingles that no other group has, and at most
    ``m`` in common. Their similarity is at most ``m / (m + u + v)``. At 0.8 that
    leaves ``u + v <= m / 4``, so one of them has to be light: at most ``m / 8`` of
    its own. Classes are compared with light ones alone, and those with more than
    ``m / 4`` of their own with nothing. No possible link is left out.

    Full sets are large and a class is in many buckets. So the first comparison is
    by registers, and only members that may be similar to another one of the
    bucket get their sets for the second.
    """
    groups = placed.select("node", "component").distinct()
    shares = classes.select(F.col("set_key").alias("node"), F.col("n_shingles").alias("size")).join(own_shingles(groups, sets), "node", "left")
    shares = shares.select("node", F.coalesce("own", F.lit(0)).alias("own"), (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
    spare = 100 - MIN_PERCENT
    placed = placed.join(shares, "node").where(MIN_PERCENT * F.col("own") <= spare * F.col("common"))
    placed = placed.withColumn("light", 2 * MIN_PERCENT * F.col("own") <= spare * F.col("common"))

    # Crowded buckets are dealt over several tasks: each left row goes to one of
    # them, and the right rows to all.
    crowds = placed.groupBy("bucket").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).alias("tasks"), F.bool_or("light").alias("any_light"), (F.min("component") != F.max("component")).alias("apart"))
    placed = stored(placed.join(crowds.where("any_light and apart"), "bucket"), "members-to-compare")
    left = placed.where("component != largest").withColumn("task", F.pmod(F.xxhash64("node"), F.col("tasks")))
    left = left.withColumn("meets", F.explode(F.when(F.col("light"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    right = placed.withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))

    side = lambda rows, name, *more: (
        rows.select("bucket", "task", *more, *[F.col(c).alias(f"{c}_{name}") for c in ("component", "own", "common")], (F.col("component") == F.col("largest")).alias(f"largest_{name}"), F.col("node").alias(name))
        .join(_side(classes, name, "buckets"), name)
    )
    left = side(left, "a", "meets")
    right = side(right, "b", "light").withColumnsRenamed({"bucket": "bucket_b", "task": "task_b"})
    together = (F.col("bucket") == F.col("bucket_b")) & (F.col("task") == F.col("task_b")) & (F.col("meets") == F.col("light"))
    once = F.col("largest_b") | (F.col("a") < F.col("b"))
    reachable = MIN_PERCENT * (F.col("own_a") + F.col("own_b")) <= spare * F.least("common_a", "common_b")
    # Similar classes share many buckets, but are compared in the first of them alone.
    first_shared = F.get(F.array_intersect("buckets_a", "buckets_b"), F.lit(0)) == F.col("bucket")
    possible = together & (F.col("component_a") != F.col("component_b")) & once & reachable & _possible() & first_shared
    left = stored(left.join(right, possible, "left_semi"), "members-with-partners")
    right = stored(right.join(left, possible, "left_semi"), "partners")

    # The full comparison is part of the join's condition, so that pairs which
    # are not links never become rows.
    left, right = left.join(sets.toDF("a", "set_a"), "a"), right.join(sets.toDF("b", "set_b"), "b")
    return left.join(right, possible & _similar()).select("a", "b")


def groups(documents: DataFrame, *, text: str = "text", doc_id: str = "doc_id", words_per_shingle: int = WORDS_PER_SHINGLE) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``
    (the smallest id in its group) and ``component`` (a key of the group)."""
    texts = documents.select(documents[doc_id].alias("doc_id"), documents[text].alias("text"), F.xxhash64(documents[text]).alias("text_key"))
    kinds = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, set_key long, registers array<long>"
    sketches = stored(texts.mapInArrow(partial(_sketch, size=words_per_shingle), kinds), "sketches")
    classes = stored(sketches.where("n_shingles > 0").drop("doc_id").dropDuplicates(["set_key"]), "classes")

    # Most buckets have one member. They are counted where the members already are.
    members = classes.select(F.col("set_key").alias("b"), F.explode(band_buckets("registers")).alias("bucket")).repartition("bucket")
    shared = members.groupBy("bucket").agg(F.count("b").alias("members")).where("members > 1")
    members = stored(members.join(shared, "bucket"), "bucket-members")

    # The text that others were copied from meets most of them, so the class
    # with the largest buckets is the pivot.
    company = stored(members.groupBy("b").agg(F.sum("members").alias("company")), "company")
    # Classes without company are done; the others are joined many times.
    classes = classes.join(small_side(company.select(F.col("b").alias("set_key"))), "set_key", "left_semi")
    classes = stored(classes.withColumn("buckets", band_buckets("registers")), "classes-with-company")
    pivots = members.join(company, "b").groupBy("bucket").agg(F.max_by("b", F.struct("company", "b")).alias("a"))
    agreed = members.join(pivots, "bucket").where("a != b").groupBy("b", "a").agg(F.count("*").alias("bands"))
    agreed = agreed.join(company.toDF("a", "company"), "a")
    central, closest = F.max_by("a", F.struct("company", "a")), F.max_by("a", F.struct("bands", "company", "a"))
    chosen = agreed.groupBy("b").agg(F.array_distinct(F.array(central, closest)).alias("pivots"))
    stars = chosen.select("b", F.explode("pivots").alias("a"))
    stars = stars.join(_side(classes, "a"), "a").join(_side(classes, "b"), "b")
    stars = stored(stars.where(_possible()).select("a", "b"), "possible-links")
    keys = stars.select(F.col("a").alias("set_key")).union(stars.select("b"))
    sets = _shingle_sets(keys, classes, texts, words_per_shingle)
    stars = stars.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    links = stored(stars.where(_similar()).select("a", "b"), "confirmed-links")

    found = components(links)
    placed = members.select("bucket", F.col("b").alias("node")).join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("members")).groupBy("bucket")
    mixed = sizes.agg(F.max(F.struct("members", "component"))["component"].alias("largest"), F.count("*").alias("apart")).where("apart > 1").drop("apart")
    placed = stored(placed.join(mixed, "bucket"), "unlinked-members")
    sets = _shingle_sets(placed.select(F.col("node").alias("set_key")), classes, texts, words_per_shingle)
    more = links_between_groups(placed, classes, sets)
    found = components(links.union(more)).withColumnRenamed("node", "set_key")

    own = sketches.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first")).where("n_shingles > 0")
    own = own.join(found, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    first = own.groupBy("component").agg(F.min("first").alias("component_id"))
    named = own.select("set_key", "component").join(first, "component")
    alone = F.col("n_shingles") == 0
    return sketches.select("doc_id", "text_key", "n_shingles", F.when(~alone, F.col("set_key")).alias("set_key")).join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "component"
    )


def one_of_each_group(documents: DataFrame, *, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents with the smallest id of their group, one row for each group.

    Repeated rows count as copies too. Documents without any word are all kept.
    """
    found = groups(documents, text=text, doc_id=doc_id, **options).where("component is not null")
    found = stored(found.select("component", "doc_id", F.xxhash64("doc_id", "text_key").alias("document")), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "document")
    first = found.groupBy("component").agg(F.min_by("document", order).alias("first"))
    counted = found.groupBy("component", "document").agg(F.count("*").alias("rows")).join(first, "component")
    extra = stored(counted.where((F.col("rows") > 1) | (F.col("document") != F.col("first"))).select("document", (F.col("document") == F.col("first")).alias("repeated")), "copies")

    key = F.xxhash64(documents[doc_id], F.xxhash64(documents[text]))
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), key.alias("document"))
    kept = rows.join(small_side(extra), "document", "left_anti")
    once = rows.join(small_side(extra.where("repeated")), "document", "left_semi").dropDuplicates(["document"])
    return kept.union(once).select("row.*")
