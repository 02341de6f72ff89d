"""Clusters of vectors around centroids by Lloyd's method, with the dimensions cut into blocks.

Components are scaled to whole numbers, so that distances and means are exact and
a rerun gives the same clusters.

1. Vectors are packed into chunks, and each chunk is cut into blocks of columns.
2. In every round, each block gives the squared distances of its vectors to its
   slice of the centroids. These are added up by chunk, and every vector goes to
   the nearest centroid.
3. The chosen numbers go back to the blocks. Each block averages its own columns,
   which gives its slice of the new centroids. Only the centroids reach the driver.

No task holds whole vectors or whole centroids, and no cluster is gathered
anywhere, so neither wide vectors nor one cluster with most of the rows fill a task.

Odd inputs: vectors that are NULL, have another number of components, or have a
NULL or non-finite one are left out. Components beyond ``limit(dimensions)`` count
as that limit. Repeated rows are clustered like any others. With fewer vectors than
clusters, every vector starts a cluster. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.store import stored

CLUSTERS, ROUNDS, DIMENSIONS, SCALE = 8, 10, 64, 1024
COLUMNS_PER_BLOCK = 32
# Distances held at once while one chunk is compared with all centroids.
CHUNK_DISTANCES = 1 << 17


def limit(dimensions: int) -> int:
    """The greatest scaled component for which every squared distance fits 62 bits."""
    return isqrt((1 << 62) // dimensions) // 2


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Rows of numbers as whole numbers: ``floor(scale * x)``."""
    most = limit(vectors.shape[1])
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -most, most).astype(np.int32)


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the right number of components, all of them finite."""
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) == dimensions) & ~F.exists(vector, unusable), F.lit(False))


def _pack(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            part = batch.slice(first, rows)
            values = scaled(part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions), scale)
            chunk = part.column("number")[0].as_py()
            for at in range(0, dimensions, COLUMNS_PER_BLOCK):
                own = part.column("row") if at == 0 else part.column("row").slice(0, 0)
                columns = [pa.array([chunk]), pa.array([at]), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)]
                columns.append(pa.array([values[:, at : at + COLUMNS_PER_BLOCK].tobytes()]))
                yield pa.RecordBatch.from_arrays(columns, names=["chunk", "first_column", "rows", "vectors"])


def _distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of a block's rows to each centroid slice, in the smallest type that holds them."""
    out = np.stack([np.square(block - centroid).sum(axis=1) for centroid in centroids])
    return out.astype(np.min_scalar_type(int(out.max())))


def _nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of equally near ones) and the distance to it."""
    nearest = distances.argmin(axis=0)
    return nearest.astype(np.min_scalar_type(len(distances))), distances.min(axis=0).astype(np.int64)


def _totals(block: np.ndarray, nearest: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and sums of a block's columns per cluster."""
    rows = np.bincount(nearest, minlength=clusters)
    sums, filled = np.zeros((clusters, block.shape[1]), np.int64), np.flatnonzero(rows)
    starts = (np.cumsum(rows) - rows)[filled]
    sums[filled] = np.add.reduceat(block[np.argsort(nearest, kind="stable")].astype(np.int64), starts, axis=0)
    return rows, sums


def _assigned(blocks: RDD, centroids: np.ndarray, parts: int) -> RDD:
    """``(chunk, (nearest, distances))`` for all chunks."""
    slice_of = lambda first: centroids[:, first : first + COLUMNS_PER_BLOCK]
    partial_distances = blocks.map(lambda entry: (entry[0][1], _distances(entry[1], slice_of(entry[0][0]))))
    return partial_distances.reduceByKey(lambda a, b: a.astype(np.int64) + b, parts).mapValues(_nearest)


def _moved(blocks: RDD, assigned: RDD, centroids: np.ndarray, parts: int) -> np.ndarray:
    """The centroids after every block has averaged its own columns; empty clusters stay."""
    firsts = range(0, centroids.shape[1], COLUMNS_PER_BLOCK)
    labels = assigned.flatMap(lambda entry: [((first, entry[0]), entry[1][0]) for first in firsts])
    totals = blocks.join(labels, parts).map(lambda entry: (entry[0][0], _totals(*entry[1], len(centroids))))
    added = totals.reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), len(firsts))
    means = added.mapValues(lambda total: (total[0] > 0, total[1] // np.maximum(total[0], 1)[:, None])).collect()
    moved = centroids.copy()
    for first, (filled, own) in means:
        moved[filled, first : first + COLUMNS_PER_BLOCK] = own[filled]
    return moved


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            nearest = np.frombuffer(batch.column("nearest")[at].as_py(), np.int32)
            distances = np.frombuffer(batch.column("distances")[at].as_py(), np.int64)
            rows = batch.column("rows").slice(at, 1).flatten()
            yield pa.RecordBatch.from_arrays([rows, pa.array(nearest), pa.array(distances)], names=["row", "cluster", "distance"])


def clusters(
    table: DataFrame, seed_order: Column, *, vector: str = "embedding", carry: list[str] | None = None,
    clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Each usable row with its cluster, and the final centroids (scaled, one per row).

    The DataFrame has ``row`` (the ``carry`` columns, or all), ``cluster`` from 0 and
    the squared ``distance``. The first vectors by ``seed_order`` are the first centroids.
    """
    spark = table.sparkSession
    kept = table.where(usable(table[vector], dimensions)).withColumn("_seed_order", seed_order)
    row = F.struct(*[table[name] for name in carry or table.columns]).alias("row")
    kept = kept.select(row, table[vector].cast("array<double>").alias("vector"), "_seed_order")
    seeds = kept.orderBy("_seed_order", "vector").select("vector").limit(clusters).collect()
    if not seeds:
        return kept.select("row", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, dimensions), np.int64)
    centroids = scaled(np.array([seed["vector"] for seed in seeds]), scale).astype(np.int64)

    pack = partial(_pack, dimensions=dimensions, scale=scale, rows=max(1, CHUNK_DISTANCES // len(centroids)))
    numbered = kept.select("row", "vector", F.monotonically_increasing_id().alias("number"))
    kinds = f"chunk long, first_column long, rows array<{kept.schema['row'].dataType.simpleString()}>, vectors binary"
    packed = stored(numbered.mapInArrow(pack, kinds), "vector-blocks")
    values = packed.select("chunk", "first_column", "vectors").rdd
    parts = max(values.getNumPartitions(), spark.sparkContext.defaultParallelism)
    rows_of = lambda flat, first: flat.reshape(-1, min(COLUMNS_PER_BLOCK, dimensions - first))
    # Blocks are dealt once; every round reads them where they lie.
    blocks = values.map(lambda row: ((row["first_column"], row["chunk"]), rows_of(np.frombuffer(row["vectors"], np.int32), row["first_column"]))).partitionBy(parts)

    for _ in range(rounds):
        moved = _moved(blocks, _assigned(blocks, centroids, parts), centroids, parts)
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    final = _assigned(blocks, centroids, parts)
    final = final.map(lambda entry: (entry[0], entry[1][0].astype(np.int32).tobytes(), entry[1][1].tobytes()))
    final = spark.createDataFrame(final, "chunk long, nearest binary, distances binary")
    joined = packed.where("first_column = 0").select("chunk", "rows").join(final, "chunk")
    kinds = f"row {kept.schema['row'].dataType.simpleString()}, cluster int, distance long"
    return joined.select("rows", "nearest", "distances").mapInArrow(_unpack, kinds), centroids
