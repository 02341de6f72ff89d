"""The jobs over a whole folder of tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import math

import pytest

import corpus_pipeline
from sensorflow.llm import jobs
from tests.llm.test_centroids import lloyd
from tests.llm.test_collocations import expected as expected_phrases
from tests.llm.test_near_duplicates import shingles


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text").collect()


def test_phrase_collocations(spark, folder, documents):
    found = jobs.phrase_collocations(spark, folder).collect()
    assert {tuple(row) for row in found} == expected_phrases([(row["lang"], row["text"]) for row in documents], 10, 2000)


def test_similar_document_groups(spark, folder, documents):
    sets = {row["doc_id"]: shingles(row["text"], 3) for row in documents}
    holders, group = {}, {i: i for i in sets}
    for i, own in sets.items():
        for ngram in own:
            holders.setdefault(ngram, []).append(i)
    for a, own in sets.items():
        for b in {b for ngram in own for b in holders[ngram] if b > a}:
            if 100 * len(own & sets[b]) >= 90 * len(own | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = jobs.similar_document_groups(spark, folder).collect()
    assert {tuple(row) for row in found} == {(i, len(own), group[i]) for i, own in sets.items()}
    assert len(set(group.values())) < len(group)


def test_embedding_clusters(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    usable = {row["vec_id"]: row["embedding"] for row in rows if row["embedding"] and len(row["embedding"]) == 64 and all(x is not None and math.isfinite(x) for x in row["embedding"])}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    # The plain version starts from the smallest keys, so the ids are replaced by their hashes.
    hashed = {digest(f"3:{key}"): vector for key, vector in usable.items()}
    assigned, means = lloyd(hashed, 8, 10, 1024)
    inertia = {cluster: sum(distance for own, distance in assigned.values() if own == cluster) for cluster in range(8)}
    expected = set()
    for key in usable:
        cluster, distance = assigned[digest(f"3:{key}")]
        expected.add((key, cluster, distance, inertia[cluster], sum(inertia.values()), digest(",".join(map(str, means[cluster])))))
    assert {tuple(row) for row in jobs.embedding_clusters(spark, folder).collect()} == expected


def test_pipeline_makes_shards_of_clean_documents(spark, folder, documents):
    shards = corpus_pipeline.run(spark, folder)
    rows = shards.select("doc_id", "shard", "slot").collect()
    known = {row["doc_id"] for row in documents}
    assert rows and {row["doc_id"] for row in rows} < known
    slots = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    leaking = {row["doc_id"] for row in jobs.benchmark_leaks(spark, folder).collect()}
    assert leaking and not leaking & {row["doc_id"] for row in rows}
