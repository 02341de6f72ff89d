"""The operators over a folder of tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm import centroids, chat, collocations, curriculum, decontamination, language_model, line_quality, near_duplicates, ngram_join, repeated_passages, repetition, secrets, sharding
from sensorflow.llm.store import stored
from sensorflow.session import configure


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/documents.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the verdict for every document."""
    return repetition.repetition(_documents(spark, folder), carry=["doc_id"]).select("row.*", *repetition.MEASURES)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from the examples."""
    return chat.digests(chat.reply_examples(conversations))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    planned = curriculum.plan(_documents(spark, folder), carry=["doc_id"])
    ordered = curriculum.in_training_order(planned)
    return ordered.select("row.*", "size", "source_size", "target", "taken", "first_position")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with equal row counts per shard."""
    rows = _documents(spark, folder).select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = sharding.interleaved(rows)
    return placed.select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, and how many of them look live."""
    return secrets.report(secrets.credentials(_documents(spark, folder)))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    benchmark = configure(spark).read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.leaks(_documents(spark, folder), benchmark).drop("document")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, on four-word shingles."""
    grouped = near_duplicates.groups(_documents(spark, folder), words_per_shingle=4)
    return grouped.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _remainder(divisor: int):
    """CRC-32 of the document id as text, modulo ``divisor``; a NULL id counts as the empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text; a tenth of the documents is held out from training."""
    scored = language_model.scores(_documents(spark, folder), _remainder(10) != 0, carry=["doc_id"]).select("row.*", "*").drop("row")
    return scored.withColumn("held_out", _remainder(10) == 0)


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from training."""
    documents = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_remainder(3) != 1)
    model = line_quality.fit(line_quality.labelled_sample(documents, labels))
    scores = line_quality.scored(documents, model, carry=["doc_id"]).select("row.doc_id", "score")
    return scores.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occurred earlier."""
    return repeated_passages.without_repeats(_documents(spark, folder))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with the tightness of its cluster and of the whole."""
    embeddings = configure(spark).read.parquet(f"{folder}/embeddings.parquet")
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    assigned, found = centroids.clusters(embeddings, F.struct(order.isNull(), order), carry=["vec_id"])
    assigned = stored(assigned.select("row.vec_id", "cluster", "distance"), "clusters")
    digests = [(number, hashlib.sha256(",".join(map(str, own.tolist())).encode()).hexdigest()) for number, own in enumerate(found)]
    digests = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())).join(digests, "cluster")
    return assigned.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(_documents(spark, folder))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that share nearly all of their three-word n-grams."""
    return ngram_join.linked_groups(_documents(spark, folder))
