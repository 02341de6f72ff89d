"""Finding benchmark items that leaked into documents.

A document leaks an item if some window of the document, as long as the item,
is at least 80 % similar to it on weighted five-word shingles (shared over all
shingle occurrences). Words are runs of letters and digits in lower case, so
punctuation and case do not hide a leak.

1. A window at that similarity holds most of the item's shingles, in any order. So the
   places of an item's shingles in a document tell which windows can reach it.
   A window that starts between two such places is no better than the one at the next.
2. Each window and each item gets a 64-bit SimHash of its words. The 64 bits are
   cut into 7 blocks. Fingerprints within 20 bits of each other agree in at least
   one block up to two bits, so looking up every block with up to two of its bits
   flipped finds all of them.
3. Pairs found that way are verified on their exact shingle counts.

Only built-in functions are used.

Odd inputs: NULL and empty texts leak nothing. Items of fewer than five words are
too short to tell a leak from ordinary language and match nothing. An item that
occurs several times in a document is reported once, at the most similar place. Repeated rows are reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.store import BROADCAST_ROWS, small_side, stored

WORDS_PER_SHINGLE = 5
MIN_SIMILARITY = 0.8
BLOCK_BITS = (10, 9, 9, 9, 9, 9, 9)
MAX_DISTANCE = 3 * len(BLOCK_BITS) - 1

# Every 32nd bit of a hash, so that one long holds two counters.
_LANES = 0x0000000100000001


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, also where the body uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in order; NULL if there is none."""
    run = lambda own: lambda first: F.xxhash64(F.slice(own, first, WORDS_PER_SHINGLE))
    last = lambda own: F.size(own) - (WORDS_PER_SHINGLE - 1)
    return _let(words, lambda own: F.when(last(own) > 0, F.transform(F.sequence(F.lit(1), last(own)), run(own))))


def _numbered(hashes: Column) -> Column:
    """Each hash joined with the number of its occurrence, so that sets of them keep counts."""
    earlier = lambda own, hash, at: F.size(F.filter(F.slice(own, 1, at), lambda other: other == hash))
    return _let(hashes, lambda own: F.transform(own, lambda hash, at: F.xxhash64(hash, earlier(own, hash, at))))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the SimHash of the ``words`` array as ``simhash``.

    A bit is set if more than half of the words have it set in their hash.
    """
    hashed = texts.select(*keys, F.explode("words").alias("word")).withColumn("word", F.xxhash64("word"))
    lanes = [F.sum(F.shiftrightunsigned("word", k).bitwiseAND(F.lit(_LANES))).alias(f"lane{k}") for k in range(32)]
    counted = hashed.groupBy(*keys).agg(F.count("*").alias("total"), *lanes)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    simhash = zero
    for k in range(32):
        for half in (0, 32):
            set_in = F.shiftrightunsigned(f"lane{k}", half).bitwiseAND(F.lit(0xFFFFFFFF))
            simhash = simhash.bitwiseOR(F.when(2 * set_in > F.col("total"), F.shiftleft(one, half + k)).otherwise(zero))
    return counted.select(*keys, simhash.alias("simhash"))


def _blocks(simhash: Column) -> Column:
    """The fingerprint's blocks: an array of (block, value)."""
    cut = lambda b: F.shiftrightunsigned(simhash, sum(BLOCK_BITS[:b])).bitwiseAND(F.lit((1 << BLOCK_BITS[b]) - 1)).cast("int")
    return F.array(*[F.struct(F.lit(b).alias("block"), cut(b).alias("value")) for b in range(len(BLOCK_BITS))])


def window_starts(at: str, total: Column, size: Column) -> Column:
    """Starts of the windows of ``size`` shingles that can be similar to an item of that size.

    ``at`` has the places of the item's shingles among the document's ``total`` shingles, in
    order. At the document's end, windows are as much shorter as words are missing.
    """
    needed = lambda place: F.ceil(MIN_SIMILARITY * (size + F.least(size, total - place)) / (1 + MIN_SIMILARITY) - 1e-9)
    enough = lambda own: lambda place, i: F.coalesce(F.get(own, (i + needed(place) - 1).cast("int")) - place < size, F.lit(False))
    return _let(F.col(at), lambda own: F.filter(own, enough(own)))


def _document_key(documents: DataFrame, doc_id: str, text: str) -> Column:
    """The same for repeated rows only."""
    return F.xxhash64(documents[doc_id], documents[text])


def leaks(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", doc_id: str = "doc_id",
    item_id: str = "item_id", item_text: str = "text", broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Pairs of documents and items they leak: ``document`` (a key of the row),
    ``doc_id``, ``item_id``, ``first_word`` (from 0) of the most similar window,
    its ``distance`` in bits and its ``similarity``."""
    docs = documents.select(_document_key(documents, doc_id, text).alias("document"), documents[doc_id].alias("doc_id"), words(documents[text]).alias("words"))
    items = benchmark.select(benchmark[item_id].alias("item_id"), words(benchmark[item_text]).alias("words"))
    items = items.where(F.size("words") >= WORDS_PER_SHINGLE).distinct()
    items = stored(items.select("*", F.size("words").alias("length"), shingles(F.col("words")).alias("shingles")), "benchmark-items")

    # Documents' shingles are looked up in the benchmark's, which are sent to
    # every executor in parts of bounded size.
    item = F.xxhash64("item_id", "words").alias("item")
    wanted = stored(items.select(item, "length", F.explode("shingles").alias("shingle")).distinct(), "benchmark-shingles")
    parts = 1 + wanted.count() // broadcast_rows
    cut = docs.withColumn("hashes", shingles(F.col("words"))).select("document", F.size("hashes").alias("total"), F.posexplode("hashes").alias("at", "shingle"))
    places = None
    for part in range(parts):
        some = F.broadcast(wanted.where(F.pmod("shingle", F.lit(parts)) == part))
        found = cut.join(some, "shingle").select("document", "total", "item", "length", "at")
        places = found if places is None else places.union(found)
    shared = places.groupBy("document", "total", "item", "length").agg(F.sort_array(F.collect_set("at")).alias("at"))
    starts = shared.select("document", "length", F.explode(window_starts("at", F.col("total"), F.col("length") - (WORDS_PER_SHINGLE - 1))).alias("first_word"))
    places = stored(starts.groupBy("document").agg(F.collect_set(F.struct("first_word", "length")).alias("places")), "possible-windows")
    few = (places.agg(F.sum(F.size("places"))).first()[0] or 0) <= broadcast_rows

    window = lambda own: lambda place: F.struct(place["first_word"], place["length"], F.slice(own, place["first_word"] + 1, place["length"]).alias("words"))
    windows = docs.join(F.broadcast(places) if few else places, "document").dropDuplicates(["document"])
    windows = windows.select("document", "doc_id", F.explode(_let(F.col("words"), lambda own: F.transform("places", window(own)))).alias("window"))
    windows = windows.select("document", "doc_id", "window.*").withColumn("shingles", _numbered(shingles(F.col("words"))))
    windows = stored(windows, "windows")

    place = ["document", "first_word", "length"]
    flips = F.array(*[F.lit(flip) for flip in sorted({1 << one | 1 << other for one in range(max(BLOCK_BITS)) for other in range(one + 1)} | {0})])
    index = fingerprints(items, ["item_id", "length"]).withColumnRenamed("simhash", "item_simhash")
    index = index.select("*", F.inline(_blocks(F.col("item_simhash")))).withColumn("flip", F.explode(flips))
    index = index.withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")
    looked_up = fingerprints(windows, place).select("*", F.inline(_blocks(F.col("simhash"))))
    near = looked_up.join(index, ["length", "block", "value"])
    near = near.withColumn("distance", F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_simhash")))).where(F.col("distance") <= MAX_DISTANCE)
    near = near.select(*place, "item_id", "distance").distinct()

    pairs = near.join(windows, place).join(items.select("item_id", "length", _numbered(F.col("shingles")).alias("item_shingles")), ["item_id", "length"])
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    pairs = pairs.withColumn("similarity", shared / (F.size("shingles") + F.size("item_shingles") - shared)).where(F.col("similarity") >= MIN_SIMILARITY)
    best = F.max(F.struct("similarity", -F.col("first_word"), -F.col("distance"))).alias("best")
    return pairs.groupBy("document", "doc_id", "item_id").agg(best).select(
        "document", "doc_id", "item_id",
        (-F.col("best.col2")).alias("first_word"), (-F.col("best.col3")).alias("distance"), "best.similarity",
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame, **columns) -> DataFrame:
    """The documents that leak no benchmark item."""
    leaking = stored(leaks(documents, benchmark, **columns).select("document").distinct(), "leaking-documents")
    key = _document_key(documents, columns.get("doc_id", "doc_id"), columns.get("text", "text"))
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), key.alias("document"))
    return rows.join(small_side(leaking), "document", "left_anti").select("row.*")
