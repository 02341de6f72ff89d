"""Mixing sources to target weights that change over the course of training.

Each source has a weight that runs linearly from a start to an end value. Its
integral over training is the source's share of all tokens. A source's
documents, in seeded random order and repeated when the share asks for it, are
laid on a line of tokens. The source's cumulative demand, inverted, turns each
document's place on that line into a training position between 0 and 1, and the
mix is the documents sorted by position.

Odd inputs: a NULL source is a source of its own, last in order. NULL, empty and
blank texts have no words, are never taken and have no position. Repeated rows
are documents of their own. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.ranks import hash_bucket, running_total
from sensorflow.llm.text import WORD_PATTERN

# Start and end weight by source in order, repeating; their means are 3, 1 and 2.
SCHEDULES = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEED = 11


def targets(sizes: DataFrame, schedules=SCHEDULES, total_share: float = TOTAL_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's target in words and the tilt of its schedule.

    ``sizes`` has one row per source (``source_key``, ``source_size``). Sources
    share ``total_share`` times all words by weight. None gets over
    ``max_repeats`` times its size; what is cut off goes to the others by
    weight, until none is above. With a common level, a source's target is the
    smaller of weight times level and its cap, so sources sorted by cap over
    weight are capped up to the first whose level fits under its own cap.
    """
    number = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(schedules) + 1
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), number)
    rows = sizes.select(
        "source_key",
        pick([(a + b) / 2 for a, b in schedules]).alias("weight"),
        pick([(a - b) / (a + b) for a, b in schedules]).alias("tilt"),
        (F.col("source_size") * float(max_repeats)).alias("cap"),
        (F.sum("source_size").over(Window.partitionBy()) * float(total_share)).alias("all_words"),
    )
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    before, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    rows = rows.withColumn(
        "level", (F.col("all_words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    )
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))
    level = F.min(fits).over(Window.partitionBy())["level"]
    target = F.least(F.col("weight") * F.coalesce(level, F.lit(float("inf"))), "cap")
    return rows.select("source_key", "tilt", target.alias("target"))


def position(part: Column, tilt: Column) -> Column:
    """The time by which a source has met ``part`` (0 to 1) of its demand.

    Demand met by time t is ``(1 + tilt) * t - tilt * t * t``.
    """
    start = 1 + tilt
    return F.when(part <= 0, 0.0).otherwise(2 * part / (start + F.sqrt(F.greatest(start * start - 4 * tilt * part, F.lit(0.0)))))


def plan(documents: DataFrame, *, text: str = "text", source: str = "source", carry: list[str] | None = None, max_repeats: int = MAX_REPEATS, **shares) -> DataFrame:
    """What the mix takes of each document.

    Returns ``row`` (a struct of the carried columns, all by default), ``size``
    in words, ``source_size``, ``target``, ``taken`` words and ``copies``: an
    array with the ``position`` and ``taken`` words of each repeat. The last
    copy a source needs may be taken in part, so targets are met to the word.
    """
    rows = documents.select(
        F.struct(*[documents[c] for c in carry or documents.columns]).alias("row"),
        F.concat(F.when(documents[source].isNull(), "1").otherwise("0"), F.coalesce(documents[source], F.lit(""))).alias("source_key"),
        F.coalesce(F.regexp_count(documents[text], F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(SEED), *[documents[c] for c in carry or documents.columns]).alias("shuffled"),
    )
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    rows = running_total(
        rows, "before", within=["source_key"], bucket=hash_bucket(F.col("shuffled")), order=[F.col("shuffled"), F.col("size")],
        amount=F.col("size"), total="source_size",
    )
    rows = rows.join(targets(sizes, max_repeats=max_repeats, **shares), "source_key")

    def copy(repeat: Column) -> Column:
        begin = F.col("before") + repeat * F.col("source_size")
        taken = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - begin))
        return F.struct(position((begin + taken / 2) / F.col("target"), F.col("tilt")).alias("position"), taken.alias("taken"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), copy), lambda c: c["taken"] > 0)
    rows = rows.withColumn("copies", copies)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["taken"])
    return rows.select("row", "size", "source_size", "target", taken.alias("taken"), "copies")


def in_training_order(planned: DataFrame) -> DataFrame:
    """The planned documents sorted over all partitions by their first position; those never taken last.

    A hash divides documents of equal position, such as all that are never taken.
    """
    first = F.coalesce(F.get("copies", F.lit(0))["position"], F.lit(2.0))
    order = ["first_position", F.xxhash64("row")]
    return planned.withColumn("first_position", first).repartitionByRange(*order).sortWithinPartitions(*order)


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The training mix: whole documents, one row per copy, in training order.

    A copy of which less than half is wanted is left out.
    """
    planned = plan(documents, **options)
    copies = planned.select("row", "size", F.explode("copies").alias("copy")).where(2 * F.col("copy.taken") >= F.col("size"))
    ordered = copies.select("row", F.col("copy.position").alias("position"))
    return ordered.repartitionByRange("position").sortWithinPartitions("position").select("row.*")
