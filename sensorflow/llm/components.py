"""Connected components of a graph that may have any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes with links.

    ``links`` has the columns ``a`` and ``b``. Two steps alternate until nothing
    changes: every node hooks its larger neighbours to its smallest neighbour,
    then its smaller ones. Long chains shrink by half each time, and no node's
    neighbours are ever gathered in one place: only their minimum is.
    """
    current = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(), "links"
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return current
        before = state
        both = current.union(current.select("component", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        hooked = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("component")).distinct()
        least = hooked.groupBy("node").agg(F.min("component").alias("least"))
        hooked = hooked.join(least, "node")
        current = stored(
            hooked.where("component != least").select("component", "least").union(hooked.select("node", "least")).toDF("node", "component").distinct(),
            "links",
        )
