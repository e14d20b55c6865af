"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyflow.llm.tables import save


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node that it reaches.

    In each round a node takes the smallest label among its neighbours, and
    then the label of that label, so that long chains shrink by halves.
    """
    both = save(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = save(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        closer = labels.join(near, "node").select("node", F.least("component", "near").alias("via"))
        above = labels.select(F.col("node").alias("via"), F.col("component").alias("up"))
        new = save(closer.join(above, "via").select("node", F.least("via", "up").alias("component")), "labels")
        if new.exceptAll(labels).isEmpty():
            return new
        labels = new
