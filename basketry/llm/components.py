"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for edges (a, b).

    Every pass gives each node the smallest label next to it and then that label's own label,
    which halves the distance to the smallest node. Each pass is written to the shared folder.
    Labels are spread by joins and minima, which Spark splits and pre-aggregates, so a node
    with very many edges is no obstacle.
    """
    links = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct()
                   .toDF("node", "near"), "links")
    labels = stored(links.groupBy("node").agg(F.min("near").alias("least"))
                    .select("node", F.least("node", "least").alias("component")), "labels")
    while True:
        near = (links.join(labels.toDF("near", "label"), "near")
                .groupBy("node").agg(F.min("label").alias("label")))
        spread = labels.join(near, "node").select(
            "node", F.least("component", "label").alias("next"), F.col("component").alias("old"))
        passed = stored(
            spread.join(labels.toDF("next", "jump"), "next")
            .select("node", F.least("next", "jump").alias("component"),
                    (F.least("next", "jump") != F.col("old")).alias("changed")), "labels")
        labels = passed.select("node", "component")
        if passed.filter("changed").isEmpty():
            return labels
